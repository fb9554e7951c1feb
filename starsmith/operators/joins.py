"""Skew-resistant equi-joins.

Catch-all accounts, placeholder keys and nulls are common sources of skew in operational data.
Adaptive query execution (AQE) alone is not enough: it cannot split the lookup side of an outer
join, and it skips skew handling when a side comes directly from an aggregation. `balanced_join`
salts only the hot keys, and the other operators in this module build on it.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import any_of
from starsmith.functions.text import normalize_join_key
from starsmith.operators.cleansing import drop_null_keys
from starsmith.operators.frames import union_all
from starsmith.operators.lookups import (
    Materializer,
    flag_possible_matches,
    should_pack_lookup,
    build_key_bitmap,
    can_join_without_shuffle,
    packed_left_join,
    bitmap_word_and_mask,
)
from starsmith.session import shuffle_partitions
from starsmith.sources.staging import fits_broadcast, prepare_join_lookup, stage

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SALTS_PER_PARTITION = 4

_KEY, _MAY_MATCH = "_join_key", "_may_match"


class ForeignKey(NamedTuple):
    """A foreign key in which column `key` references `table_key` in `table`."""

    key: str
    table: DataFrame
    table_key: str


def _find_hot_keys(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Return the hot keys and the number of salt buckets each one needs.

    A key is hot if it has more than 1/n of the sampled rows, where n is a small multiple of the
    shuffle partition count. There are therefore fewer than n hot keys at any data size.
    """
    max_buckets = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample = df.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(F.struct(*keys).alias("_hot_key")).count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    return (
        counts.where(F.col("count") >= MIN_SAMPLED_ROWS)
        .select(
            "_hot_key", F.ceil(share * max_buckets).cast("int").alias(f"_{side}_pieces")
        )
        .where(F.col(f"_{side}_pieces") > 1)
    )


def _add_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it across the other side's buckets.

    The salt is derived from the input partition ID. This also spreads exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """

    def num_buckets(side: str) -> Column:
        return F.coalesce(f"_{side}_pieces", F.lit(1))

    return df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
    ).select(
        *df.columns,
        (F.spark_partition_id() % num_buckets(this_side)).alias(f"_{this_side}_salt"),
        F.explode(F.sequence(F.lit(0), num_buckets(other_side) - 1)).alias(
            f"_{other_side}_salt"
        ),
        (num_buckets(other_side) > 1).alias(f"_{this_side}_copied"),
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-resistant `left.join(right, keys, how)`, with `left`'s columns first.

    If `right` is within the broadcast threshold, there is no shuffle and skew is not a concern.
    Otherwise each side is sampled to detect hot keys. Those keys are salted across several tasks,
    and only their matching rows on the other side are replicated.

    Sampling evaluates the key columns an extra time. If `left` is expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as `left_keys`. If `right` is expensive,
    pass it through `prepare_join_lookup`.
    """
    keys, is_filter_join = list(keys), how in ("left_semi", "left_anti")
    if is_filter_join:
        right = prepare_join_lookup(right.select(*keys).distinct())
    columns = [*left.columns, *(col for col in right.columns if col not in keys)]
    if fits_broadcast(right):
        return left.join(right, keys, how).select(*columns)

    right = drop_null_keys(right, keys)
    sample_sources = {
        "left": left if left_keys is None else left_keys,
        # Semi and anti joins must see each left row exactly once, so never split the right side.
        "right": right.limit(0) if is_filter_join else right,
    }
    hot_keys = stage(
        union_all(
            _find_hot_keys(sample_sources[side], keys, side) for side in sample_sources
        )
        .groupBy("_hot_key")
        .agg(
            *(
                F.max(f"_{side}_pieces").alias(f"_{side}_pieces")
                for side in sample_sources
            )
        )
    )
    if hot_keys.isEmpty():
        return left.join(right, keys, how).select(*columns)

    joined = _add_salt(left, keys, hot_keys, "left", "right").join(
        _add_salt(right, keys, hot_keys, "right", "left"),
        [*keys, "_left_salt", "_right_salt"],
        how,
    )
    if how == "left":
        # A row is only replicated if its key exists on the right, so it matches in some bucket.
        # Drop replicas that landed in an empty bucket so they don't appear as unmatched rows.
        joined = joined.where(~F.col("_left_copied") | F.isnotnull("_right_copied"))
    return joined.select(*columns)


def sparse_filter_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Run a semi or anti `balanced_join` where few rows match, shuffling only candidate rows.

    `left` is evaluated more than once.
    """
    right_keys = prepare_join_lookup(right.select(*keys).distinct())
    if fits_broadcast(right_keys):
        return left.join(right_keys, list(keys), how).select(*left.columns)
    flagged = flag_possible_matches(left, right_keys, keys, _MAY_MATCH)
    joined = balanced_join(
        flagged.where(_MAY_MATCH).drop(_MAY_MATCH), right_keys, keys, how
    )
    if how == "left_semi":
        return joined
    return union_all([joined, flagged.where(~F.col(_MAY_MATCH)).drop(_MAY_MATCH)])


def enrich_left(
    base_df: DataFrame,
    lookups: Sequence[ForeignKey],
    normalize: bool = False,
    keep: Materializer | None = None,
) -> DataFrame:
    """Left join each lookup table to `base_df`, adding its non-key columns.

    Unmatched rows get nulls, null keys never match, and duplicate lookup keys fan out the row.
    With `normalize`, string keys are compared ignoring case and trailing spaces.

    Lookups that need a shuffle are joined first, narrowest to widest, to keep the shuffled rows
    as small as possible.

    When identical lookups are reused across calls, as in streaming, pass `keep` to pack them
    only once.
    """

    def build_join_key(df: DataFrame, col: str) -> Column:
        should_normalize = normalize and dict(df.dtypes)[col] == "string"
        return (normalize_join_key(col) if should_normalize else F.col(col)).alias(_KEY)

    added_cols = []
    shuffle_joins = []
    broadcast_joins = []
    packed_joins = []
    for key, table, table_key in lookups:
        base_key = build_join_key(base_df, key)
        lookup = table.select("*", build_join_key(table, table_key)).drop(table_key)
        added_cols += lookup.drop(_KEY).columns
        same_type = base_df.select(base_key).dtypes == lookup.select(_KEY).dtypes
        if fits_broadcast(lookup):
            broadcast_joins.append((base_key, lookup))
        elif same_type and should_pack_lookup(
            base_df, lookup, is_reused=keep is not None
        ):
            packed_joins.append((base_key, lookup))
        else:
            shuffle_joins.append((base_key, lookup))

    enriched = base_df
    for base_key, lookup in (
        sorted(shuffle_joins, key=lambda pair: len(pair[1].columns)) + broadcast_joins
    ):
        enriched = balanced_join(
            enriched.select("*", base_key),
            lookup,
            [_KEY],
            "left",
            left_keys=base_df.select(base_key),
        ).drop(_KEY)
    for base_key, lookup in packed_joins:
        enriched = packed_left_join(
            enriched.select("*", base_key), lookup, _KEY, keep
        ).drop(_KEY)
    return enriched.select(*base_df.columns, *added_cols)


def resolve_dimension_keys(
    facts: DataFrame,
    dimensions: Mapping[str, ForeignKey],
    normalize: bool = False,
    keep: Materializer | None = None,
) -> DataFrame:
    """Replace natural keys with surrogate keys; `dimensions` is keyed by surrogate key column.

    Facts with an unmatched natural key are retained with a null surrogate key.
    """
    key_lookups = [
        link._replace(table=link.table.select(link.table_key, surrogate_key))
        for surrogate_key, link in dimensions.items()
    ]
    return enrich_left(facts, key_lookups, normalize, keep).drop(
        *(link.key for link in key_lookups)
    )


def _build_missing_key_lookup(
    df: DataFrame, flag: str, link: ForeignKey
) -> tuple[Column, DataFrame, Column]:
    """Return a join key expression, a (`_key`, `flag`) lookup table and a missing-key predicate.

    Dense integer keys, such as surrogate keys, use a bitmap. Otherwise, if the referenced table
    has too many keys to broadcast, the lookup holds the missing keys instead. Finding them
    shuffles only distinct keys, and there are usually few enough to avoid shuffling `df`.
    """
    source_keys = df.select(link.key)
    referenced_keys = link.table.select(link.table_key)
    if {dtype for _, dtype in source_keys.dtypes + referenced_keys.dtypes} <= {
        "int",
        "bigint",
    }:
        bitmap = prepare_join_lookup(
            build_key_bitmap(referenced_keys, link.table_key).toDF("_key", flag)
        )
        if can_join_without_shuffle(df, bitmap):
            word_index, mask = bitmap_word_and_mask(link.key)
            return (
                word_index,
                bitmap,
                F.coalesce(F.col(flag).bitwiseAND(mask) == 0, F.lit(True)),
            )

    known_keys = prepare_join_lookup(referenced_keys.toDF("_key").distinct())
    if fits_broadcast(known_keys):
        lookup, is_missing = known_keys, F.isnull(flag)
    else:
        distinct_source_keys = source_keys.toDF("_key").distinct()
        lookup = stage(distinct_source_keys.join(known_keys, "_key", "left_anti"))
        is_missing = F.isnull(link.key) | F.isnotnull(flag)
    return F.col(link.key), lookup.withColumn(flag, F.lit(True)), is_missing


def flag_missing_keys(df: DataFrame, links: Mapping[str, ForeignKey]) -> DataFrame:
    """Add a flag per foreign key that is true if the key is null or not in the referenced table.

    Rows are never duplicated. The key columns of `df` may be evaluated more than once.
    """
    keys, tables, predicates = zip(
        *(_build_missing_key_lookup(df, flag, link) for flag, link in links.items())
    )
    join_keys = {f"_sought_{flag}": key for flag, key in zip(links, keys)}
    lookups = [ForeignKey(key, table, "_key") for key, table in zip(join_keys, tables)]
    enriched = enrich_left(df.withColumns(join_keys), lookups)
    return enriched.withColumns(dict(zip(links, predicates))).drop(*join_keys)


def missing_from_any(df: DataFrame, links: Mapping[str, ForeignKey]) -> DataFrame:
    """Return rows flagged at least once by `flag_missing_keys`, including the flag columns."""
    return flag_missing_keys(df, links).where(any_of(F.col(flag) for flag in links))


def _filter_by_all_links(
    df: DataFrame, links: Sequence[ForeignKey], missing: bool
) -> DataFrame:
    flags = {f"_missing_{i}": link for i, link in enumerate(links)}
    has_mismatch = any_of(F.col(flag) != missing for flag in flags)
    return flag_missing_keys(df, flags).where(~has_mismatch).drop(*flags)


def present_in_all(df: DataFrame, links: Sequence[ForeignKey]) -> DataFrame:
    """Return rows whose keys exist in every referenced table."""
    return _filter_by_all_links(df, links, missing=False)


def missing_from_all(df: DataFrame, links: Sequence[ForeignKey]) -> DataFrame:
    """Return rows whose keys are absent from every referenced table, with SQL NOT IN semantics.

    Nulls are treated as unknown: a null key in a referenced table excludes all rows, and a row
    with a null key only counts as absent from an empty table. Spark's built-in NOT IN gives the
    same result but always broadcasts the table, regardless of size.
    """
    for link in links:
        row_count, non_null_count = link.table.agg(
            F.count("*"), F.count(link.table_key)
        ).first()
        if non_null_count < row_count:
            return df.where(F.lit(False))
        if row_count > 0:
            df = drop_null_keys(df, [link.key])
    return _filter_by_all_links(df, links, missing=True)


def not_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Apply `missing_from_all` against a single table."""
    return missing_from_all(df, [ForeignKey(key, other, other_key)])
