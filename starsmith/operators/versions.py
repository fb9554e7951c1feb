"""Deduplication and validity periods for versioned records.

A plain window partitioned by the record key would send all of its versions to one task. These
operators avoid skew even when a single key or duplicated row makes up much of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsmith.functions.dates import truncate_to_date

_PIECE, _FINALIST = "_piece", "_finalist"
_MAX_SALT_BUCKETS = 1024


def max_struct(cols: Sequence[str]) -> Column:
    """Aggregate to the maximum struct of `cols`, compared field by field with nulls lowest."""
    return F.max(F.struct(*cols))


def _total_order_columns(
    df: DataFrame, keys: Sequence[str], leading_cols: Sequence[str]
) -> list[str]:
    return [
        *leading_cols,
        *(col for col in df.columns if col not in (*keys, *leading_cols)),
    ]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_col`. Nulls sort lowest.

    Ties are broken by the greatest `tie_breakers` and then by the remaining columns, so the result
    is independent of input order. Each task shuffles only one row per key.
    """
    order_cols = _total_order_columns(df, keys, [order_col, *tie_breakers])
    latest = df.groupBy(*keys).agg(max_struct(order_cols).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def _flag_latest_candidates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    within: Sequence[Column] = (),
) -> tuple[DataFrame, WindowSpec]:
    """Split each key's rows into salt buckets and flag the latest row of each as a candidate.

    Also returns a window that puts a key's candidates in one partition and leaves all other rows
    in their buckets. The salt is derived from the input partition ID, which also spreads exact
    duplicates and, unlike a random salt, is deterministic across task retries.
    """
    bucket = F.struct(F.spark_partition_id() % _MAX_SALT_BUCKETS, *within)
    bucket_window = Window.partitionBy(*keys, _PIECE).orderBy(
        *(F.desc(col) for col in order_cols)
    )
    is_candidate = F.row_number().over(bucket_window) == 1
    flagged = df.withColumn(_PIECE, bucket).withColumn(_FINALIST, is_candidate)
    non_candidate_bucket = F.when(~F.col(_FINALIST), F.col(_PIECE))
    return flagged, Window.partitionBy(*keys, non_candidate_bucket).orderBy(*order_cols)


def all_but_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `latest_per_key` drops, including duplicates of the row it keeps."""
    flagged, candidate_window = _flag_latest_candidates(
        df, keys, _total_order_columns(df, keys, [order_col, *tie_breakers])
    )
    is_latest = F.col(_FINALIST) & F.lead(_FINALIST).over(candidate_window).isNull()
    return (
        flagged.withColumn("_kept", is_latest)
        .where(~F.col("_kept"))
        .select(*df.columns)
    )


def derive_validity(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Set `end_col` to the day before the key's next version starts; null for the last version.

    Versions are ordered by `start_col`, then `tie_breakers`, with nulls first. A version superseded
    on its start date ends before it starts, and one followed by a null start date gets a null end
    date. Only the last version of a day needs to look beyond that day, so a key's candidate window
    holds at most one row per day and salt bucket.
    """
    start_date = truncate_to_date(start_col)
    flagged, candidate_window = _flag_latest_candidates(
        df, keys, [start_col, *tie_breakers], within=[start_date]
    )
    next_start = F.when(
        F.col(_FINALIST), F.lead(start_date).over(candidate_window)
    ).otherwise(start_date)
    return flagged.withColumn(end_col, F.date_sub(next_start, 1)).drop(
        _PIECE, _FINALIST
    )


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose `end_col` is null."""
    return df.where(F.isnull(end_col))
