"""Data-quality checks. Each returns its violations, so an empty result means that it passed."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, any_null, any_of, as_column, total
from starsmith.functions.dates import timestamp_literal
from starsmith.functions.money import (
    violates_amount_rule,
    repair_amount,
    repair_unit_price,
)
from starsmith.functions.text import Side, has_outer_space
from starsmith.operators.frames import union_all, union_with_label
from starsmith.operators.joins import ForeignKey, enrich_left
from starsmith.operators.profiling import unpivot_columns, distinct_rows, group_counts
from starsmith.sources.staging import prepare_join_lookup

# The plausible range of a date written as a yyyyMMdd integer.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101


def any_has_outer_space(cols: Sequence[str], side: Side = "both") -> Column:
    """Return the violation condition for `check_whitespace`."""
    return any_of(has_outer_space(col, side) for col in cols)


def is_null_or_negative(col: str) -> Column:
    """Return the violation condition for `check_non_negative`."""
    return F.isnull(col) | (F.col(col) < 0)


def is_after_any(first_col: str, later_cols: Sequence[str]) -> Column:
    """Return the violation condition for `check_date_order`."""
    return F.col(first_col) > (
        F.least(*later_cols) if len(later_cols) > 1 else F.col(*later_cols)
    )


def is_invalid_int_date(
    col: ColumnOrName, earliest: int = EARLIEST_INT_DATE, latest: int = LATEST_INT_DATE
) -> Column:
    """Return the violation condition for `check_int_dates`."""
    return ~as_column(col).between(earliest, latest)


def is_out_of_bounds(col: str, earliest: date, as_of: datetime) -> Column:
    """Return the violation condition for `check_date_bounds`."""
    return ~F.col(col).between(earliest, timestamp_literal(as_of).cast("date"))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and keys with any null column, even if unique, with their row_count."""
    return group_counts(df, keys).where((F.col("row_count") > 1) | any_null(keys))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their duplicate_count. Null is treated as a regular value."""
    return group_counts(df, keys, min_count=2, name="duplicate_count")


def check_join_fanout(
    base: DataFrame, lookups: Sequence[ForeignKey], key: str
) -> DataFrame:
    """Return the `key` values that would have multiple rows after `enrich_left`, with row_count.

    Match counts are multiplied instead of joining the matching rows, so this also detects a fan-out
    too large to materialise.
    """
    match_counts = {}
    for i, lookup in enumerate(lookups):
        counts = group_counts(
            lookup.table, [lookup.table_key], min_count=2, name=f"_matches_{i}"
        )
        match_counts[f"_matches_{i}"] = lookup._replace(
            table=prepare_join_lookup(counts)
        )
    fanout = math.prod(
        (F.coalesce(col, F.lit(1)) for col in match_counts), start=F.lit(1)
    )
    return (
        enrich_left(base, list(match_counts.values()))
        .groupBy(key)
        .agg(F.sum(fanout).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_whitespace(
    df: DataFrame, cols: Sequence[str], side: Side = "both"
) -> DataFrame:
    """Return rows in which any of the columns has a leading or trailing space."""
    return df.where(any_has_outer_space(cols, side))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Return rows in which the column is null or negative."""
    return df.where(is_null_or_negative(col))


def check_date_order(
    df: DataFrame, first_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows in which `first_col` is after any of the dates in `later_cols`. Nulls pass."""
    return df.where(is_after_any(first_col, later_cols))


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows in which `end` is before `start`. A null start or end passes."""
    return check_date_order(df, start, [end])


def check_int_dates(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = (),
    earliest: int = EARLIEST_INT_DATE,
    latest: int = LATEST_INT_DATE,
) -> DataFrame:
    """Return out-of-range yyyyMMdd integers as the `keep` columns, column_name and bad_value.

    The bounds catch zero, negatives and wrong lengths, but not nulls or invalid dates such as
    20230231. Sources use zero as a sentinel for "no date", so it is reported as null.
    """
    invalid_df = df.where(
        any_of(is_invalid_int_date(col, earliest, latest) for col in cols)
    )
    return (
        unpivot_columns(invalid_df, cols, keep)
        .where(is_invalid_int_date("value", earliest, latest))
        .select(*keep, "column_name", F.nullifzero("value").alias("bad_value"))
    )


def check_date_bounds(
    df: DataFrame, col: str, earliest: date, as_of: datetime
) -> DataFrame:
    """Return the dates before `earliest` or after `as_of`, with their row_count. Nulls pass."""
    return group_counts(df.where(is_out_of_bounds(col, earliest, as_of)), [col])


def check_amount_rule(
    df: DataFrame, amount: str, quantity: str, price: str, allow_negative: bool = False
) -> DataFrame:
    """Return the value combinations flagged by `violates_amount_rule`, with their line_count."""
    invalid_df = df.where(violates_amount_rule(amount, quantity, price, allow_negative))
    return group_counts(invalid_df, [amount, quantity, price], name="line_count")


def preview_repairs(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return each invalid combination of raw values, prefixed `old_`, with its repaired values.

    Negative values that are consistent with each other count as valid here.
    """
    invalid_df = df.where(
        violates_amount_rule(amount, quantity, price, allow_negative=True)
    )
    return distinct_rows(invalid_df, [amount, quantity, price]).select(
        F.col(amount).alias(f"old_{amount}"),
        quantity,
        F.col(price).alias(f"old_{price}"),
        repair_amount(amount, quantity, price).alias(amount),
        repair_unit_price(amount, quantity, price).alias(price),
    )


def compare_key_domains(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the non-null keys that appear in only one of two single-column tables.

    The result has key_value as a string, side ('left' or 'right') and that side's row_count.
    Counting both sides in one aggregation avoids a join, so skewed keys cost nothing extra.
    """
    keys = union_with_label(
        "side", {"left": left.toDF("key"), "right": right.toDF("key")}
    ).dropna()
    counts = keys.groupBy("key").agg(
        F.count_if(F.col("side") == "left").alias("on_left"),
        F.count("*").alias("row_count"),
    )
    left_count = F.col("on_left")
    return counts.where(left_count.isin(0, F.col("row_count"))).select(
        F.col("key").cast("string").alias("key_value"),
        F.when(left_count > 0, "left").otherwise("right").alias("side"),
        "row_count",
    )


class Check(NamedTuple):
    """A quality report check that counts the `rows` matching `offends`, or all rows if it is None.

    With `keys`, it counts the distinct key values among those rows instead. With `primary`, it
    counts only the key values that `check_primary_key` would report.

    A `listing`, such as a column's distinct values, is informational and neither passes nor fails.
    `table_rows` is an optional aggregate over `rows` that gives the table's row count.
    """

    table_name: str
    title: str
    rows: DataFrame
    offends: Column | None = None
    listing: bool = False
    table_rows: Column | None = None
    keys: Sequence[str] = ()
    primary: bool = False

    @property
    def condition(self) -> Column:
        """The predicate that selects the rows to count."""
        return F.lit(True) if self.offends is None else self.offends


def _count_by_check_key(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return the row_count per check_no and key value, in a single pass over `df`."""
    key_cols = list(
        dict.fromkeys(col for check in checks.values() for col in check.keys)
    )
    group_cols = ["check_no", "has_null", *(f"key_{i}" for i in range(len(key_cols)))]

    def build_group_key(check_no: int, check: Check) -> Column:
        has_null = any_null(check.keys) if check.primary else F.lit(False)
        values = (F.when(F.lit(col in check.keys), F.col(col)) for col in key_cols)
        fields = zip([F.lit(check_no), has_null, *values], group_cols)
        return F.when(
            check.condition, F.struct(*(field.alias(name) for field, name in fields))
        )

    exploded = df.select(
        F.inline(F.array(*(build_group_key(*item) for item in checks.items())))
    )
    return group_counts(exploded.where(F.isnotnull("check_no")), group_cols)


def _count_violations(check_no: int, check: Check) -> Column:
    """Return a check's violation count as an aggregate over `_count_by_check_key` output."""
    matches_check = F.col("check_no") == check_no
    count = F.col("row_count")
    if check.primary:
        return F.count_if(matches_check & ((count > 1) | F.col("has_null")))
    return (
        F.count_if(matches_check) if check.keys else total(F.when(matches_check, count))
    )


def _build_report_rows(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    has_keys = any(check.keys for check in checks.values())
    if has_keys and any(check.table_rows is not None for check in checks.values()):
        raise ValueError("table_rows and keys cannot be used on the same DataFrame")
    results = []
    for check_no, check in checks.items():
        violations = (
            _count_violations(check_no, check)
            if has_keys
            else F.count_if(check.condition)
        )
        passed = F.lit(None).cast("boolean") if check.listing else violations == 0
        labels = (F.lit(value) for value in (check_no, check.table_name, check.title))
        results.append(
            F.struct(
                *labels, F.lit(check.table_rows).cast("bigint"), violations, passed
            )
        )
    input_df = _count_by_check_key(df, checks) if has_keys else df
    columns = ["check_no", "table_name", "title", "table_rows", "result_rows", "passed"]
    return (
        input_df.agg(F.array(*results).alias("lines"))
        .select(F.inline("lines"))
        .toDF(*columns)
    )


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: check_no, table_name, title, table_rows, result_rows and passed.

    Checks on the same DataFrame share a single scan and at most one group-by.
    """
    checks_by_df = defaultdict(dict)
    for check_no, check in enumerate(checks, start=1):
        checks_by_df[check.rows][check_no] = check
    return union_all(
        _build_report_rows(df, df_checks) for df, df_checks in checks_by_df.items()
    )
