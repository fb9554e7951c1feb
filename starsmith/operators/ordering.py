"""Globally ordered row numbering and window functions without a single-partition bottleneck.

The table is sorted into range partitions of similar size and materialized, so every later step
sees the same boundaries. Each partition is processed independently, then adjusted with values
carried over from preceding or following partitions. The carry-over has at most one row per
partition, regardless of table size.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName
from starsmith.sources.staging import checkpoint, stage

_RANGE = "_range"
_SLOT = "_slot"
_CARRIED = "_carried"

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_SLOTS_PER_RANGE = 1 << 33


def sort_rows(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally; columns given by name sort ascending, nulls first and strings by code point.

    Ties are broken by input partition ID. This lets Spark split a long run of equal rows across
    tasks, which it never does for identical sort keys.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .sort(*cols, "_origin")
        .drop("_origin")
    )


def _sort_with_positions(
    df: DataFrame, order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    row_index = F.monotonically_increasing_id() % _SLOTS_PER_RANGE
    return sort_rows(df, order_cols).withColumns(
        {_RANGE: F.spark_partition_id(), _SLOT: row_index}
    )


def assign_surrogate_key(
    df: DataFrame,
    name: str,
    order_cols: Sequence[ColumnOrName],
    start: int = 1,
    keep_sorted: bool = False,
) -> DataFrame:
    """Prepend a surrogate key column, numbered consecutively from `start` in the given order.

    Keys are computed eagerly and are stable across evaluations of the result. With `keep_sorted`,
    the result's partitions and rows also preserve the sort order.
    """
    sorted_df = (checkpoint if keep_sorted else stage)(
        _sort_with_positions(df, order_cols)
    )
    partition_sizes = dict(sorted_df.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE}]"
    )
    return sorted_df.select((partition_offset + F.col(_SLOT)).alias(name), *df.columns)


class OrderedRows:
    """Window functions over groups of any size.

    Rows are ordered by `keys`, which must not be null, then by the `order_cols` passed to
    `OrderedRows.of`. With no keys, the whole table is one group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._within_range = Window.partitionBy(_RANGE, *keys).orderBy(_SLOT)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[ColumnOrName]
    ) -> "OrderedRows":
        """Sort and stage `df`."""
        return cls(stage(_sort_with_positions(df, [*keys, *order_cols])), keys)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop(_RANGE, _SLOT)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows, preserving order. The result is staged so upstream steps run only once."""
        return OrderedRows(stage(self._rows.where(condition)), self._keys)

    def with_previous(self, name: str, col: str) -> "OrderedRows":
        """Add the value of `col` from the group's previous row, like `lag`."""
        return self._with_neighbour(name, col, F.lag, F.max_by)

    def with_next(self, name: str, col: str) -> "OrderedRows":
        """Add the value of `col` from the group's next row, like `lead`."""
        return self._with_neighbour(name, col, F.lead, F.min_by)

    def with_running_totals(self, **amounts: Column) -> "OrderedRows":
        """Add running totals of non-null amounts within each group, including the current row."""

        def sum_preceding_ranges(range_window: WindowSpec) -> Column:
            preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
            sums = (
                F.sum(f"{_CARRIED}.{name}").over(preceding).alias(name)
                for name in amounts
            )
            return F.when(F.row_number().over(range_window) > 1, F.struct(*sums))

        range_totals = F.struct(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        running_window = self._within_range.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window)
            + F.coalesce(f"{_CARRIED}.{name}", F.lit(0))
            for name, amount in amounts.items()
        }
        return self._extended(totals, range_totals, sum_preceding_ranges)

    def _with_neighbour(
        self,
        name: str,
        col: str,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> "OrderedRows":
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(col)
        adjacent_value = F.coalesce(
            offset_fn(wrapped).over(self._within_range), _CARRIED
        )[col]
        return self._extended(
            {name: adjacent_value},
            boundary_agg(wrapped, _SLOT),
            lambda range_window: offset_fn(_CARRIED).over(range_window),
        )

    def _extended(
        self,
        columns: dict[str, Column],
        range_agg: Column,
        carry_over_fn: Callable[[WindowSpec], Column],
    ) -> "OrderedRows":
        """Add columns that can use values carried over from the group's other range partitions.

        Only one group can span each boundary, so the broadcast has fewer rows than there are
        partitions.
        """
        group_cols = [_RANGE, *self._keys]
        carry_over = (
            self._rows.groupBy(*group_cols)
            .agg(range_agg.alias(_CARRIED))
            .withColumn(
                _CARRIED, carry_over_fn(Window.partitionBy(*self._keys).orderBy(_RANGE))
            )
            .where(F.isnotnull(_CARRIED))
        )
        joined = self._rows.join(F.broadcast(carry_over), group_cols, "left")
        return OrderedRows(joined.withColumns(columns).drop(_CARRIED), self._keys)
