"""Cube aggregation with exact distinct counts that avoids expanding every row per grouping set.

Spark's built-in cube over three dimensions with two distinct counts makes 24 copies of each row.
Here the input is pre-aggregated to one row per counted value and base (finest-grain) cell. For each
grouping level, a row is flagged if it is the value's first occurrence in its cell at that level.
The flags are additive, so only the base cells go through the cube. A value has at most one row per
base cell, regardless of its frequency.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.functions.columns import total

Axes = tuple[str, str, str]


def _with_first_flags(df: DataFrame, dims: Axes) -> DataFrame:
    """Add a `_first_<level>` first-occurrence flag for each of the eight grouping levels.

    Each subset of three dimensions is a prefix of one of their rotations, so three sorts suffice.
    """
    bits = dict(zip(dims, (4, 2, 1), strict=True))
    flags = {0: F.lit(True)}
    for rotation in range(3):
        order = dims[rotation:] + dims[:rotation]
        window = Window.partitionBy("_value", "_of").orderBy(*order[:2])
        flags.setdefault(7, F.row_number().over(window) == 1)
        for prefix_len in (1, 2):
            cell, level = F.struct(*order[:prefix_len]), sum(
                bits[dim] for dim in order[prefix_len:]
            )
            flags[level] = ~cell.eqNullSafe(F.lag(cell).over(window))
    return df.withColumns({f"_first_{level}": flag for level, flag in flags.items()})


def cube_with_distinct_counts(
    df: DataFrame, dims: Axes, distinct: Mapping[str, str], sums: Mapping[str, Column]
) -> DataFrame:
    """Return grouping_level, the dimensions, distinct counts and sums for all eight grouping sets.

    `distinct` maps output names to the string or integer columns whose distinct non-null values are
    counted, and needs at least one entry. grouping_level is a bitmask in which 4, 2 and 1 mean that
    the first, second and third dimension, respectively, is rolled up.
    """
    distinct_cols = F.array(*(F.col(col).cast("string") for col in distinct.values()))
    pre_aggregated = (
        df.select("*", F.posexplode(distinct_cols).alias("_of", "_value"))
        .groupBy(*dims, "_of", "_value")
        .agg(
            *(F.sum(F.when(F.col("_of") == 0, sums[name])).alias(name) for name in sums)
        )
    )

    def count_first_flags(position: int) -> Column:
        is_counted = (F.col("_of") == position) & F.isnotnull("_value")
        return F.array(
            *(F.count_if(is_counted & F.col(f"_first_{level}")) for level in range(8))
        )

    def count_at_grouping_level(name: str) -> Column:
        per_level = F.array(*(F.sum(F.col(name)[level]) for level in range(8)))
        return per_level[F.grouping_id().cast("int")].alias(name)

    totals = [total(name).alias(name) for name in sums]
    base_cells = (
        _with_first_flags(pre_aggregated, dims)
        .groupBy(*dims)
        .agg(
            *(count_first_flags(i).alias(name) for i, name in enumerate(distinct)),
            *totals,
        )
    )
    level = F.grouping_id().cast("int").alias("grouping_level")
    cube = base_cells.cube(*dims).agg(
        level, *map(count_at_grouping_level, distinct), *totals
    )
    return cube.select("grouping_level", *dims, *distinct, *sums)
