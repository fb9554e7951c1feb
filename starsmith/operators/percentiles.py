"""Exact integer percentiles, computed from histograms instead of sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.functions.columns import integer_divide
from starsmith.operators.ordering import OrderedRows
from starsmith.operators.profiling import distinct_values, group_counts

_BLOCK_BITS = 16


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add last_position (the inclusive cumulative row count within the group) and group_size.

    All distinct values of a group go to one task, so use this only for columns with bounded
    cardinality, such as day counts. `exact_percentiles` has no such restriction.
    """
    group_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_position": F.sum(count_col).over(group_window.orderBy(value_col)),
            "group_size": F.sum(count_col).over(group_window),
        }
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate the output of `with_cumulative_counts` to a nearest-rank percentile.

    This is the value at position ceil(percent * group_size / 100).
    """
    meets_rank = F.col("last_position") * 100 >= F.col("group_size") * percent
    return F.min(F.when(meets_rank, F.col(value_col)))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with the named percentiles of a non-null integer column.

    Cumulative counts are computed within blocks of 65,536 consecutive integers and then across
    blocks, so for 32-bit values no window exceeds 65,536 rows, regardless of group size.
    """
    # Make the block non-nullable so the join adds no null filter and both sides reuse one histogram.
    block = F.zeroifnull(F.shiftright(value_col, _BLOCK_BITS)).alias("block")
    histogram = group_counts(df, [*keys, value_col]).select(
        F.struct(*keys).alias("group"), block, value_col, "row_count"
    )
    block_sizes = histogram.groupBy("group", "block").agg(
        F.sum("row_count").alias("size")
    )
    block_offsets = with_cumulative_counts(
        block_sizes, ["group"], "block", "size"
    ).selectExpr("group", "block", "group_size", "last_position - size AS earlier")
    position_in_block = F.sum("row_count").over(
        Window.partitionBy("group", "block").orderBy(value_col)
    )
    return (
        histogram.join(block_offsets, ["group", "block"])
        .withColumn("last_position", F.col("earlier") + position_in_block)
        .groupBy("group")
        .agg(
            *(
                percentile_of(value_col, percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
        .select("group.*", *percentiles)
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` for each non-null integer metric, where higher is better.

    The score is 1 + floor(levels * W / N), where W of the N rows have a strictly lower value.
    Unlike `ntile`, this never splits ties and avoids a single-partition window. Only the minimum
    value for each score is collected, and rows are scored against those thresholds. `df` should
    be staged.
    """
    row_count = max(df.count(), 1)
    values = df.select(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )
    ranked = OrderedRows.of(
        distinct_values(values, list(metrics)), ["column_name"], ["value"]
    )
    count_below = F.col("so_far") - F.col("row_count")
    thresholds = (
        ranked.with_running_totals(so_far=F.col("row_count"))
        .rows()
        .groupBy(
            "column_name",
            (integer_divide(count_below * levels, row_count) + 1).alias("score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        candidate_scores = (
            F.when(metrics[name] >= row.lowest, row.score)
            for row in thresholds
            if row.column_name == name
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return df.withColumns({name: score_metric(name) for name in metrics})
