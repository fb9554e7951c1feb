"""Test the distributed row numbering and window operators against built-in window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsmith.operators.cubes import cube_with_distinct_counts
from starsmith.operators.ordering import OrderedRows, assign_surrogate_key, sort_rows
from starsmith.operators.percentiles import exact_percentiles, with_quantile_scores
from starsmith.operators.versions import all_but_latest, derive_validity, latest_per_key
from tests.support import to_multiset, make_df, max_partition_fraction


@pytest.fixture(scope="module")
def versions(no_broadcast):
    """Return skewed data: a third of the rows are identical, and another third share their key."""
    return no_broadcast.range(6_000, numPartitions=32).selectExpr(
        "IF(id % 3 < 2, 0, nullif(id % 400, 7)) AS k",
        "TIMESTAMP_NTZ'2024-01-01' + INTERVAL 7 HOURS * IF(id % 3 = 0, 5, nullif(id % 23, 1)) AS t",
        "IF(id % 3 = 0, 0, nullif(id % 5, 2)) AS v",
    )


def test_sort_puts_nulls_first_and_text_in_code_point_order(no_broadcast):
    expected = [None, "", " a", "B", "a", "é", "～", "😀"]
    df = make_df(no_broadcast, "x string", zip(reversed(expected)))
    assert [row.x for row in sort_rows(df, ["x"]).collect()] == expected


@pytest.mark.parametrize("keep_sorted", [False, True])
def test_surrogate_keys_match_global_row_number(versions, keep_sorted):
    order_by = ["k", F.desc("t"), "v"]
    numbered_df = assign_surrogate_key(
        versions, "key", order_by, start=2**31, keep_sorted=keep_sorted
    )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    assert to_multiset(numbered_df) == to_multiset(
        versions.select(row_number + (2**31 - 1), "*")
    )


def test_surrogate_keys_preserve_sort_order_without_skew(versions):
    numbered_df = assign_surrogate_key(
        versions, "key", versions.columns, keep_sorted=True
    )
    assert [row.key for row in numbered_df.collect()] == list(range(1, 6_001))
    assert max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("keys", [["k"], []])
def test_window_operators_span_range_partitions(no_broadcast, keys):
    df = no_broadcast.range(3_000).selectExpr(
        "IF(id % 3 > 0, 50, id % 100) AS k", "id", "nullif(id % 2, 0) AS v"
    )
    # This filter empties entire range partitions in the middle of the largest group.
    row_filter = ~F.col("id").between(500, 2_500)
    actual = (
        OrderedRows.of(df, keys, ["id"])
        .with_previous("before", "v")
        .where(row_filter)
        .with_next("after", "v")
        .with_running_totals(n=F.lit(1), sum=F.col("id"))
        .rows()
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected = (
        df.withColumn("before", F.lag("v").over(window))
        .where(row_filter)
        .withColumn("after", F.lead("v").over(window))
        .withColumns({"n": F.count("*").over(window), "sum": F.sum("id").over(window)})
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_union_of_latest_and_superseded_rows_equals_input(versions):
    window = Window.partitionBy("k").orderBy(F.desc("t"), F.desc("v"))
    expected = (
        versions.withColumn("n", F.row_number().over(window)).where("n = 1").drop("n")
    )
    latest_df = latest_per_key(versions, ["k"], "t")
    superseded_df = all_but_latest(versions, ["k"], "t")
    assert to_multiset(latest_df) == to_multiset(expected)
    assert to_multiset(latest_df) + to_multiset(superseded_df) == to_multiset(versions)
    assert max_partition_fraction(superseded_df) < 0.25


def test_derive_validity_matches_lead_without_skew(versions):
    next_start = (
        F.lead("t").over(Window.partitionBy("k").orderBy("t", "v")).cast("date")
    )
    actual = derive_validity(versions, ["k"], "t", "until", ["v"])
    assert to_multiset(actual) == to_multiset(
        versions.withColumn("until", F.date_sub(next_start, 1))
    )
    assert max_partition_fraction(actual.where("until IS NOT NULL")) < 0.25


def test_cube_matches_builtin_cube(no_broadcast):
    cardinalities = {"a": 3, "b": 4, "c": 2, "x": 40, "y": 900}
    df = no_broadcast.range(2_000).selectExpr(
        "id",
        *(
            f"nullif(pmod(hash(id, '{col}'), {cardinalities[col]}), 0) AS {col}"
            for col in cardinalities
        ),
    )
    actual = cube_with_distinct_counts(
        df, tuple("abc"), {"xs": "x", "ys": "y"}, {"s": df.id}
    )
    expected = df.cube(*"abc").agg(
        F.count_distinct("x"), F.count_distinct("y"), F.sum("id"), F.grouping_id()
    )
    assert to_multiset(
        actual.select(*"abc", "xs", "ys", "s", "grouping_level")
    ) == to_multiset(expected)


def test_percentiles_are_exact_across_blocks_and_signs(spark):
    groups = {
        "wide": [(i * 7919 % 1009 - 500) * 1000 for i in range(800)],
        None: [4, 1, 3, 2],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    actual = exact_percentiles(
        make_df(spark, "k string, v bigint", rows), ["k"], "v", percentiles
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_quantile_scores_match_rank_and_are_equal_for_ties(no_broadcast):
    df = no_broadcast.range(1_000).selectExpr("IF(id % 2 = 0, 300, id) AS x")
    scored_df = with_quantile_scores(
        df, {"up": F.col("x"), "down": -F.col("x")}, levels=5
    )
    expected = df.selectExpr(
        "x",
        "1 + (rank() OVER (ORDER BY x) - 1) div 200",
        "1 + (rank() OVER (ORDER BY x DESC) - 1) div 200",
    )
    assert to_multiset(scored_df) == to_multiset(expected)
