"""Tests that the join operators match plain joins and distribute hot keys across partitions."""

import pytest

from starsmith.operators import joins
from starsmith.operators.checks import check_join_fanout
from starsmith.operators.joins import (
    ForeignKey,
    balanced_join,
    enrich_left,
    missing_from_any,
    not_in,
    present_in_all,
)
from tests.support import (
    to_multiset,
    make_df,
    max_partition_fraction,
    get_physical_plan,
)


@pytest.fixture(params=["spark", "no_broadcast"])
def session(request):
    return request.getfixturevalue(request.param)


def make_keyed_df(spark, num_rows, key_sql, value_col):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_sql} AS k", f"id AS {value_col}"
    )


def fingerprint(df):
    return df.selectExpr(
        "count(*)", f"sum(hash({', '.join(sorted(df.columns))}))"
    ).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, how):
    # On the left, key 1, null and the unmatched key -5 are hot. On the right, key 2 is hot but
    # occurs in only a few partitions, so most replicas of its left row have no match.
    left_key_sql = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 3 THEN -5 ELSE id END"
    )
    left = make_keyed_df(no_broadcast, 20_000, left_key_sql, "a")
    right = make_keyed_df(no_broadcast, 20_000, "IF(id > 14000, 2, nullif(id, 6))", "b")
    joined = balanced_join(left, right, ["k"], how)
    assert "_left_salt" in get_physical_plan(joined)
    assert fingerprint(joined) == fingerprint(left.join(right, "k", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_when_all_keys_are_treated_as_hot(
    no_broadcast, monkeypatch, how
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 1)
    left = make_keyed_df(no_broadcast, 20, "nullif(id % 5, 0)", "a")
    right = make_keyed_df(no_broadcast, 6, "nullif(id % 3, 0)", "b")
    assert to_multiset(balanced_join(left, right, ["k"], how)) == to_multiset(
        left.join(right, "k", how)
    )


def test_hot_key_on_both_sides_produces_each_pair_once(no_broadcast):
    left = make_keyed_df(no_broadcast, 3_000, "IF(id < 2900, 1, id)", "a")
    right = make_keyed_df(no_broadcast, 3_000, "IF(id < 2950, 1, id)", "b")
    joined = balanced_join(left, right, ["k"], "left")
    assert fingerprint(joined) == fingerprint(left.join(right, "k", "left"))
    assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_distributed_across_partitions(no_broadcast, hot_side):
    skewed = make_keyed_df(no_broadcast, 60_000, "IF(id % 2 = 0, 1, id)", "a")
    unique = make_keyed_df(no_broadcast, 30_000, "id * 2 + 1", "b")
    left, right = (skewed, unique) if hot_side == "left" else (unique, skewed)
    assert max_partition_fraction(left.join(right, "k", "left")) > 0.5
    assert max_partition_fraction(balanced_join(left, right, ["k"], "left")) < 0.25


def test_small_lookup_is_broadcast_without_a_shuffle(spark):
    joined = balanced_join(
        make_keyed_df(spark, 10**9, "id % 2", "a"),
        make_keyed_df(spark, 10, "id", "b"),
        ["k"],
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert "Exchange hashpartitioning" not in get_physical_plan(joined)


def test_enrich_left_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(session):
    base = make_df(session, "k string", [("a",), ("b ",), (None,)])
    lookup = make_df(
        session, "id string, v int", [("a", 1), ("a", 2), ("B", 3), (None, 4)]
    )
    foreign_keys = [ForeignKey("k", lookup, "id")]
    common_rows = [("a", 1), ("a", 2), (None, None)]
    assert to_multiset(enrich_left(base, foreign_keys)) == to_multiset(
        [*common_rows, ("b ", None)]
    )
    assert to_multiset(enrich_left(base, foreign_keys, normalize=True)) == to_multiset(
        [*common_rows, ("b ", 3)]
    )


def test_fanout_is_counted_without_materializing_the_join(spark):
    base = make_df(spark, "id int, k bigint", [(1, 0), (2, 7), (3, None), (3, 7)])
    lookup = ForeignKey("k", make_keyed_df(spark, 2_000_000, "id % 2", "n"), "k")
    assert to_multiset(check_join_fanout(base, [lookup, lookup], "id")) == to_multiset(
        [(1, 10**12), (3, 2)]
    )


@pytest.mark.parametrize(
    ("listed", "absent"), [([1, 1], [2, 2]), ([1, None], []), ([], [1, 2, 2, None])]
)
def test_not_in_follows_sql_null_semantics(session, listed, absent):
    df = make_df(session, "k int", zip([1, 2, 2, None]))
    assert to_multiset(
        not_in(df, "k", make_df(session, "id int", zip(listed)), "id")
    ) == to_multiset(zip(absent))


def test_rows_are_split_into_matched_and_orphaned_without_fanout(session):
    df = make_df(session, "x int, y int", [(1, 1), (1, 2), (None, 1), (2, 2), (2, 2)])
    parents = make_df(session, "id int", [(1,), (1,), (None,)])
    foreign_keys = {
        "no_x": ForeignKey("x", parents, "id"),
        "no_y": ForeignKey("y", parents, "id"),
    }
    assert to_multiset(present_in_all(df, list(foreign_keys.values()))) == to_multiset(
        [(1, 1)]
    )
    assert to_multiset(missing_from_any(df, foreign_keys)) == to_multiset(
        [
            (1, 2, False, True),
            (None, 1, True, False),
            (2, 2, True, True),
            (2, 2, True, True),
        ]
    )
