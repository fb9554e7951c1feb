"""Test frequent itemsets, connected components and fuzzy matching against brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from starsmith.operators import baskets as mining
from starsmith.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starsmith.operators.components import connected_components, link_to_min_node
from starsmith.operators.spelling import find_nearest_matches
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    sizes = [1, 2, 3, 3, 4] * 5 + [5, 5, 6, 7, 14]
    return [sorted(rng.sample(["", " a", *"abcdefghijk😀"], size)) for size in sizes]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket int, item string", rows)


def count_frequent_itemsets(baskets, sizes, min_support):
    subsets = (
        itemset
        for basket in baskets
        for k in sizes
        for itemset in combinations(basket, k)
    )
    return {
        items: count
        for items, count in Counter(subsets).items()
        if count >= min_support
    }


@pytest.mark.parametrize(
    ("min_support", "ordinary_items"), [(3, 100), (3, 3), (1, 3), (4, 1)]
)
def test_frequent_pairs_are_independent_of_bulk_basket_threshold(
    spark, baskets, min_support, ordinary_items
):
    pairs_df = find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_support, ordinary_items
    )
    expected = count_frequent_itemsets(baskets, [2], min_support)
    assert to_multiset(pairs_df) == to_multiset(
        (*items, count) for items, count in expected.items()
    )


@pytest.mark.parametrize("ordinary_items", [100, 4])
def test_finds_frequent_itemsets_of_all_sizes(spark, baskets, ordinary_items):
    expected = count_frequent_itemsets(baskets, range(2, 15), 3)
    assert max(map(len, expected)) >= 4
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), 3, ordinary_items
    )
    assert to_multiset(itemsets_df) == to_multiset(expected.items())


def test_bulk_baskets_count_toward_support_without_pair_enumeration(spark):
    # Enumerating the pairs in these baskets would produce ten billion rows.
    bulk_df = spark.range(200_000).selectExpr(
        "int(-1 - id % 2) basket", "string(id div 2) item"
    )
    items_df = make_basket_items_df(
        spark, [["1", "2"], ["1", "2"], ["3", "4"], ["5", "x"]]
    ).union(bulk_df)
    assert to_multiset(find_frequent_pairs(items_df, 3)) == to_multiset(
        [("1", "2", 4), ("3", "4", 3)]
    )


def test_identical_baskets_each_count_toward_support(spark):
    items_df = make_basket_items_df(spark, [["a", "b", "c"]] * 50 + [["a", "b"]] * 7)
    expected = [
        (["a", "b"], 57),
        (["a", "c"], 50),
        (["b", "c"], 50),
        (["a", "b", "c"], 50),
    ]
    assert to_multiset(find_frequent_itemsets(items_df, 20)) == to_multiset(expected)


def test_items_below_min_support_are_pruned_before_pairing(spark, monkeypatch):
    paired_items = set()
    original_pairs = mining._ordinary_pairs

    def spy_pairs(baskets_df):
        paired_items.update(
            name
            for row in baskets_df.collect()
            for item in row["items"]
            for name in item
        )
        return original_pairs(baskets_df)

    monkeypatch.setattr(mining, "_ordinary_pairs", spy_pairs)
    items_df = make_basket_items_df(
        spark, [["a", "b", "twice"], ["a", "b", "twice"], ["a", "b", "once"]]
    )
    assert to_multiset(find_frequent_itemsets(items_df, 3)) == to_multiset(
        [(["a", "b"], 3)]
    )
    assert paired_items == {"a", "b"}


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 3_000))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1)]
    edges_df = make_df(
        spark, "node int, parent int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, 0) for node in range(1, 200)] + [(-1, -3), (-2, -3)]
    expected += [(node, 1_000) for node in [*range(1_001, 3_000), 5_000]]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_link_to_min_node_emits_one_edge_per_non_min_member(spark):
    members_df = make_df(
        spark, "id int, k string", [(3, "a"), (1, "a"), (2, "a"), (2, "a"), (4, "b")]
    )
    assert to_multiset(link_to_min_node(members_df, ["k"], "id")) == to_multiset(
        [(2, 1), (3, 1)]
    )


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_nearest_matches_are_complete_and_deduplicated(spark):
    words = [
        "".join(chars) for size in range(6) for chars in product("AB😀", repeat=size)
    ]
    long_word = "AB" * 40
    vocabulary = [
        *random.Random(7).sample(words, 25),
        "ab",
        " AB",
        long_word,
        long_word + "A",
        long_word[:64],
    ]
    queries = [
        *words,
        "ab ",
        long_word[1:],
        long_word + "B",
        "X" + long_word + "X",
        long_word[:63],
        long_word[:65],
    ]

    def brute_force_match(query):
        distances = {
            k: edit_distance(query.strip().upper(), k.strip().upper())
            for k in vocabulary
        }
        min_distance = min(distances.values())
        candidates = [
            k for k, distance in distances.items() if distance == min_distance
        ]
        return (
            (min_distance, len(candidates), min(candidates))
            if min_distance <= 1
            else (None, 0, None)
        )

    vocabulary_df = make_df(spark, "k string", zip([*vocabulary, *vocabulary, None]))
    actual = find_nearest_matches(
        make_df(spark, "q string", zip(queries)), "q", vocabulary_df, "k"
    )
    assert to_multiset(actual) == to_multiset(
        (query, *brute_force_match(query)) for query in queries
    )


def test_nearest_matches_avoid_quadratic_time_on_long_strings(spark):
    queries_df = make_df(spark, "q string", [("ab" * 500_000,), ("abc",)])
    vocabulary_df = make_df(spark, "k string", [("cd" * 400_000,), ("abd",)])
    actual = find_nearest_matches(queries_df, "q", vocabulary_df, "k").select(
        "distance", "suggestion"
    )
    assert to_multiset(actual) == to_multiset([(None, None), (1, "abd")])
