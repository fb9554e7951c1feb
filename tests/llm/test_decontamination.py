"""Tests for benchmark matching against brute-force and SQL reference implementations."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsmith.llm import decontamination
from starsmith.llm.batches import split_words
from starsmith.llm.decontamination import (
    Benchmark,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from starsmith.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from starsmith.llm.suffix_automaton import SuffixAutomaton
from starsmith.llm.window_filter import WindowFilter
from starsmith.sources.staging import stage
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    assert_matches_sql,
    edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, make_df, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 5))), st.text("abc")
)
def test_automaton_finds_all_windows_and_longest_match(items, text):
    automaton = SuffixAutomaton(
        [item.encode() for item, _ in items], [n for _, n in items]
    )
    ends = range(len(text) + 1)
    actual = [
        (match.end, match.length, item_index, match.longest)
        for match in automaton.matches(text.encode())
        for item_index in automaton.holders[match.window]
    ]

    def get_longest_match_length(end):
        return max(
            end - start
            for start in range(end)
            for item, _ in items
            if text[start:end] in item
        )

    assert to_multiset(actual) == to_multiset(
        (end, n, item_index, get_longest_match_length(end))
        for item_index, (item, n) in enumerate(items)
        for end in ends[n:]
        if text[end - n : end] in item
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 5))),
    st.lists(st.text("abc", max_size=12)),
    st.sampled_from([0, 16, 4096]),
)
def test_window_filter_has_no_false_negatives(items, texts, n_bytes):
    def tokenize_chars(strings):
        return split_words(
            pa.array([" ".join(chars) for chars in strings], pa.string()), b" "
        )

    window_filter = WindowFilter(n_bytes)
    window_filter.add(tokenize_chars(item for item, _ in items), [n for _, n in items])
    windows = {
        item[start : start + n]
        for item, n in items
        for start in range(len(item) - n + 1)
    }
    for text, may_match in zip(
        texts, window_filter.may_match(tokenize_chars(texts)), strict=True
    ):
        assert may_match or not any(window in text for window in windows)


@pytest.fixture(scope="module")
def crowded():
    """Generate benchmark items and documents from a tiny vocabulary, so matches overlap heavily."""
    rng = random.Random(0)

    def make_text(n_words):
        words = rng.choices(["x", "X", "é1"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, make_text(rng.randint(6, 25))) for n in range(12)]
    items += [
        (3, make_text(12)),
        (None, make_text(7)),
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (22, "ONE"),
    ]
    return (
        items,
        [(n, make_text(rng.randint(0, 60))) for n in range(100, 180)] + EDGE_CASE_ROWS,
    )


def test_benchmark_overlap_matches_reference_sql(spark, tmp_path, tiny_source, crowded):
    items, docs = crowded
    synthetic_corpus = write_corpus(
        tmp_path, [(*doc, "en") for doc in docs], benchmark=items
    )
    for corpus in [synthetic_corpus, tiny_source]:
        assert_matches_sql(
            benchmark_overlap(spark, corpus), corpus, BENCHMARK_OVERLAP_SQL
        )


def test_sharding_does_not_change_results(spark, crowded):
    items = make_df(spark, ITEMS_SCHEMA, crowded[0])
    docs = make_df(spark, DOCS_SCHEMA, crowded[1])
    unsharded = Benchmark(items)
    sharded = Benchmark(items, shard_bytes=250)
    assert to_multiset(find_contamination(docs, sharded)) == to_multiset(
        find_contamination(docs, unsharded)
    )


def test_only_candidate_documents_are_matched_against_shards(spark, monkeypatch):
    items = [(n, generate_text(f"item {n}", 20)) for n in range(10)]
    clean_docs = [(n, generate_text(n, 60)) for n in range(300)]
    contaminated_doc = (900, f"{items[0][1]}, {generate_text(900, 60)}, {items[7][1]}")
    benchmark = Benchmark(make_df(spark, ITEMS_SCHEMA, items), shard_bytes=800)
    staged_counts = []

    def stage_and_count(df):
        df = stage(df)
        staged_counts.append(df.count())
        return df

    monkeypatch.setattr(decontamination, "stage", stage_and_count)
    result = decontaminate(
        make_df(spark, DOCS_SCHEMA, [*clean_docs, contaminated_doc]), benchmark
    )
    assert to_multiset(result) == to_multiset(
        [*clean_docs, (900, f"\n, {generate_text(900, 60)}, \n")]
    )
    assert staged_counts == [1, 1, 1]


def test_removes_matched_spans_and_drops_still_contaminated_documents(spark):
    benchmark = Benchmark(
        make_df(spark, ITEMS_SCHEMA, [(1, "red green blue black")]),
        MatchThresholds(min_words=3),
    )
    docs = [
        (
            1,
            "Größe über alles: RED, green blue black! Noch mehr Wörter, green blue black; ça va",
        ),
        (2, "red green blue and"),
        (3, "red green green blue black blue is a match again once the middle is gone"),
        (4, "red green and blue"),
    ]
    assert to_multiset(
        decontaminate(make_df(spark, DOCS_SCHEMA, docs), benchmark)
    ) == to_multiset(
        [(1, "Größe über alles: \n! Noch mehr Wörter, \n; ça va"), docs[3]]
    )


def test_min_coverage_detects_partial_match_of_short_item(spark):
    items = make_df(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    docs = make_df(spark, DOCS_SCHEMA, [(1, "z b c d e z")])
    for coverage, expected in [(1.0, (0, 0)), (0.8, (4, 4))]:
        actual = find_contamination(
            docs, Benchmark(items, MatchThresholds(min_coverage=coverage))
        ).first()
        assert (actual.n_hit, actual.longest_match) == expected


def test_handles_column_name_conflicts_and_empty_tables(spark):
    empty_benchmark = Benchmark(make_df(spark, ITEMS_SCHEMA, []))
    for operator in [find_contamination, decontaminate]:
        result = operator(
            edge_case_docs(spark, "n_hit", "spans", "item_id"), empty_benchmark
        )
        assert_preserves_edge_case_rows(result)
        assert "Exchange" not in get_physical_plan(result)
        assert (
            operator(make_df(spark, DOCS_SCHEMA, []), empty_benchmark).collect() == []
        )
