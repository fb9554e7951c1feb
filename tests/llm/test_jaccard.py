"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from starsmith.llm.jaccard import join
from starsmith.llm.jaccard.join import drop_near_duplicates, jaccard_join
from starsmith.llm.jaccard.prefixes import MAX_MATCHES, choose_prefix_match_counts
from starsmith.llm.jaccard.shingles import JaccardSimilarity
from starsmith.llm.queries import SIMILAR_DOCUMENT_GROUPS_SQL, similar_document_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, make_df, parallel_map


def brute_force_similarity_join(rows, similarity):
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        member_ids = {rows[node][0] for node in visited} - {None}
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbors[i]
        )


def make_near_duplicate_docs():
    """Build chains and clusters of near-duplicates around the thresholds, many sharing a footer."""
    rng = random.Random(0)
    footer = generate_text("footer", 30)
    texts = []
    for cluster in range(12):
        members = [generate_text(cluster, rng.choice([3, 8, 40, 150])).split()]
        for _ in range(40 if cluster < 3 else 6):
            words = list(rng.choice(members))
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = [
                rng.choice([words[i].upper(), f"w{len(texts)}"])
            ]
            members.append(words)
            texts.append(" ".join(words) + f"\n{footer}" * (cluster % 2))
    rng.shuffle(texts)
    return list(enumerate([*texts, *texts[:20], footer], 100))


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join, "HOT_SHINGLE_HOLDERS", 30)
    rows = [*make_near_duplicate_docs(), *EDGE_CASE_ROWS]

    def check_case(case):
        similarity, chunk_size = case
        actual = jaccard_join(
            make_df(spark, DOCS_SCHEMA, rows).coalesce(2), similarity, chunk_size
        )
        assert to_multiset(actual) == to_multiset(
            brute_force_similarity_join(rows, similarity)
        )

    cases = [
        (JaccardSimilarity(4, 0.85), 8),
        (JaccardSimilarity(1, 0.5), 256),
        (JaccardSimilarity(5, 1), 4),
    ]
    parallel_map(check_case, cases)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(start, end):
        return " ".join(f"w{n}" for n in range(start, end))

    rows = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (3, make_text(50, 70)),
        (4, make_text(50, 66)),
    ]
    actual = jaccard_join(make_df(spark, DOCS_SCHEMA, rows), JaccardSimilarity(1, 0.85))
    assert to_multiset(actual) == to_multiset(
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 20, 3, 0), (4, 16, 4, 0)]
    )


def test_keeps_one_document_per_component(spark):
    rows = make_near_duplicate_docs()
    min_ids = {
        min_id
        for _, _, min_id, _ in brute_force_similarity_join(rows, JaccardSimilarity())
    }
    deduped = drop_near_duplicates(
        make_df(spark, DOCS_SCHEMA, rows).coalesce(2), chunk_size=4
    )
    assert to_multiset(deduped) == to_multiset(row for row in rows if row[0] in min_ids)


def test_keeps_each_distinct_edge_case_row_once(spark):
    docs = edge_case_docs(spark, "node", "row", "size", "component")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and to_multiset(deduped) == to_multiset(
        docs.distinct()
    )


def test_empty_table(spark):
    def run(operator):
        return operator(make_df(spark, DOCS_SCHEMA, [])).collect()

    assert parallel_map(run, [jaccard_join, drop_near_duplicates]) == [[], []]


def test_prefix_extends_only_over_low_frequency_shingles():
    doc_freqs = np.array([5] * 100 + [2] * 12 + [10**9] * 88 + [5] * 3)
    starts, n_probes, min_overlap = np.array([[0, 100, 200], [10, 10, 2], [91, 91, 2]])
    low_freq, with_boilerplate, short = choose_prefix_match_counts(
        doc_freqs, starts, n_probes, min_overlap
    )
    assert MAX_MATCHES // 2 < low_freq <= MAX_MATCHES and (with_boilerplate, short) == (
        3,
        1,
    )


def test_query_matches_reference_sql(spark, small_source):
    groups = similar_document_groups(spark, small_source)
    assert_matches_sql(groups, small_source, SIMILAR_DOCUMENT_GROUPS_SQL)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardSimilarity(5, 0)
