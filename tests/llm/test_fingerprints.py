"""Tests for Order MinHash against a plain Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsmith.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    signature_similarity,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    edge_case_docs,
    generate_text,
)
from tests.support import make_df, get_physical_plan


def min_kmer_hashes(text, scheme):
    """For each slot, yield the hashes of its lowest-ranked k-mer occurrences in text order."""
    words = text.split()
    occurrences = Counter()
    ranks = []
    kmer_hashes = []
    for start in range(max(len(words) - scheme.k + 1, 1)):
        kmer_hash = 42
        for word in words[start : start + scheme.k]:
            kmer_hash = xxh64_intdigest(word.encode(), kmer_hash)
        rank = kmer_hash >> 30 << 30
        if occurrences[kmer_hash]:
            seed = xxh64_intdigest(rank.to_bytes(8, "little"), 42)
            rank = (
                xxh64_intdigest(occurrences[kmer_hash].to_bytes(4, "little"), seed)
                >> 30
                << 30
            )
        occurrences[kmer_hash] += 1
        ranks.append(rank)
        kmer_hashes.append((kmer_hash + 2**63) % 2**64 - 2**63)
    for slot in range(scheme.slots):
        origin = slot * 2**64 // scheme.slots - 2**63
        order = sorted(range(len(ranks)), key=lambda i: (ranks[i] - origin) % 2**64)
        yield [
            kmer_hashes[i]
            for i in sorted((order * scheme.tuple_size)[: scheme.tuple_size])
        ]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, slots=7)]
)
def test_signature_matches_reference_implementation(spark, scheme):
    texts = [
        "",
        "one",
        "a b c",
        "la " * 300,
        generate_text(1, 400, ["a", "b"]),
        generate_text(2, 400),
    ]
    cases = [(text, list(min_kmer_hashes(text, scheme))) for text in texts]
    df = make_df(spark, "text string, tuples array<array<long>>", cases)
    expected_signature = F.transform("tuples", lambda kmer_hashes: F.hash(kmer_hashes))
    for actual, expected in df.select(
        scheme.signature("text"), expected_signature
    ).collect():
        assert actual == expected


def compute_similarities(spark, text, other_texts, scheme=OrderMinHash(slots=256)):
    df = make_df(spark, "other string", [(other,) for other in other_texts])
    similarity = signature_similarity(
        scheme.signature(F.lit(text)), scheme.signature("other")
    )
    return [row[0] for row in df.select(similarity).collect()]


def test_similarity_decreases_with_edit_rate(spark):
    words = generate_text(1, 2000).split()
    rng = random.Random(0)
    edited_texts = [
        " ".join("changed" if rng.random() < edit_rate else word for word in words)
        for edit_rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = compute_similarities(spark, " ".join(words), edited_texts)
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{n}" for n in range(500)]
    unigram_scheme = OrderMinHash(k=1, slots=256)
    reversed_similarity, repeated_similarity = compute_similarities(
        spark,
        " ".join(words),
        [" ".join(reversed(words)), " ".join(words * 2)],
        unigram_scheme,
    )
    assert reversed_similarity == 0 and 0.1 < repeated_similarity < 0.4


def test_scripts_without_spaces_are_compared_by_character(spark):
    text = "".join(chr(0x4E00 + n) for n in range(300))
    assert 0.9 < compute_similarities(spark, text, [text[:-3]])[0] < 1


def test_add_fingerprints_handles_edge_case_rows(spark):
    result = add_fingerprints(edge_case_docs(spark, "signature", "fingerprint", "x"))
    assert_preserves_edge_case_rows(result)
    fingerprints = dict(result.select("text", "fingerprint").collect())
    assert fingerprints[None] == fingerprints[""] == fingerprints[" \t\n "]
    assert (
        len(set(fingerprints.values())) == len({text for _, text in EDGE_CASE_ROWS}) - 2
    )
    assert {
        len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints.values()
    } == {4 * 64}
    assert not any(node in get_physical_plan(result) for node in ["Python", "Exchange"])
    assert add_fingerprints(make_df(spark, DOCS_SCHEMA, [])).collect() == []
