"""Tests for the helpers shared by all corpus operators."""

import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsmith.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    iter_slices,
    split_words,
    get_text_buffers,
)
from starsmith.llm.calibration import Calibration
from starsmith.llm.columns import lower_bound, sanitize_text
from starsmith.llm.examples import in_fold, sample_labelled_texts
from tests.llm.support import DOCS_SCHEMA
from tests.support import to_multiset, make_df


@given(st.lists(st.none() | st.text("aZ É\n", max_size=8)))
def test_split_words_matches_regex(texts):
    column = pa.array(["not part of it", *texts], pa.string())[1:]
    words = split_words(column, b" \n")
    content = get_text_buffers(column)[0].tobytes().lower()
    tokens = words.distinct.take(words.codes).to_pylist()
    assert tokens == [
        content[start:end] for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [re.findall(rb"[^ \n]+", (text or "").encode().lower()) for text in texts]


def test_iter_slices_respects_limits_and_isolates_oversized_text():
    texts = pa.array(["a", "b" * (MAX_SLICE_BYTES + 1), *["c"] * (MAX_SLICE_ROWS + 1)])
    assert [len(texts[row_slice]) for row_slice in iter_slices(texts)] == [
        1,
        1,
        MAX_SLICE_ROWS,
        1,
    ]


def test_lower_bound_counts_smaller_elements(spark):
    cases = [
        (list(range(0, 2 * n, 2)), value)
        for n in range(10)
        for value in range(-1, 2 * n + 1)
    ]
    df = make_df(spark, "numbers array<int>, value int", cases)
    for numbers, value, actual in df.select(
        "*", lower_bound(df.numbers, df.value)
    ).collect():
        assert actual == sum(number < value for number in numbers)


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic input that is deliberately invalid UTF-8.
    assert (
        spark.range(1).select(sanitize_text(F.lit(b"a\xffb"))).first()[0] == "a\ufffdb"
    )


def test_calibration_pools_violations_and_interpolates(spark):
    scored = make_df(
        spark, "score double, label int", [(0.0, 0), (1.0, 1), (2.0, 0), (4.0, 1)]
    )
    calibration = Calibration.fit(scored)
    probabilities = [
        calibration.probability(F.lit(score)) for score in (-1.0, 0.5, 1.5, 3.0, 9.0)
    ]
    assert tuple(spark.range(1).select(probabilities).first()) == (
        0,
        0.25,
        0.5,
        0.75,
        1,
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = make_df(spark, "doc_id long", [(None,), *((n,) for n in range(-5, 20))])
    for doc_id, held_out in ids.select("doc_id", in_fold(1, 3)).collect():
        assert held_out is (doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1)


def test_sampling_requires_unambiguous_binary_label(spark):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (9, 1),
    ]
    labels = make_df(spark, "doc_id long, good int", rows)
    assert to_multiset(sample_labelled_texts(docs, labels, "good", 10)) == to_multiset(
        [("a", 1), ("", 0)]
    )
    assert sample_labelled_texts(docs, labels, "good", 1).count() <= 1
    with pytest.raises(ValueError, match="max_examples"):
        sample_labelled_texts(docs, labels, "good", 0)


@pytest.mark.parametrize("size", [3, 40, 500])
def test_sampling_selects_lowest_hashes_when_most_labels_conflict(spark, size):
    ids = spark.range(2000).toDF("doc_id")
    docs = ids.withColumn("text", ids.doc_id.cast("string"))
    is_unambiguous = ids.doc_id % 20 == 0
    labels = ids.withColumn("good", F.lit(1)).union(
        ids.where(~is_unambiguous).select("*", F.lit(0))
    )
    expected = docs.where(is_unambiguous).orderBy(F.xxhash64("doc_id")).limit(size)
    assert to_multiset(
        sample_labelled_texts(docs, labels, "good", size)
    ) == to_multiset(expected.select("text", F.lit(1)))
