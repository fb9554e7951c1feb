"""Tests for language identification with hyperdimensional trigram profiles."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsmith.llm import languages
from starsmith.llm.languages import (
    sum_profiles_by_group,
    fit_language_model,
    identify_languages,
    filter_by_language,
    letter_vector,
)
from starsmith.llm.queries import predicted_languages, read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_preserves_edge_case_rows,
    edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, make_df

LABELLED_SCHEMA = "lang string, text string"
# Three synthetic languages. The first two differ only in letter order.
SYLLABLES = {
    "fwd": ["abc", "def", "gh"],
    "rev": ["cba", "fed", "hg"],
    "cyr": ["жи", "ло", "ду"],
}


@given(st.lists(st.text("abÉж1 .", max_size=20), min_size=1))
def test_profile_is_weighted_sum_of_trigram_vectors(texts):
    for text, profile in zip(
        texts, sum_profiles_by_group(pa.array(texts), np.arange(len(texts)), 16)
    ):
        words = [f" {word} " for word in re.findall("[abéж]+", text.lower())]
        expected = np.zeros(16)
        for trigram, n in Counter(
            w[i : i + 3] for w in words for i in range(len(w) - 2)
        ).items():
            rotated = [
                np.roll(letter_vector(ord(c), 16), 2 - pos)
                for pos, c in enumerate(trigram)
            ]
            expected += n.bit_length() * np.prod(rotated, axis=0)
        assert profile.tolist() == expected.tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("abÉ你1 .", max_size=20), min_size=1),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_profiles_do_not_depend_on_batch_size(
    texts, char_batch_size, trigram_batch_size
):
    groups = np.arange(len(texts)) % 3
    expected = sum_profiles_by_group(pa.array(texts), groups, 16)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(languages, "_CHARACTERS_AT_ONCE", char_batch_size)
        patch.setattr(languages, "_TRIGRAMS_AT_ONCE", trigram_batch_size)
        assert np.array_equal(
            sum_profiles_by_group(pa.array(texts), groups, 16), expected
        )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(n, 50, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "no language"), ("digits", "123"), ("fwd", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_model_does_not_depend_on_partitioning(labelled, model):
    assert model.languages == ["cyr", "fwd", "rev"]
    assert np.array_equal(
        fit_language_model(labelled.coalesce(1)).prototypes, model.prototypes
    )
    with pytest.raises(Exception, match="more than 2 languages"):
        fit_language_model(labelled, max_languages=2)


def test_unknown_and_unwanted_languages_are_dropped(spark, model):
    known_rows = [
        (n, generate_text("new", 8, syllables))
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [*known_rows, (7, "καλημέρα σε όλους"), (8, "12:30"), (9, None)],
    )
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(known_rows)
    assert to_multiset(filter_by_language(docs, model, wanted=["rev"])) == to_multiset(
        [known_rows[1]]
    )


def test_edge_case_rows_and_empty_tables(spark, model):
    docs = edge_case_docs(spark, "score", "lang_pred", "lang")
    predictions = identify_languages(docs, model)
    assert_preserves_edge_case_rows(predictions)
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
    assert identify_languages(make_df(spark, DOCS_SCHEMA, []), model).collect() == []

    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert set(
        to_multiset(identify_languages(docs, empty_model).select("lang_pred", "score"))
    ) == {("und", 0)}
    assert_preserves_edge_case_rows(filter_by_language(docs, empty_model))


def test_held_out_accuracy(spark, small_source):
    held_out = predicted_languages(spark, small_source).where("held_out")
    rows = held_out.join(
        read_table(spark, small_source, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
