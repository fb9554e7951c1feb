"""Tests for the toxicity and quality classifiers. All insults and junk text are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsmith.llm.quality import fit_quality_model, score_quality
from starsmith.llm.queries import quality_scores, toxicity_scores
from starsmith.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from starsmith.llm.toxicity_features import FEATURES, STEM_MARKER, Lexicon, features
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_preserves_edge_case_rows,
    held_out_accuracy,
    edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, make_df, get_physical_plan, parallel_map

EXAMPLES_SCHEMA = "text string, label int"
CLASSIFIERS = [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)]


def test_toxicity_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grobian", f"schuf{STEM_MARKER}"]), np.array([3.0, 6.0])
    )
    texts = [
        "YOU are an 1d!ot!!",
        "Grobian, Schufte, grobian",
        "",
        "m.o.r.o.n",
        "you",
        "stuuuupid",
    ]
    rows = [dict(zip(FEATURES, row)) for row in features(pa.array(texts), lexicon)]
    shouted, lexicon_match, empty, dotted, _, elongated = rows
    density_features = ["abusive", "second_person", "addressed_abuse"]
    assert [shouted[f"{name}_density"] for name in density_features] == [1 / 4] * 3
    assert shouted["shouted_word_share"] == shouted["obfuscated_word_share"] == 1 / 4
    assert shouted["capital_share"] == shouted["punctuation_share"] == 3 / 18
    assert [
        lexicon_match[f"{rank}_weight"] for rank in ["highest", "second", "third"]
    ] == [6, 3, 0]
    assert (lexicon_match["weight_density"], lexicon_match["strong_terms"]) == (3, 1)
    assert not any(empty.values())
    for obfuscated in [dotted, elongated]:
        assert (
            obfuscated["abusive_density"],
            obfuscated["addressed_abuse_density"],
        ) == (1, 0)


@pytest.fixture(scope="module")
def models(spark):
    """Train both classifiers. Label 1 is synthetic insults (toxicity) or plain prose (quality)."""
    texts = {n: generate_text(n, 30 + n % 31) for n in range(200)}
    toxicity_examples = [
        (text, 0) if n % 4 else (f"{text} zorgul wexxa", 1) for n, text in texts.items()
    ]
    quality_examples = [
        (text, 1) if n % 3 else (text.replace(" ", "$$$ | "), 0)
        for n, text in texts.items()
    ]
    cases = zip(
        [fit_toxicity_model, fit_quality_model], [toxicity_examples, quality_examples]
    )
    return parallel_map(
        lambda case: case[0](make_df(spark, EXAMPLES_SCHEMA, case[1])), cases
    )


def test_drop_toxic_detects_learned_insults_in_unseen_text(spark, models):
    clean = (1, generate_text("a", 40))
    toxic = (2, f"Zorgul, {generate_text('b', 40)} WEXXA.")
    assert to_multiset(
        drop_toxic(make_df(spark, DOCS_SCHEMA, [clean, toxic]), models[0])
    ) == to_multiset([clean])


def test_quality_score_uses_full_text(spark, models):
    good = generate_text("a", 400)
    junk = generate_text("b", 4000).replace(" ", "$$$ | ")
    scored = score_quality(
        make_df(spark, DOCS_SCHEMA, [(1, good), (2, good + junk)]), models[1]
    )
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[1] > 0.9 and scores[2] < 0.3


def test_edge_case_rows_get_valid_probabilities(spark, models):
    for (_, score_fn), model in zip(CLASSIFIERS, models):
        scored = score_fn(
            edge_case_docs(spark, "score", "features", "probability", "label", "fold"),
            model,
        )
        assert_preserves_edge_case_rows(scored)
        scores = dict(scored.select("text", "score").collect())
        assert (
            all(0 <= value <= 1 for value in scores.values())
            and scores[None] == scores[""]
        )
        assert "Exchange" not in get_physical_plan(scored)
        assert (
            get_physical_plan(scored.where(F.col("score") > 0.5)).count(
                "ArrowEvalPython"
            )
            == 1
        )
        assert score_fn(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


def test_handles_degenerate_training_sets(spark):
    def fit_and_score(case):
        (fit_fn, score_fn), examples = case
        model = fit_fn(make_df(spark, EXAMPLES_SCHEMA, examples))
        scored = score_fn(make_df(spark, DOCS_SCHEMA, [(1, "a"), (2, None)]), model)
        return {row.score for row in scored.collect()}

    training_sets = [[], [("a", 1)], [("a", 0), ("", 0)], [("a", 1), ("a", 0)]]
    actual = parallel_map(
        fit_and_score,
        [(clf, examples) for clf in CLASSIFIERS for examples in training_sets],
    )
    assert actual == [{0}, {1}, {0}, {0.5}, {0.5}, {1}, {0}, {0.5}]


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", [0.98, 0.8]), (quality_scores, "quality", [0.9, 0.9])],
)
def test_held_out_accuracy(spark, small_source, query, label, least):
    accuracy = held_out_accuracy(spark, query(spark, small_source), small_source, label)
    assert accuracy[0] >= least[0] and accuracy[1] >= least[1]
