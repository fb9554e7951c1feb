"""Toxicity scoring with gradient-boosted trees over a small set of dense features.

The features are densities of lexicon words, their proximity to second-person words, and rates of
capitalization, punctuation and obfuscation. A short built-in word list is supplemented by a
lexicon learned from the labelled texts, so that it covers their languages.

To avoid target leakage, no model component is evaluated on its own training data. The examples
are split into folds, and each fold's features use a lexicon learned from the other folds. A subset
is held out from tree training and used to calibrate the output with isotonic regression.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.calibration import Calibration
from starsmith.llm.columns import temp_column_name
from starsmith.llm.toxicity_features import (
    FEATURES,
    STEM_LENGTHS,
    STEM_MARKER,
    Lexicon,
    distinct_words,
    features,
)
from starsmith.llm.workers import map_texts
from starsmith.sources.staging import stage

NUM_FOLDS = 8
CALIBRATION_FOLDS = 2

# Minimum likelihood ratio for adding a term to the lexicon. It compares the term's counts under
# an abusive hypothesis (`_ABUSIVE_SHARE` of its occurrences are toxic) and a neutral one.
_MIN_EVIDENCE = 100.0
_ABUSIVE_SHARE = 0.9
_MAX_TERM_LENGTH = 64
_EXAMPLES_PER_TASK = 25_000


class ToxicityModel(NamedTuple):
    """The result of `fit_toxicity_model`. `trees` is None unless both classes were present."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: Calibration


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each term's occurrences by fold and label, stored in `uses[2 * fold + label]`."""
    words = map_texts(examples.sparkSession, distinct_words, "array<string>", "text")
    fold_label_index = 2 * F.col("fold") + F.col("label")
    word_counts = (
        examples.select(fold_label_index.alias("cell"), words.alias("words"))
        .select("cell", F.explode("words").alias("word"))
        .groupBy("word", "cell")
        .count()
        .where(F.length("word").between(1, _MAX_TERM_LENGTH))
    )
    word = F.col("word")
    count = F.col("count")
    marker = F.lit(STEM_MARKER)
    stems = (
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), marker))
        for n in STEM_LENGTHS
    )
    term_counts = (
        F.sum(F.when(F.col("cell") == i, count).otherwise(0))
        for i in range(2 * NUM_FOLDS)
    )
    return (
        word_counts.select(
            F.explode(F.array("word", *stems)).alias("term"), "cell", "count"
        )
        .where(F.isnotnull("term"))
        .groupBy("term")
        .agg(F.array(*term_counts).alias("uses"))
    )


def _fit_lexicons(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one fitted on all examples."""
    abusive_rate = max(_ABUSIVE_SHARE, (1 + toxic_rate) / 2)
    toxic_llr = math.log(abusive_rate / toxic_rate)
    clean_llr = math.log((1 - abusive_rate) / (1 - toxic_rate))
    threshold = math.log(_MIN_EVIDENCE)

    term_counts = F.col("uses")
    fold_llrs = [
        term_counts[2 * fold] * clean_llr + term_counts[2 * fold + 1] * toxic_llr
        for fold in range(NUM_FOLDS)
    ]
    max_llr = sum(fold_llrs) - F.least(*fold_llrs, F.lit(0.0))
    candidates = _count_terms(examples).where(max_llr >= threshold)
    table = candidates.orderBy(max_llr.desc(), "term").limit(max_terms).toArrow()
    terms = table["term"].combine_chunks().cast(pa.string())
    counts = (
        table["uses"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FOLDS, 2)
    )

    def build_lexicon(held_out_counts: np.ndarray | int) -> Lexicon:
        n_clean, n_toxic = (counts.sum(axis=1) - held_out_counts).T
        is_selected = n_clean * clean_llr + n_toxic * toxic_llr >= threshold
        odds_ratio = (1 + n_toxic / toxic_rate) / (1 + n_clean / (1 - toxic_rate))
        return Lexicon(terms.filter(is_selected), np.log(odds_ratio[is_selected]))

    return [
        *(build_lexicon(counts[:, fold]) for fold in range(NUM_FOLDS)),
        build_lexicon(0),
    ]


def _feature_vector(
    spark: SparkSession, lexicons: list[Lexicon], lexicon_index: Column
) -> Column:
    """Build the feature vector for `text`, using the lexicon at each row's `lexicon_index`."""
    broadcast_lexicons = spark.sparkContext.broadcast(lexicons)
    n_features = len(FEATURES)

    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), n_features))
        indices = lexicon_indices.to_numpy()
        for index in np.unique(indices):
            mask = indices == index
            matrix[mask] = features(texts.filter(mask), broadcast_lexicons.value[index])
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), n_features).cast(
            pa.list_(pa.float64())
        )

    return array_to_vector(
        map_texts(spark, extract_features, "array<double>", "text", lexicon_index)
    )


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, vector: Column, output_col: str
) -> DataFrame:
    """Add the trees' uncalibrated probability of label 1 as `output_col`."""
    features_col = temp_column_name()
    probability_col = temp_column_name()
    param_map = {
        trees.featuresCol: features_col,
        trees.probabilityCol: probability_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    scored_df = trees.transform(df.withColumn(features_col, vector), param_map)
    return scored_df.withColumn(output_col, vector_to_array(probability_col)[1]).drop(
        features_col, probability_col
    )


def fit_toxicity_model(
    examples: DataFrame, n_trees: int = 12, depth: int = 3, max_terms: int = 50_000
) -> ToxicityModel:
    """Fit a model on the text and label (1 for toxic) columns from `sample_labelled_texts`.

    Examples are deduplicated. The lexicon keeps the `max_terms` terms with the highest
    log-likelihood ratio (LLR). If the training or calibration split lacks a class, all examples
    are used for both. With only one class, the model always predicts it; with no examples, it
    predicts 0.
    """
    fold = F.pmod(F.hash("text"), NUM_FOLDS).alias("fold")
    examples = stage(examples.select("text", "label", fold).distinct())
    split_counts = (
        examples.groupBy(F.col("fold") < CALIBRATION_FOLDS, "label").count().collect()
    )
    n_examples = sum(n for _, _, n in split_counts)
    toxic_rate = sum(label * n for _, label, n in split_counts) / max(n_examples, 1)
    if toxic_rate in (0, 1):
        empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros(0))
        return ToxicityModel(empty_lexicon, None, Calibration.constant(toxic_rate))

    lexicons = _fit_lexicons(examples, toxic_rate, max_terms)
    vector = _feature_vector(examples.sparkSession, lexicons, F.col("fold"))
    text_hash = F.xxhash64("text").alias("lot")
    features_df = examples.select(vector.alias("features"), "label", "fold", text_hash)
    # Use few partitions because boosting runs many short jobs, and a deterministic row order
    # because it samples its split points.
    n_partitions = math.ceil(n_examples / _EXAMPLES_PER_TASK)
    features_df = stage(
        features_df.repartition(n_partitions, "lot").sortWithinPartitions(
            "lot", "label"
        )
    )

    train_df = calibration_df = features_df
    if len(split_counts) == 4:
        train_df = features_df.where(F.col("fold") >= CALIBRATION_FOLDS)
        calibration_df = features_df.where(F.col("fold") < CALIBRATION_FOLDS)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, maxBins=128, seed=0
    )
    trees = classifier.fit(train_df)
    scored_df = _with_raw_score(calibration_df, trees, F.col("features"), "score")
    return ToxicityModel(lexicons[-1], trees, Calibration.fit(scored_df))


def _with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    if model.trees is None:
        scored_df = docs.withColumn(output_col, F.lit(0.0))
    else:
        vector = _feature_vector(docs.sparkSession, [model.lexicon], F.lit(0))
        scored_df = _with_raw_score(docs, model.trees, vector, output_col)
    return scored_df.withColumn(
        output_col, model.calibration.probability(F.col(output_col))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the score column: the probability that each row's full text is toxic.

    A null text is scored as an empty string. Does not trigger a shuffle.
    """
    return _with_toxicity_score(docs, model, "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        _with_toxicity_score(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
