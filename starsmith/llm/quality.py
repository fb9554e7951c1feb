"""A compression-based text quality classifier that needs no feature engineering.

One zstandard dictionary is trained on texts labelled good and one on texts labelled bad. A text's
raw score is the number of bytes the good dictionary saves over the bad one, per byte of text.
Isotonic regression calibrates that score to the probability that the text is good.

A dictionary overfits to its training texts. To avoid leakage, the examples are split into folds,
each with its own pair of dictionaries, and an example is only scored by the other folds' pairs.
New texts get the mean score over all pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.llm.calibration import Calibration
from starsmith.llm.dictionaries import train_dictionary
from starsmith.llm.workers import map_texts
from starsmith.sources.staging import stage

NUM_FOLDS = 3
BLOCK_BYTES = 1 << 10
"""Texts are compressed in blocks, as long ones would otherwise mostly match their own content."""
MAX_DICTIONARY_TEXT_BYTES = 32 << 10
"""Longer examples are used for calibration, but are not collected for dictionary training."""

# Smoothing term added to the text length, so that noise does not dominate very short texts' scores.
_DAMPING_BYTES = 50
_NO_FOLD = -1

DictionaryPairs = dict[int, tuple[bytes, bytes]]
"""Maps each fold that has examples of both classes to its (bad, good) dictionaries."""


class QualityModel(NamedTuple):
    """The compression dictionaries and score calibration learned by `fit_quality_model`."""

    dictionaries: DictionaryPairs
    calibration: Calibration


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), BLOCK_BYTES)
        return sum(
            len(compressor.compress(text[start : start + BLOCK_BYTES]))
            for start in starts
        )

    return np.fromiter(map(compressed_size, texts), np.int64)


def _compression_gain(
    spark: SparkSession, dictionaries: DictionaryPairs, excluded_fold: Column
) -> Column:
    """Return the raw score of `text`, averaged over all dictionary pairs except `excluded_fold`."""
    dictionaries_bc = spark.sparkContext.broadcast(dictionaries)

    def compute_gains(texts: pa.Array, folds: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        bytes_saved = np.zeros(len(texts))
        n_pairs = np.zeros(len(texts))
        for fold, (bad_dict, good_dict) in dictionaries_bc.value.items():
            is_held_out = folds.to_numpy() != fold
            held_out = text_bytes[is_held_out].tolist()
            bytes_saved[is_held_out] += _compressed_sizes(
                held_out, bad_dict
            ) - _compressed_sizes(held_out, good_dict)
            n_pairs += is_held_out
        lengths = np.fromiter(map(len, text_bytes), np.int64)
        return pa.array(
            bytes_saved / np.maximum(n_pairs, 1) / (lengths + _DAMPING_BYTES)
        )

    return map_texts(spark, compute_gains, "double", "text", excluded_fold)


def _build_dictionaries(
    examples: DataFrame, dictionary_bytes: int, texts_per_dictionary: int
) -> DictionaryPairs:
    sample_window = Window.partitionBy("fold", "label").orderBy(F.xxhash64("text"))
    sampled = (
        examples.where(F.octet_length("text").between(1, MAX_DICTIONARY_TEXT_BYTES))
        .withColumn("place", F.row_number().over(sample_window))
        .where(F.col("place") <= texts_per_dictionary)
    )
    samples: dict[tuple[int, int], list[bytes]] = {}
    for row in sampled.collect():
        samples.setdefault((row.fold, row.label), []).append(row.text.encode())
    return {
        fold: (
            train_dictionary(samples[fold, 0], dictionary_bytes),
            train_dictionary(samples[fold, 1], dictionary_bytes),
        )
        for fold in range(NUM_FOLDS)
        if (fold, 0) in samples and (fold, 1) in samples
    }


def fit_quality_model(
    examples: DataFrame,
    dictionary_bytes: int = 110 << 10,
    texts_per_dictionary: int = 800,
) -> QualityModel:
    """Fit a model on the columns text and label (1 for good), as `sample_labelled_texts` returns.

    Examples are deduplicated first. Each dictionary is trained on at most `texts_per_dictionary`
    examples, and all examples are used for calibration. If only one class is present, every score
    is the fraction of good examples. With no examples, every score is 0.5.
    """
    fold = F.pmod(F.hash("text"), NUM_FOLDS).alias("fold")
    examples = stage(examples.select("text", "label", fold).distinct())
    if examples.isEmpty():
        return QualityModel({}, Calibration.constant(0.5))
    dictionaries = _build_dictionaries(examples, dictionary_bytes, texts_per_dictionary)
    gain = _compression_gain(examples.sparkSession, dictionaries, F.col("fold"))
    scored = stage(examples.select(gain.alias("score"), "label"))
    return QualityModel(dictionaries, Calibration.fit(scored))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the columns compression_gain and score (the probability that a text is good).

    Texts are compressed in full, and no shuffle is needed. A null or empty text has a gain of 0.
    """
    gain = _compression_gain(docs.sparkSession, model.dictionaries, F.lit(_NO_FOLD))
    with_gain = docs.withColumn("compression_gain", gain)
    return with_gain.withColumn(
        "score", model.calibration.probability(F.col("compression_gain"))
    )
