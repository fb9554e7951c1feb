"""Language identification with hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Each letter has a high-dimensional random vector of +1 and -1. A trigram's vector binds its three
letters: their vectors are rotated by position and multiplied elementwise. A text's profile is the
sum (bundle) of its trigram vectors, and a language's prototype is the sum of its texts' profiles. A
text is assigned the language whose prototype has the highest cosine similarity to its profile.

Letters are lowercased, and each run of other characters counts as one space. A trigram's weight
grows with the logarithm of its count, so that one repeated word cannot dominate a profile.
"""

from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)
from starsmith.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from starsmith.llm.workers import map_texts, prepare_workers

UNDETERMINED = "und"

_SPACE = 0
_TRIGRAMS_AT_ONCE = 512
_CHARACTERS_AT_ONCE = 1 << 21


class _Trigrams(NamedTuple):
    """An inverted index from each distinct trigram to the texts containing it, with weights."""

    alphabet: np.ndarray
    """Code points, with the space first."""
    letters: np.ndarray
    """Indices into `alphabet`, with shape (3, number of trigrams)."""
    offsets: np.ndarray
    """Trigram i's postings are at `offsets[i]:offsets[i + 1]` in `texts` and `weights`."""
    texts: np.ndarray
    weights: np.ndarray


def _iter_code_point_chunks(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start, code points) for bounded chunks that overlap so each trigram is in exactly one."""
    for start in range(0, len(text) - 1, _CHARACTERS_AT_ONCE):
        chunk = text[start : start + _CHARACTERS_AT_ONCE + 2]
        yield start, np.frombuffer(chunk.encode("utf-32-le"), np.int32)


def _count_unique(chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across one or more arrays, and their counts."""
    values, counts = np.unique(next(chunks), return_counts=True)
    for chunk in chunks:
        chunk_values, chunk_counts = np.unique(chunk, return_counts=True)
        values, inverse = np.unique(
            np.append(values, chunk_values), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return values, counts


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = " ".join(["", *lowered, ""])
    text_offsets = lengths_to_offsets([len(text) + 1 for text in lowered])
    unique_code_points, _ = _count_unique(
        np.flatnonzero(np.bincount(code_points))
        for _, code_points in _iter_code_point_chunks(joined)
    )
    alphabet = np.array(
        [
            ord(" "),
            *(
                code_point
                for code_point in unique_code_points.tolist()
                if chr(code_point).isalpha()
            ),
        ]
    )
    n_symbols, n_texts = len(alphabet), len(texts)

    key_type = np.uint32 if n_symbols**3 * n_texts < 2**32 else np.uint64
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, key_type)
    symbol_lookup[alphabet] = np.arange(n_symbols)

    def encode_trigram_keys(start: int, code_points: np.ndarray) -> np.ndarray:
        symbols = symbol_lookup.take(code_points)
        chunk_text_ids = offsets_to_segment_ids(
            text_offsets.clip(start, start + len(code_points) - 2)
        ).astype(key_type)
        keys = (
            (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
        ) * n_texts + chunk_text_ids
        # A trigram with a space in the middle would span two words, or even two texts.
        return keys[symbols[1:-1] != _SPACE]

    keys, counts = _count_unique(
        starmap(encode_trigram_keys, _iter_code_point_chunks(joined))
    )
    trigram_codes, text_ids = np.divmod(keys.astype(np.int64), n_texts)
    offsets = find_run_offsets(trigram_codes)
    letters = np.array(np.unravel_index(trigram_codes[offsets[:-1]], (n_symbols,) * 3))
    return _Trigrams(alphabet, letters, offsets, text_ids, np.frexp(counts)[1])


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a random +1/-1 vector, seeded by the code point so it is the same on every machine."""
    bits = np.random.PCG64(code_point).random_raw(dimensions) & 1
    return 2 * bits.astype(np.int8) - 1


def sum_profiles_by_group(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles in each group, returning one row per zero-based group ID."""
    trigrams = _extract_trigrams(texts)
    n_groups = group_ids.max() + 1
    vectors = np.array(
        [
            letter_vector(code_point, dimensions)
            for code_point in trigrams.alphabet.tolist()
        ]
    )
    first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))
    sums = np.zeros((n_groups, dimensions), np.float32)
    # With a large alphabet, most trigrams occur in only one text. Sorting those by text means each
    # block touches few groups, which keeps the matrix multiplication small.
    doc_freqs = np.diff(trigrams.offsets)
    first_text_ids = trigrams.texts[trigrams.offsets[:-1]]
    order = np.argsort(np.where(doc_freqs == 1, first_text_ids, -1), kind="stable")
    for start in range(0, len(order), _TRIGRAMS_AT_ONCE):
        block = order[start : start + _TRIGRAMS_AT_ONCE]
        postings = concat_ranges(trigrams.offsets[block], doc_freqs[block])
        posting_groups = group_ids[trigrams.texts[postings]]
        in_block = np.bincount(posting_groups, minlength=n_groups) > 0
        flat_indices = np.repeat(np.arange(len(block)), doc_freqs[block])
        flat_indices += ((np.cumsum(in_block) - 1) * len(block))[posting_groups]
        weights = np.bincount(
            flat_indices, trigrams.weights[postings], in_block.sum() * len(block)
        )
        a, b, c = trigrams.letters[:, block]
        trigram_vectors = (first[a] * second[b] * third[c]).astype(np.float32)
        sums[in_block] += (
            weights.astype(np.float32).reshape(-1, len(block)) @ trigram_vectors
        )
    return sums


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


class LanguageModel(NamedTuple):
    """The learned languages in alphabetical order, and one row of `prototypes` for each."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of lang_pred and score for each text."""
        profiles = sum_profiles_by_group(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        cosines = _normalize_rows(profiles) @ _normalize_rows(self.prototypes).T
        # Append a fallback class, selected only if the text has no letters or the model is empty.
        cosines = np.column_stack([cosines, np.where(profiles.any(axis=1), -2.0, 2.0)])
        best = cosines.argmax(axis=1)
        scores = np.where(best < len(self.languages), cosines.max(axis=1).clip(0, 1), 0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, scores.round(9)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageModel:
    """Learn a prototype for each non-null value of `lang` from all of its texts.

    Each task pre-aggregates its texts, so only one vector per task and language is shuffled. More
    than `max_languages` distinct values raise an error, because the prototypes are broadcast to
    every executor.
    """
    error_message = f"there are more than {max_languages} languages"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            encoded_langs = rows["lang"].dictionary_encode()
            sums = sum_profiles_by_group(
                rows["text"], encoded_langs.indices.to_numpy(), dimensions
            )
            for language, vector in zip(
                encoded_langs.dictionary.to_pylist(), sums.astype(np.int64)
            ):
                totals[language] = totals.get(language, 0) + vector
            if len(totals) > max_languages:
                raise ValueError(error_message)
        for language, vector in totals.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    prepare_workers(docs.sparkSession)
    prototypes = (
        docs.where(F.isnotnull("lang"))
        .select(F.col("lang").cast("string"), sanitize_text("text").alias("text"))
        .mapInArrow(compute_partial_sums, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(prototypes) > max_languages:
        raise ValueError(error_message)
    vectors = np.array([row.vector for row in prototypes], np.int64).reshape(
        -1, dimensions
    )
    return LanguageModel([row.lang for row in prototypes], vectors)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        spark, lambda texts: model_bc.value.predict(texts), result_type, "text"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns lang_pred and score (cosine similarity, from 0 to 1).

    A text that is null or has no letters gets `und` and a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically by language.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (by default, any language in the model).

    Texts with no letters or with a score below `min_score` are dropped; other rows are unchanged.
    The default threshold is roughly what a text in an unknown script scores by chance. If the model
    has no languages, all rows are kept.
    """
    if not model.languages:
        return docs
    prediction_col = temp_column_name()
    is_wanted = F.col(prediction_col)["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    scored = docs.withColumn(
        prediction_col, _predict_language(docs.sparkSession, model)
    )
    return scored.where(is_wanted & (F.col(prediction_col)["score"] >= min_score)).drop(
        prediction_col
    )
