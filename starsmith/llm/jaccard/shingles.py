"""Convert texts to sets of hashed word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starsmith.llm.batches import (
    WHITESPACE,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
)

# Reserve the high bits for the text index, so a single sort orders a slice by text and shingle.
_SHINGLE_BITS = 54
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Text i's sorted shingles are `shingles[offsets[i]:offsets[i + 1]]`."""

    shingles: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    """A 64-bit hash of each whole set."""


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar if their shingle sets have a Jaccard index of at least `threshold`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's set contains its
    distinct n-grams of `shingle_words` words, or a single shingle of all its words if it has fewer.
    A text with no words has an empty set and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold in (0, 1]"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size must have with any similar set."""
        return -(-sizes * self._ratio.numerator // self._ratio.denominator)

    def needed_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets of the given sizes to reach the threshold."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return -(-(sizes + other_sizes) * numerator // (numerator + denominator))

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle sets for one slice of a batch, as produced by `iter_slices`."""
        words = split_words(texts, WHITESPACE)
        width = self.shingle_words
        word_hashes = words.hashes()
        text_ids = offsets_to_segment_ids(words.offsets)
        positions = np.arange(len(word_hashes))
        words_left = words.offsets[1:][text_ids] - positions

        ngram_hashes = np.zeros(len(word_hashes), np.uint64)
        for shift in range(width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += np.roll(word_hashes, -shift) * (words_left > shift)
        is_shingle = (words_left >= width) | (positions == words.offsets[text_ids])
        packed = text_ids.astype(np.uint64) << _SHINGLE_BITS | ngram_hashes >> (
            64 - _SHINGLE_BITS
        )
        packed = np.sort(packed[is_shingle])
        packed = packed[find_run_offsets(packed)[:-1]]

        shingle_text_ids = (packed >> _SHINGLE_BITS).view(np.int64)
        offsets = np.searchsorted(shingle_text_ids, np.arange(len(texts) + 1))
        shingles = (packed & (1 << _SHINGLE_BITS) - 1).view(np.int64)
        keys = [
            xxh3_64_intdigest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return ShingleSets(shingles, offsets, np.array(keys, np.uint64).view(np.int64))
