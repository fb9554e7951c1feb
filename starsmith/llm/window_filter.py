"""A Bloom filter over word n-grams, used to rule out most texts that contain none of them."""

from collections.abc import Collection, Iterator

import numpy as np

from starsmith.llm.batches import WordBatch, offsets_to_segment_ids

MAX_BYTES = 64 << 20
"""Maximum filter size. A fuller filter gives more false positives, but never false negatives."""

_NUM_PROBES = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _iter_ngram_hashes(
    words: WordBatch, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, n-gram hashes, text indices) for each n-gram length in `lengths`."""
    word_hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    words_left = words.offsets[1:][text_ids] - np.arange(len(text_ids))
    ngram_hashes = np.zeros_like(word_hashes)
    for length in range(1, max(lengths, default=0) + 1):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + np.roll(
            word_hashes, 1 - length
        )
        if length in lengths:
            yield length, ngram_hashes[words_left >= length], text_ids[
                words_left >= length
            ]


class WindowFilter:
    """A Bloom filter of `n_bytes` bytes, capped at `MAX_BYTES`. Four bytes per n-gram suffice."""

    def __init__(self, n_bytes: int):
        self._bits = np.zeros(min(max(n_bytes, 1), MAX_BYTES), np.uint8)
        self._lengths: set[int] = set()

    def add(self, words: WordBatch, lengths: list[int]) -> None:
        """Insert every n-gram of `lengths[i]` words from each text i."""
        self._lengths.update(lengths)
        for length, hashes, text_ids in _iter_ngram_hashes(words, set(lengths)):
            selected_hashes = hashes[np.take(lengths, text_ids) == length]
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(self._bits, *self._address(selected_hashes, probe))

    def may_match(self, words: WordBatch) -> np.ndarray:
        """Return a mask that is False for texts that definitely contain no inserted n-gram."""
        is_candidate = np.zeros(len(words.offsets) - 1, bool)
        for _, hashes, text_ids in _iter_ngram_hashes(words, self._lengths):
            for probe in range(_NUM_PROBES):
                byte_indices, masks = self._address(hashes, probe)
                is_set = (self._bits[byte_indices] & masks) != 0
                hashes = hashes[is_set]
                text_ids = text_ids[is_set]
            is_candidate[text_ids] = True
        return is_candidate

    def _address(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash for the given probe."""
        mixed = (hashes + probe * (hashes >> 32 | 1)) * _HASH_MULTIPLIER
        byte_indices, bit_offsets = np.divmod((mixed >> 16) % (8 * len(self._bits)), 8)
        return byte_indices, (1 << bit_offsets).astype(np.uint8)
