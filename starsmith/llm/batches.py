"""Utilities for processing Arrow string batches as flat arrays, in size-bounded slices."""

import ctypes
import platform
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 10

WHITESPACE = b" \t\n\v\f\r"


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 data buffer and its n + 1 offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element i is `values[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices bounded by `MAX_SLICE_BYTES` and `MAX_SLICE_ROWS`.

    A text that exceeds the byte limit gets its own slice.

    Memory freed by earlier batches is first released to the OS. Workers are reused across tasks,
    and their allocators would otherwise retain the peak memory of every operator they have run.
    """
    _release_memory()
    _, offsets = get_text_buffers(texts)
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch, so expensive work runs once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    """Index of each word in `distinct`."""
    offsets: np.ndarray
    """Text i contains the words in the range `offsets[i]:offsets[i + 1]`."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end byte offsets of each word in the data buffer from `get_text_buffers`."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across machines."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[self.codes]


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> WordBatch:
    """Split texts on any of the ASCII `separators`, lowercasing A-Z if `lower` is set."""
    data, offsets = get_text_buffers(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return WordBatch(
        words.dictionary, words.indices.to_numpy(), word_offsets, starts, ends
    )
