"""Encode texts into token ids with a given vocabulary, in evenly sized batches.

Most tokenizers never produce a token that spans the end of a word. That position is a safe
boundary: encoding both sides and concatenating the ids is equivalent to encoding the whole text.
Splitting texts into pieces at these boundaries has two benefits. A batch can end inside a long
text, so all batches hold about the same number of bytes, and the backend only needs to encode
pieces that are missing from the worker's cache. Texts are not split if the tokenizer has no known
safe boundary.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsmith.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)
from starsmith.llm.workers import prepare_workers

BATCH_BYTES = 1 << 20
REMEMBERED_PIECES = 600_000
MAX_CACHED_IDS = 4_000_000

ID_TYPE = np.dtype("<u4")
"""The dtype of token ids in binary columns."""

# Tokenizer pipeline steps that are known to process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# These steps never split a run of Latin and Cyrillic letters or combine two such letters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x130), *range(0x400, 0x460)]))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether splitting text at the end of a word leaves the tokenizer's ids unchanged."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = config["added_tokens"]
    byte_level_steps = [
        s
        for s in pre_tokenizers
        if s["type"] == "ByteLevel" and not s["add_prefix_space"]
    ]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(
            step == _WORDWISE_SPLIT or step in byte_level_steps
            for step in pre_tokenizers
        )
        and any(
            step == _WORDWISE_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"\s", token["content"]) for token in added_tokens)
    )


def _get_word_delimiters(config: dict) -> bytes:
    """Return the delimiters that are safe to split before, excluding any used in added tokens."""
    if not _can_split_at_word_boundaries(config):
        return b""
    reserved_chars = "".join(token["content"] for token in config["added_tokens"])
    return "".join(
        char for char in f" \n{punctuation}" if char not in reserved_chars
    ).encode()


class _TokenizersBackend:
    """Backend for `.json` files from the tokenizers library."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        config = json.loads(content)
        self.cut_before = _get_word_delimiters(config)
        self.restores_space = False
        has_added_words = any(
            token["content"].isalpha() for token in config["added_tokens"]
        )
        self._spelling = (
            self._learn_spelling() if self.cut_before and not has_added_words else None
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table that normalizes and pre-tokenizes plain-word characters."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        char_map = {ord(letter): preprocess(letter) for letter in _PLAIN_LETTERS}
        return char_map | {ord(" "): preprocess(" a").removesuffix(preprocess("a"))}

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces, passing plain words directly to the model, which is three times as fast."""
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        is_plain = [bool(char_map and _PLAIN_WORD.fullmatch(piece)) for piece in pieces]
        fallback_pieces = [piece for piece, plain in zip(pieces, is_plain) if not plain]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_pieces, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(text.translate(char_map))]
                if plain
                else next(encodings).ids
            )
            for text, plain in zip(pieces, is_plain)
        ]


class _SentencePieceBackend:
    """Backend for `.model` files from sentencepiece, which prefixes texts with a space marker."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.n_ids = self._model.get_piece_size()
        tokens = self._model.id_to_piece(list(range(self.n_ids)))
        can_split = not any("▁" in token.lstrip("▁") for token in tokens)
        self.cut_before = (
            b" " if can_split and self._model.normalize("a b") == "▁a▁b" else b""
        )
        self.restores_space = True

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self._model.encode(pieces, num_threads=1)


class _PieceCache:
    """Cache of encoded pieces. `slots` maps a piece to the index of its range in `offsets`."""

    def __init__(self):
        self.slots: dict[bytes, int] = {}
        self.offsets = np.zeros(1, np.int64)
        self.ids = np.zeros(0, ID_TYPE)

    def is_full(self) -> bool:
        return len(self.slots) > REMEMBERED_PIECES or len(self.ids) > MAX_CACHED_IDS

    def add(self, pieces: list[bytes], encoded: list[list[int]]) -> range:
        slots = range(len(self.slots), len(self.slots) + len(pieces))
        self.slots.update(zip(pieces, slots))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.offsets = np.append(self.offsets, len(self.ids) + np.cumsum(lengths))
        self.ids = np.append(
            self.ids, np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        )
        return slots


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(b in byte_values for b in range(256))), bool
    )


def _find_safe_split_points(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Return the byte offsets at which one of the delimiters ends a word.

    Punctuation must follow an ASCII letter, and whitespace must follow non-whitespace.
    """
    positions = np.flatnonzero(_byte_mask(data[3:], delimiters))
    third_last, second_last, last, delimiter = (
        data[shift:][positions] for shift in range(4)
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    after_space = (
        (last <= 0x20) | (second_last == 0xC2) | _byte_mask(third_last, b"\xe1\xe2\xe3")
    )
    return (
        positions[
            _byte_mask(last, ascii_letters.encode())
            | ((delimiter <= 0x20) & ~after_space)
        ]
        + 3
    )


class Encoder:
    """Produces the same ids as the underlying tokenizer library, without adding special tokens."""

    def __init__(self, path: str, batch_bytes: int = BATCH_BYTES):
        backends = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}
        extension = os.path.splitext(path)[1]
        if extension not in backends:
            raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
        with open(path, "rb") as file:
            self.content = file.read()
        self._open_library = backends[extension]
        self._batch_bytes = batch_bytes
        self._memory = _PieceCache()

    @cached_property
    def _library(self) -> _TokenizersBackend | _SentencePieceBackend:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._open_library(self.content)

    @property
    def n_ids(self) -> int:
        """The largest token id plus one."""
        return self._library.n_ids

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materializing its ids."""
        counts = np.zeros(len(texts), np.int64)
        for batch_counts, _, _ in self._batches(texts):
            counts += batch_counts
        return counts

    def encode(self, texts: pa.Array, end_id: int | None = None) -> list[np.ndarray]:
        """Return each text's token ids, with `end_id` appended if given."""
        counts = np.zeros(len(texts), np.int64)
        chunks = [np.zeros(0, ID_TYPE)]
        for batch_counts, starts, lengths in self._batches(texts):
            counts += batch_counts
            chunks.append(self._memory.ids[concat_ranges(starts, lengths)])
        ids = np.concatenate(chunks)
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
        return np.split(ids, np.cumsum(counts))[:-1]

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per batch, each text's token count and each piece's cache offset and length."""
        data, offsets = get_text_buffers(texts)
        start = 0
        while start < len(data):
            bounds = self._piece_bounds(data[start:], offsets - start)
            slots = self._remember(self._pieces(data[start:], bounds, offsets - start))
            starts = self._memory.offsets[slots]
            lengths = self._memory.offsets[slots + 1] - starts
            first_pieces = np.searchsorted(bounds[:-1], offsets - start)
            yield np.diff(lengths_to_offsets(lengths)[first_pieces]), starts, lengths
            start += bounds[-1]

    def _piece_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the next batch's piece boundaries, growing the batch only if it cannot be split."""
        size = self._batch_bytes
        while True:
            is_boundary = np.zeros(min(size, len(data)) + 2, bool)
            is_boundary[offsets[(offsets >= 0) & (offsets < len(is_boundary))]] = True
            split_points = _find_safe_split_points(
                data[:size], self._library.cut_before
            )
            # Never split off a text's last byte, so that no piece is a single space.
            is_boundary[split_points[~is_boundary[split_points + 1]]] = True
            is_boundary[0] = True
            bounds = np.flatnonzero(is_boundary[:-1])
            if len(bounds) > 1:
                return bounds
            size *= 2

    def _pieces(
        self, data: np.ndarray, bounds: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        if not self._library.restores_space:
            return to_binary_array(data, bounds)
        space_positions = np.setdiff1d(bounds[:-1], offsets)
        stripped = np.delete(data[: bounds[-1]], space_positions)
        return to_binary_array(
            stripped, bounds - np.searchsorted(space_positions, bounds)
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache slot, encoding each distinct cache miss only once."""
        if self._memory.is_full():
            self._memory = _PieceCache()
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._memory.slots.get, distinct, repeat(-1)), np.int64)
        misses = distinct[slots < 0].tolist()
        slots[slots < 0] = self._memory.add(
            misses, self._library.encode([p.decode() for p in misses])
        )
        return slots[dict_array.indices.to_numpy()]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Broadcast[Encoder]:
    """Broadcast an encoder for a local tokenizer file. Each worker reuses it across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Encoder(path, batch_bytes))
