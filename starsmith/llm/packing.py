"""Pack tokenized documents into fixed-length training sequences.

Each partition runs online best-fit bin packing in bounded memory. It keeps a fixed number of
sequence buffers open and adds each document to the one that it fits most tightly. When none has
enough space, the fullest is emitted and a new one is opened. Buffers still open at the end are
merged with those of other partitions in a second step; nothing else is shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsmith.llm.batches import iter_slices
from starsmith.llm.columns import sanitize_text
from starsmith.llm.tokenization import ID_TYPE, broadcast_encoder
from starsmith.sources.staging import stage

PARTITIONS_PER_MERGE = 16

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)
# A sequence ID has the partition ID in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32


class Piece(NamedTuple):
    """A contiguous span of token IDs at position `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        rest = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), rest


@dataclass
class SequenceBuffer:
    """A sequence being packed, with `room` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Packs pieces using at most `max_open` open buffers of `capacity` tokens each.

    A buffer with more than `max_room` free tokens is filled with the head of the piece that did not
    fit before it is evicted. Otherwise, only pieces longer than `capacity` are split.
    """

    def __init__(
        self,
        capacity: int,
        max_open: int,
        max_room: int,
        open_buffers: Iterable[SequenceBuffer] = (),
    ):
        self._capacity = capacity
        self._max_open = max_open
        self._max_room = max_room
        self.open = sorted(open_buffers, key=attrgetter("room"))

    def add(self, piece: Piece) -> Iterator[SequenceBuffer]:
        """Add a piece and yield any buffers that are completed as a result."""
        while len(piece.ids) >= self._capacity:
            head, piece = piece.cut(self._capacity)
            yield SequenceBuffer(0, [head])
        while len(piece.ids):
            best_fit = bisect_left(self.open, len(piece.ids), key=attrgetter("room"))
            if best_fit < len(self.open) or len(self.open) < self._max_open:
                buffer = (
                    self.open.pop(best_fit)
                    if best_fit < len(self.open)
                    else SequenceBuffer(self._capacity)
                )
                piece = self._fill(buffer, piece)
                if buffer.room:
                    insort(self.open, buffer, key=attrgetter("room"))
                    continue
            else:
                buffer = self.open.pop(0)
                if buffer.room > self._max_room:
                    piece = self._fill(buffer, piece)
            yield buffer

    @staticmethod
    def _fill(buffer: SequenceBuffer, piece: Piece) -> Piece:
        """Append as much of a piece to a buffer as fits, and return the remainder."""
        head, rest = piece.cut(buffer.room)
        buffer.pieces.append(head)
        buffer.room -= len(head.ids)
        return rest

    def drain(self) -> Iterator[SequenceBuffer]:
        """Flush all buffers, repacking the emptiest into the others until at most one remains."""
        while len(self.open) > 1:
            emptiest = self.open.pop()
            self._max_open = len(self.open)
            for piece in emptiest.pieces:
                yield from self.add(piece)
        while self.open:
            yield self.open.pop()


def _buffers_to_record_batch(
    buffers: Iterable[SequenceBuffer], sequence_ids: Iterator[int], is_leftover: bool
) -> pa.RecordBatch:
    rows = []
    for buffer in buffers:
        pieces, offset = [], 0
        for doc_id, start, doc_tokens, token_ids in buffer.pieces:
            pieces.append((doc_id, start, len(token_ids), doc_tokens, offset))
            offset += len(token_ids)
        token_bytes = b"".join(piece.ids.tobytes() for piece in buffer.pieces)
        rows.append((next(sequence_ids), offset, token_bytes, pieces, is_leftover))
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SEQUENCE_SCHEMA)))


def _row_to_buffer(row: dict, capacity: int) -> SequenceBuffer:
    token_ids = np.frombuffer(row["ids"], ID_TYPE)
    pieces = [
        Piece(
            p["doc_id"],
            p["start"],
            p["doc_tokens"],
            token_ids[p["offset"] :][: p["length"]],
        )
        for p in row["pieces"]
    ]
    return SequenceBuffer(capacity - len(token_ids), pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    open_windows: int = 64,
    max_padding: float = 0.01,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each row's text, append `end_id`, and pack all tokens into sequences.

    Returns one row per sequence:

    - sequence_id: unique, but not consecutive;
    - n_tokens: the number of tokens, excluding padding;
    - ids: little-endian unsigned 32-bit token IDs, padded with `pad_id` to `sequence_length` unless
      n_tokens is a power of two;
    - pieces: the document spans, in order. Each covers `length` tokens at `offset` in the sequence,
      taken from position `start` of document `doc_id`, which has `doc_tokens` tokens in total.

    Every token belongs to exactly one piece. A null or empty text produces only `end_id`, and rows
    with a null or duplicate doc_id are packed like any other. At most one sequence per
    `PARTITIONS_PER_MERGE` input partitions has a padding fraction above `max_padding`. With
    `max_padding=1.0`, only documents longer than a sequence are split.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be at least 1")
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer)
    max_room = int(max_padding * sequence_length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, open_windows, max_room)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            encoded = zip(
                rows["doc_id"].to_pylist(),
                encoder_bc.value.encode(rows["text"], end_id),
            )
            pieces = (
                Piece(doc_id, 0, len(token_ids), token_ids)
                for doc_id, token_ids in encoded
            )
            yield _buffers_to_record_batch(
                (completed for piece in pieces for completed in packer.add(piece)),
                sequence_ids,
                False,
            )
            for buffer in packer.open:
                # Copy the token IDs so that a buffered piece does not keep its whole batch in memory.
                buffer.pieces = [
                    piece._replace(ids=piece.ids.copy()) for piece in buffer.pieces
                ]
        yield _buffers_to_record_batch(packer.open, sequence_ids, True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        buffers = [_row_to_buffer(row, sequence_length) for row in rows]
        packer = BestFitPacker(sequence_length, len(buffers), max_room, buffers)
        # Leftovers hold their partitions' last sequence IDs, so IDs after the highest are unused.
        return pa.table(
            _buffers_to_record_batch(
                packer.drain(), count(rows[-1]["sequence_id"]), False
            )
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    packed = stage(texts.mapInArrow(pack_partition, schema))
    merge_group = F.floor(
        F.shiftright("sequence_id", _COUNTER_BITS) / PARTITIONS_PER_MERGE
    )
    merged = (
        packed.where("is_leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )

    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    padded_ids = F.rpad("ids", sequence_length * ID_TYPE.itemsize, F.lit(pad_bytes))
    output_ids = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(
        padded_ids
    )
    sequences = packed.where(~F.col("is_leftover")).unionByName(merged)
    return sequences.select(
        "sequence_id", "n_tokens", output_ids.alias("ids"), "pieces"
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output to one row per piece, with its fields, sequence_id and ids."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ["offset", "length"]
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))
