"""Tests that sequence packing preserves every token, respects size limits and bounds padding."""

import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starsmith.llm.packing import BestFitPacker, Piece, pack_documents, unpack_pieces
from starsmith.llm.queries import packed_pieces, read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    WORD_BPE,
    library,
    edge_case_docs,
)
from tests.support import to_multiset, make_df


def full_document_piece(doc_id, length):
    return Piece(doc_id, 0, length, np.arange(length))


def test_packer_uses_best_fit_and_emits_fullest_window_first():
    packer = BestFitPacker(capacity=10, max_open=2, max_room=10)
    emitted = [
        [
            [piece.doc_id for piece in window.pieces]
            for window in packer.add(full_document_piece(doc_id, length))
        ]
        for doc_id, length in zip("abcde", [5, 7, 2, 6, 5])
    ]
    assert emitted == [[], [], [], [["b", "c"]], [["a", "e"]]]


@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_packs_each_token_once_within_window_and_padding_limits(
    lengths, max_open, max_pad_tokens
):
    packer, windows = BestFitPacker(16, max_open, max_pad_tokens), []
    for doc_id, length in enumerate(lengths):
        windows += packer.add(full_document_piece(doc_id, length))
        assert len(packer.open) <= max_open
    windows += packer.drain()

    pieces = [piece for window in windows for piece in window.pieces]
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id, n in enumerate(lengths) for token in range(n)
    ]
    assert all(piece.start == piece.ids[0] for piece in pieces)
    assert all(
        0 <= w.room == 16 - sum(len(piece.ids) for piece in w.pieces) for w in windows
    )
    assert all(window.room <= max_pad_tokens for window in windows[:-1])


def test_edge_case_rows_round_trip_with_padding(spark):
    docs = edge_case_docs(spark, "ids", "pieces", "sequence_id")
    sequences = pack_documents(
        docs, WORD_BPE, 1, sequence_length=50, open_windows=2, pad_id=3
    )
    packed_tokens = [
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in unpack_pieces(sequences).collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    encoded = [
        (doc_id, [*library(WORD_BPE)(text or ""), 1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    ]
    assert to_multiset(packed_tokens) == to_multiset(expected)

    rows = sequences.collect()
    assert (
        len({row.sequence_id for row in rows})
        == len(rows)
        == -(-len(packed_tokens) // 50)
    )
    assert pack_documents(make_df(spark, DOCS_SCHEMA, []), WORD_BPE, 1).collect() == []


def test_skips_padding_when_length_is_power_of_two(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a b c"), (2, "a b c d")])
    sequences = pack_documents(
        docs, WORD_BPE, 1, sequence_length=7, max_padding=1.0, pad_id=3
    )
    rows = sequences.select("n_tokens", "ids").collect()
    suffixes = {
        n_tokens: np.frombuffer(ids, "<u4")[n_tokens - 1 :].tolist()
        for n_tokens, ids in rows
    }
    assert suffixes == {4: [1], 5: [1, 3, 3]}


def test_corpus_pieces_cover_documents_and_fill_sequences(spark, tiny_source):
    docs = read_table(spark, tiny_source, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array([*library(WORD_BPE)(doc.text), 1], "<u4") for doc in docs
    }
    pieces = packed_pieces(spark, tiny_source).collect()
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    seq_lengths = {piece.sequence_id: 0 for piece in pieces}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(seq_lengths.values()) == 2048
        and sorted(seq_lengths.values())[1] >= 0.99 * 2048
    )
