"""Round-trip tests for the token store."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from starsmith.llm.queries import read_table, stored_token_ids
from starsmith.llm.token_store import FrameCodec, TokenStore, write_token_store
from tests.llm.support import (
    BYTE_BPE,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    library,
    edge_case_docs,
)
from tests.support import to_multiset, make_df


def expected_token_ids(text, end_id=0):
    return np.array([*library(BYTE_BPE)(text or ""), end_id], "<u4")


@pytest.fixture(scope="module")
def stored(spark, tiny_source, tmp_path_factory):
    """Return the expected token IDs by document, the store directory and the rows read back."""
    docs = read_table(spark, tiny_source, "documents").orderBy("doc_id").collect()
    store_dir = tmp_path_factory.mktemp("store")
    stored_rows = stored_token_ids(spark, tiny_source, str(store_dir)).collect()
    return (
        {doc.doc_id: expected_token_ids(doc.text) for doc in docs},
        store_dir,
        stored_rows,
    )


def test_corpus_round_trip(stored):
    ids, _, stored_rows = stored
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    ]
    assert to_multiset(stored_rows) == to_multiset(expected)


def test_single_document_is_readable_with_plain_file_io(spark, stored):
    ids, store_dir, _ = stored
    entry = TokenStore(spark, str(store_dir)).index().where("doc_id = 17").first()
    compressed = (store_dir / "shards" / entry.shard).read_bytes()[entry.byte_offset :][
        : entry.n_bytes
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert serialized == ids[17].astype("<u2").tobytes()


def test_filtered_read_and_dictionary_compression_of_short_documents(spark, stored):
    ids, store_dir, _ = stored
    store = TokenStore(spark, str(store_dir))
    short_docs = store.read(store.index().where("n_tokens < 400")).collect()
    assert short_docs and all(
        row.ids == ids[row.doc_id].tobytes() for row in short_docs
    )
    frames_without_dict = FrameCodec(b"", 2).compress(
        [ids[row.doc_id] for row in short_docs]
    )
    assert sum(row.n_bytes for row in short_docs) < 0.9 * sum(
        map(len, frames_without_dict)
    )


def test_rejects_mismatched_dictionary(spark, stored, tmp_path):
    store_copy = shutil.copytree(
        stored[1], tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    shard = next(store_copy.glob("shards/*.bin"))
    shard.write_bytes(bytes(32) + shard.read_bytes()[32:])
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(spark, str(store_copy)).read().collect()
    (store_copy / "dictionary.zstd").write_bytes(b"something else")
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, str(store_copy))


def test_edge_case_rows_round_trip_across_shards_with_32_bit_ids(
    no_broadcast, tmp_path
):
    docs = edge_case_docs(no_broadcast, "start", "shard", "ids")
    store_dir = tmp_path / "a store"
    store = write_token_store(docs, str(store_dir), BYTE_BPE, end_id=70_000)
    assert len(list(store_dir.glob("shards/*.bin"))) > 1
    (store_dir / "shards" / "00000000-of-a-lost-attempt.bin").write_bytes(
        b"half written"
    )

    rows = store.read().orderBy("start").collect()
    expected = [
        (doc_id, expected_token_ids(text, 70_000).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        8,
        2**62,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), BYTE_BPE, end_id=0)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text_round_trip(spark, tmp_path, rows):
    store = write_token_store(
        make_df(spark, DOCS_SCHEMA, rows), str(tmp_path), BYTE_BPE, end_id=0
    )
    assert [row.ids for row in store.read().collect()] == [bytes(4)] * len(rows)
