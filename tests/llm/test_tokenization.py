"""Tests that batched encoding and token counts match the tokenizer libraries on unsplit text."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsmith.llm import tokenization
from starsmith.llm.queries import document_token_counts, read_table
from starsmith.llm.token_counts import count_tokens
from starsmith.llm.tokenization import Encoder
from tests.llm.support import (
    BYTE_BPE,
    DOCS_SCHEMA,
    PIECE_BPE,
    WORD_BPE,
    assert_preserves_edge_case_rows,
    library,
    edge_case_docs,
    generate_text,
)
from tests.support import to_multiset, make_df, get_physical_plan

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u1680",
        "▁",
    ],
    *[
        "the",
        "It",
        "s",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        ",",
        "=",
        "_",
        "!?",
        "\x00",
        "\x7f",
    ],
    *[
        "é",
        "e\u0301",
        "\u0338",
        "ΟΔΟΣ",
        "İ",
        "你",
        "あ",
        "🙂",
        "<|endoftext|>",
        "<|",
        "<s>",
    ],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)

cached_encoder = cache(Encoder)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS, batch_bytes=st.sampled_from([7, 1000]))
def test_splitting_text_preserves_token_ids(path, texts, batch_bytes):
    encoder = cached_encoder(path, batch_bytes)
    column = pa.array(texts, pa.string())
    expected = [library(path)(text or "") for text in texts]
    assert [ids.tolist() for ids in encoder.encode(column)] == expected
    assert [ids.tolist() for ids in encoder.encode(column, 9)] == [
        [*ids, 9] for ids in expected
    ]
    assert encoder.count(column).tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_encoding_matches_library_across_unicode_scripts(path):
    text = " ".join(
        f"{letter}a{letter}{letter}" for letter in map(chr, range(0x21, 0x600))
    )
    assert Encoder(path).encode(pa.array([text]))[0].tolist() == library(path)(text)


def test_resetting_full_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_PIECES", 10)
    text = generate_text(0, 500)
    assert Encoder(BYTE_BPE, 100).encode(pa.array([text]))[0].tolist() == library(
        BYTE_BPE
    )(text)


def test_unrecognized_tokenizer_receives_unsplit_text(tmp_path):
    config = json.loads(Tokenizer.from_file(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "First, second.\nThird"
    assert Encoder(str(path), 4).encode(pa.array([text]))[0].tolist() == library(
        str(path)
    )(text)
    with pytest.raises(ValueError, match="must end in"):
        Encoder("vocabulary.txt")


@pytest.mark.parametrize("path", [BYTE_BPE, PIECE_BPE])
def test_token_counts_for_edge_case_rows(spark, path):
    counts_df = count_tokens(
        edge_case_docs(spark, "n_tokens", "n_bytes"), path, batch_bytes=10_000
    )
    assert_preserves_edge_case_rows(counts_df)
    for row in counts_df.collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(library(path)(text)),
        )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(make_df(spark, DOCS_SCHEMA, []), path).collect() == []


def test_token_counts_for_corpus(spark, tiny_source):
    docs = read_table(spark, tiny_source, "documents").collect()
    counts = [(doc, len(library(BYTE_BPE)(doc.text))) for doc in docs]
    expected = [(doc.doc_id, len(doc.text.encode()), n, n > 1024) for doc, n in counts]
    assert to_multiset(document_token_counts(spark, tiny_source)) == to_multiset(
        expected
    )
