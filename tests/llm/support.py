"""Small synthetic corpora and helpers for the LLM tests."""

import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsmith.llm.tokenization import tokenizer_path
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id long, text string"
BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
WORD_BPE = tokenizer_path("word_bpe_49k.json")
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")


@cache
def library(path):
    """Return a reference function that encodes a whole text with the tokenizer's own library."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sta", "vo", "ber", "tin", "da"),
):
    """Generate a text of synthetic words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "Twice the same row."),
    (5, "Twice the same row."),
    (5, "The same id with another text."),
    (None, "A text without an id."),
    (None, None),
    (-7, "Größe, café, 你好世界, 🙂 \x00 and\u00a0more <|endoftext|>"),
    (2**62, "1234 ... !!!"),
    (8, generate_text("long", 30_000)),
]


def edge_case_docs(spark, *conflicting_cols):
    """Return `EDGE_CASE_ROWS` as a DataFrame, with `extra` and the given columns set to "mine"."""
    ddl = ", ".join(
        [DOCS_SCHEMA, *(f"`{name}` string" for name in ["extra", *conflicting_cols])]
    )
    return make_df(
        spark,
        ddl,
        [(*row, *["mine"] * (len(conflicting_cols) + 1)) for row in EDGE_CASE_ROWS],
    )


def assert_preserves_edge_case_rows(result):
    assert to_multiset(result.select("doc_id", "text", "extra")) == to_multiset(
        (*r, "mine") for r in EDGE_CASE_ROWS
    )
    assert len(set(result.columns)) == len(result.columns)


def write_corpus(folder, documents=(), labels=(), benchmark=()):
    """Write a corpus as Parquet files and return its path. Documents are (doc_id, text, lang)."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [(*row, "web", row[1] and len(row[1]) or 0) for row in documents],
        ),
        "labels": (
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
    }
    for name, (fields, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def assert_matches_sql(df, corpus, sql):
    with duckdb.connect() as connection:
        for name in ["documents", "benchmark"]:
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = connection.sql(sql)
        assert (df.columns, to_multiset(df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def held_out_accuracy(spark, predictions, corpus, label_col):
    """Return the per-class accuracy (recall) on held-out documents, for labels 0 and 1."""
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    counts = to_multiset(
        predictions.where("held_out")
        .join(labels, "doc_id")
        .select(label_col, "predicted")
    )
    return [counts[y, y] / (counts[y, 0] + counts[y, 1]) for y in (0, 1)]
