"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from starsmith.llm.queries import read_table
from starsmith.sources.staging import stage
from tests.llm.support import WORD_BPE, library, generate_text, write_corpus
from tests.support import to_multiset


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    question = generate_text("question", 15)
    clean = {n: generate_text(n, 100 + n % 20) for n in range(120)} | {
        None: generate_text("long", 20_000)
    }
    toxic = {
        n: f"{generate_text(n, 97 + n % 20)} you stupid idiot" for n in range(200, 240)
    }
    unknown_lang = {300: None, 301: "", 302: "12 + 34 = 46", 303: "καλημέρα σε όλους"}
    duplicates = {400: clean[1], 401: f"{clean[2]} kalo"}
    contaminated = {500: f"{generate_text(500, 50)} {question}.", 501: question}
    texts = clean | toxic | unknown_lang | duplicates | contaminated
    rows = [*texts.items(), (3, clean[3])]
    corpus = write_corpus(
        tmp_path,
        [(n, text, None if n in unknown_lang else "xx") for n, text in rows],
        [(n, 1, int(n in toxic)) for n in [*range(100), *range(200, 235)]],
        [(1, question)],
    )

    docs = read_table(spark, corpus, "documents").withColumn("score", F.lit("mine"))
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (_, transform), dropped in zip(
        corpus_pipeline.STAGES, [toxic, unknown_lang, duplicates, [501]]
    ):
        docs = stage(transform(spark, docs, corpus))
        remaining_ids -= set(dropped)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    expected = clean | {500: f"{generate_text(500, 50)} \n."}
    assert to_multiset(docs) == to_multiset(
        (n, text, "xx", "web", len(text), "mine") for n, text in expected.items()
    )
    pieces = corpus_pipeline.pack(spark, docs, corpus).select(F.inline("pieces"))
    token_counts = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        n: len(library(WORD_BPE)(text)) + 1 for n, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "doc_ids" in sequences.columns and sequences.collect() == []
