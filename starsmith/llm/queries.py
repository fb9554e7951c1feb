"""Corpus jobs that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `benchmark` (item_id, text). The classifiers exclude one fold of the documents from training
and flag it as held_out, so that their accuracy can be evaluated from their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.decontamination import Benchmark, find_contamination
from starsmith.llm.examples import in_fold, sample_labelled_texts
from starsmith.llm.jaccard.join import jaccard_join
from starsmith.llm.jaccard.shingles import JaccardSimilarity
from starsmith.llm.languages import fit_language_model, identify_languages
from starsmith.llm.packing import pack_documents, unpack_pieces
from starsmith.llm.quality import fit_quality_model, score_quality
from starsmith.llm.token_counts import count_tokens
from starsmith.llm.token_store import write_token_store
from starsmith.llm.tokenization import ID_TYPE, tokenizer_path
from starsmith.llm.toxicity import fit_toxicity_model, score_toxicity
from starsmith.sources.staging import create_scratch_folder

DECISION_THRESHOLD = 0.7
TOXICITY_EXAMPLES = 30_000
QUALITY_EXAMPLES = 20_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(
    spark: SparkSession, source: str, *, max_examples: int = TOXICITY_EXAMPLES
) -> DataFrame:
    """Predict each document's probability of being toxic, training on up to `max_examples` rows."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, source, "labels").where(~held_out)
    model = fit_toxicity_model(
        sample_labelled_texts(docs, labels, "toxic", max_examples)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def quality_scores(
    spark: SparkSession, source: str, *, max_examples: int = QUALITY_EXAMPLES
) -> DataFrame:
    """Predict each document's probability of high quality, training on up to `max_examples` rows."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, source, "labels").where(~held_out)
    model = fit_quality_model(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language from its text, training on the declared languages."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with 4-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_table(spark, source, "documents"), JaccardSimilarity(4, 0.85)
    )


SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc, unnest([array_to_string(words[i + 1:i + 4], ' ')
                                 FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT doc, doc_id, count(shingle) AS size
    FROM worded LEFT JOIN shingles USING (doc) GROUP BY ALL
), links AS (
    SELECT a.doc, b.doc AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc <> b.doc
    JOIN sized x ON x.doc = a.doc JOIN sized y ON y.doc = b.doc
    GROUP BY a.doc, b.doc, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reach (doc, doc_id) AS (
    SELECT doc, doc_id FROM sized
    UNION SELECT other, doc_id FROM reach JOIN links USING (doc)
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(r.doc_id) FROM reach r WHERE r.doc = sized.doc) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc = sized.doc) AS n_links
FROM sized
"""


def document_token_counts(
    spark: SparkSession, source: str, *, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than `limit` tokens."""
    tokenizer = tokenizer or tokenizer_path("byte_bpe_50k.json")
    counts_df = count_tokens(read_table(spark, source, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    benchmark = Benchmark(read_table(spark, source, "benchmark"))
    return find_contamination(read_table(spark, source, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS doc, doc_id, NULL AS item, text
    FROM documents
    UNION ALL SELECT NULL, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT row_number() OVER (ORDER BY doc, item, text) AS number, doc, doc_id, item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE doc IS NULL AND len(words) > 0
), placed AS (
    SELECT number, doc, item, len(words) AS size, unnest(range(len(words))) AS place,
           unnest(words) AS word
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM placed
), windows AS (
    SELECT doc, item, width, place, array_to_string(next_words[:width], ' ') AS phrase
    FROM ahead JOIN widths ON place + width <= size
    WHERE doc IS NOT NULL OR width = least(size, 10)
), hits AS (
    SELECT d.doc, i.item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND d.doc IS NOT NULL AND i.doc IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc) WHERE doc IS NOT NULL GROUP BY doc, doc_id, len(words)
"""


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents to a token store at `target`, then read back and summarize each one.

    If no target is given, the store is temporary and lasts until the application ends.
    """
    store = write_token_store(
        read_table(spark, source, "documents"),
        target or create_scratch_folder(spark, "tokens"),
        tokenizer or tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return store.read().select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def build_training_sequences(
    docs: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the production vocabulary, end id and sequence length."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1, sequence_length=2048)


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return the position of each piece."""
    pieces = unpack_pieces(
        build_training_sequences(read_table(spark, source, "documents"), tokenizer)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
