"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage
processes the full output of the previous one, and all but the last preserve the input columns.
Null ids, duplicate rows and empty tables are supported; each stage documents its null text handling.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.columns import temp_column_name
from starsmith.llm.decontamination import Benchmark, decontaminate
from starsmith.llm.examples import sample_labelled_texts
from starsmith.llm.jaccard.join import drop_near_duplicates
from starsmith.llm.jaccard.shingles import JaccardSimilarity
from starsmith.llm.languages import fit_language_model, filter_by_language
from starsmith.llm.queries import (
    DECISION_THRESHOLD,
    TOXICITY_EXAMPLES,
    read_table,
    build_training_sequences,
)
from starsmith.llm.toxicity import drop_toxic, fit_toxicity_model
from starsmith.session import build_session
from starsmith.sources.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = fit_toxicity_model(
        sample_labelled_texts(corpus, labels, "toxic", TOXICITY_EXAMPLES)
    )
    return drop_toxic(docs, model, DECISION_THRESHOLD)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents matching no declared language, including null text or text with no letters."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Documents with no words are kept."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, threshold=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null text is kept."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    original_size_col = temp_column_name()
    cleaned = decontaminate(
        docs.withColumn(original_size_col, F.octet_length("text")), benchmark
    )
    n_chars = F.when(
        F.octet_length("text") != F.col(original_size_col), F.length("text")
    )
    return cleaned.withColumn("n_chars", n_chars.otherwise(F.col("n_chars"))).drop(
        original_size_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with the ids of its documents.

    Null text is encoded as just the end-of-document token.
    """
    return build_training_sequences(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, transform) in enumerate(STAGES):
        docs = transform(spark, stage(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
