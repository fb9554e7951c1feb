"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.columns import sanitize_text

MAX_EXAMPLES = 10_000_000
"""Maximum sample size. Bounded because the sampled ids and labels are broadcast."""


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether CRC-32(id as string) % `n_folds` equals `fold`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % n_folds == fold, F.lit(False)
    )


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    """Return one label per id, dropping ids with conflicting labels."""
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_ranges.where("low = high").select(
        "doc_id", F.col("low").cast("int").alias("label")
    )


def _sample_labels_by_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` consistently labelled ids with the lowest hashes.

    A plain limit would make every partition send `sample_size` rows to a single task. Instead,
    filter to the lowest hash range and widen it until it contains enough ids.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * sample_size / max(labels.count(), 1)
    while True:
        max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
        consistent_labels = _drop_conflicting_labels(labels.where(id_hash <= max_hash))
        if fraction >= 1 or consistent_labels.count() >= sample_size:
            return consistent_labels.orderBy(id_hash, "doc_id").limit(sample_size)
        fraction *= 4


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` (0 or 1) for at most `max_examples` labelled document ids.

    Ids are sampled uniformly and independently of partitioning. Labels other than 0 and 1, null
    ids and ids with conflicting labels are ignored. The join does not shuffle `docs`.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be between 1 and {MAX_EXAMPLES}")
    valid_labels = labels.where(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
    sample = _sample_labels_by_hash(
        valid_labels.select("doc_id", F.col(label_col).alias("label")), max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return examples.select(sanitize_text("text").alias("text"), "label")
