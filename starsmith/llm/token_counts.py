"""Per-document token counts for token budgets and length filters."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.tokenization import BATCH_BYTES, broadcast_encoder
from starsmith.llm.workers import map_texts


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add or replace the n_bytes (UTF-8) and n_tokens columns. Both are 0 for a null text.

    `tokenizer` is the path to a tokenizers `.json` or sentencepiece `.model` file. Counts match
    the library's output without BOS, EOS or other special tokens, truncation or padding. Texts
    are encoded in batches of about `batch_bytes`, with long texts split at safe boundaries, and
    only the counts are returned from the Python workers. Does not trigger a shuffle.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, batch_bytes)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts))

    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": map_texts(docs.sparkSession, count_batch, "long", "text"),
        }
    )
