"""Compact representations of lookup tables that are too large to broadcast directly.

A hash table's per-row overhead far exceeds the size of a key and a numeric value. Packing a lookup
into arrays, or reducing it to a few bits per key, makes it small enough to broadcast and avoids
shuffling the much larger table that references it. Both representations have a fixed byte limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.sources.staging import (
    broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    min_heap_bytes,
    stage,
)

ROWS_PER_PACKED_BLOCK = 32
KEYS_PER_WORD = 6

# The broadcast threshold applies to compressed file size, while packed lookups use in-memory size.
PACKED_THRESHOLD_MULTIPLIER = 40
MAX_PACKED_HEAP_FRACTION = 1 / 8
MAX_PACKED_SIZE_RATIO = 1 / 3

_PACKABLE_TYPES = {"bigint", "boolean", "date", "double", "int", "string"}

# Returns the named table, calling the builder function only on first use.
Materializer = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _estimate_packed_bytes(lookup: DataFrame) -> int:
    """Estimate the packed size: arrays use eight bytes per value, plus padded string data."""
    string_bytes = (
        total(F.octet_length(col) + 4)
        for col, dtype in lookup.dtypes
        if dtype == "string"
    )
    return lookup.agg(
        sum(string_bytes, F.count("*") * (9 * len(lookup.columns) + 1))
    ).first()[0]


def should_pack_lookup(
    df: DataFrame, lookup: DataFrame, is_reused: bool = False
) -> bool:
    """Check whether the packed lookup fits easily on every node and is much smaller than `df`.

    With `is_reused`, it only has to fit, since each later join would otherwise shuffle it again.
    """
    spark = df.sparkSession
    max_bytes = min(
        PACKED_THRESHOLD_MULTIPLIER * broadcast_threshold(spark),
        MAX_PACKED_HEAP_FRACTION * min_heap_bytes(spark),
    )
    if not is_reused:
        max_bytes = min(
            max_bytes, MAX_PACKED_SIZE_RATIO * min(estimated_bytes(df), 1 << 63)
        )
    is_packable = {dtype for _, dtype in lookup.dtypes} <= _PACKABLE_TYPES
    return max_bytes > 0 and is_packable and _estimate_packed_bytes(lookup) <= max_bytes


def can_join_without_shuffle(df: DataFrame, lookup: DataFrame) -> bool:
    """Check whether `lookup` can be joined without shuffling `df`."""
    return fits_broadcast(lookup) or should_pack_lookup(df, lookup)


def packed_left_join(
    df: DataFrame, lookup: DataFrame, key: str, materializer: Materializer | None = None
) -> DataFrame:
    """Left join `df` to a lookup that is broadcast as blocks of sorted arrays.

    Keys are assigned to blocks by hash, so the key must have the same type on both sides. With
    `materializer`, the blocks are stored for reuse under a name derived from the lookup's columns.
    """
    value_cols = [col for col in lookup.columns if col != key]
    lookup = lookup.where(F.isnotnull(key))
    num_blocks = lookup.count() // ROWS_PER_PACKED_BLOCK + 1
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks))
    packed = (
        lookup.groupBy(block_id.alias("_block"))
        .agg(F.sort_array(F.collect_list(F.struct(key, *value_cols))).alias("entries"))
        .select(
            "_block",
            *(F.col("entries")[col].alias(f"_all_{col}") for col in lookup.columns),
        )
    )
    blocks = (
        materializer(f"{'_'.join(value_cols)}_{num_blocks}_blocks", lambda: packed)
        if materializer
        else stage(packed)
    )
    block_keys = F.col(f"_all_{key}")
    first_index = F.col("_first")
    match_count = F.size(block_keys) - F.size(F.array_remove(block_keys, F.col(key)))
    last_index = F.when(
        F.get(block_keys, first_index + 1) == F.col(key), first_index + match_count - 1
    ).otherwise(first_index)
    return (
        df.join(F.broadcast(blocks), block_id == F.col("_block"), "left")
        .withColumn("_first", F.array_position(block_keys, F.col(key)).cast("int") - 1)
        .withColumn(
            "_at",
            F.explode_outer(
                F.when(first_index >= 0, F.sequence(first_index, last_index))
            ),
        )
        .select(
            *df.columns, *(F.get(f"_all_{col}", "_at").alias(col) for col in value_cols)
        )
    )


def bitmap_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return the 64-bit word index and bit mask that locate an integer key in a bitmap."""
    value = F.col(key).cast("bigint")
    one = F.lit(1).cast("bigint")
    bit_offset = value.bitwiseAND(63).cast("int")
    return F.shiftright(value, 6), F.call_function("shiftleft", one, bit_offset)


def build_key_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build an exact bitmap of an integer column's values, as rows of `word` and `bits`.

    Consecutive keys take one row per 64 keys. Sparse keys take at most one row each.
    """
    word_index, mask = bitmap_word_and_mask(key)
    return (
        df.where(F.isnotnull(key))
        .groupBy(word_index)
        .agg(F.bit_or(mask))
        .toDF("word", "bits")
    )


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Flag rows whose keys may be in `lookup`, allowing false positives but no false negatives.

    Uses a Bloom filter stored as a table of 64-bit words and capped at the broadcast threshold.
    If that leaves too few bits per key, all rows are flagged. `lookup` should be staged.
    """
    num_keys = lookup.count()
    num_words = min(
        num_keys // KEYS_PER_WORD + 1, broadcast_threshold(df.sparkSession) // 8
    )
    if (
        num_words * 32 <= num_keys
        or df.select(*keys).dtypes != lookup.select(*keys).dtypes
    ):
        return df.withColumn(flag, F.lit(True))

    def bit_mask(shift: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))")

    key_hash = F.xxhash64(*keys).alias("_hash")
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(num_words))
    key_mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    bitmap = (
        lookup.select(key_hash)
        .groupBy(word_index)
        .agg(F.bit_or(key_mask))
        .toDF("_word", "_bits")
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(stage(bitmap)), word_index == F.col("_word"), "left")
        .select(
            *df.columns,
            F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask).alias(flag),
        )
    )
