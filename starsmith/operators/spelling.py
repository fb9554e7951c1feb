"""Fuzzy string matching within edit distance 1, without pairwise comparison.

Two strings are one edit apart if and only if they become equal after deleting the same position
from both (a substitution) or one position from either (an insertion or deletion). Each side is
expanded into these deletion variants, which are then equi-joined. The reference side is aggregated
by variant first, so even a dense vocabulary causes no join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import total
from starsmith.functions.text import fold
from starsmith.operators.joins import balanced_join
from starsmith.session import shuffle_partitions
from starsmith.sources.staging import stage

# Variant tags. A positive tag is the position deleted from both strings.
_EQUAL, _QUERY_LONGER, _KNOWN_LONGER = 0, -1, -2
_LONG_TEXT_LENGTH = 64


def _long_text_candidate_lengths(df: DataFrame, col: str) -> Column:
    """Return the possible lengths of strings within one edit of a long value in `col`."""
    length = F.length(F.trim(col))
    candidate_lengths = df.where(length >= _LONG_TEXT_LENGTH).select(
        F.explode(F.sequence(length - 1, length + 1))
    )
    return candidate_lengths.agg(F.collect_set("col")).scalar()


def _deletion_variants(
    df: DataFrame,
    col: str,
    this_longer_tag: int,
    other_longer_tag: int,
    other_lengths: Column,
) -> DataFrame:
    """Expand each string into one row per (tag, form) join key.

    Deleting any character in a repeated run gives the same variant, so only the run's first
    character counts as a deletion. Two strings one edit apart therefore share exactly one variant.
    Generating variants takes quadratic time, so a long string is only expanded if the other side
    has a string of similar length.
    """
    text, position = F.col("_folded"), F.col("_at")
    length = F.length(text)
    last_position = F.when(
        (length <= _LONG_TEXT_LENGTH) | F.array_contains(other_lengths, length), length
    )
    variant = F.overlay(text, F.lit(""), position, 1)
    is_run_start = (position == 1) | (
        F.substring(text, position, 1) != F.substring(text, position - 1, 1)
    )
    tags = (
        F.when(position == 0, F.lit([_EQUAL, other_longer_tag]))
        .when(is_run_start, F.array(position, F.lit(this_longer_tag)))
        .otherwise(F.array(position))
    )
    return (
        # Use a fixed partition count because AQE cannot predict the row growth from explode.
        df.repartition(shuffle_partitions(df.sparkSession))
        .withColumn("_folded", fold(col))
        .withColumn("_last", F.zeroifnull(last_position))
        .withColumn("_at", F.explode(F.sequence(F.lit(0), "_last")))
        .select(
            *df.columns,
            _hash_long_variant(F.when(position == 0, text).otherwise(variant)).alias(
                "form"
            ),
            F.explode(tags).alias("tag"),
        )
    )


def _hash_long_variant(variant: Column) -> Column:
    """Hash long variants to limit shuffle size. A digest cannot collide with a short variant."""
    return F.when(F.length(variant) < _LONG_TEXT_LENGTH, variant).otherwise(
        F.sha2(variant, 256)
    )


def find_nearest_matches(
    queries: DataFrame, col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Match `col` to the nearest reference strings for each distinct row of `queries`.

    Strings are normalized with `fold` before comparison. Adds distance (0 or 1), candidate_count
    (the number of distinct reference strings at that distance) and suggestion (the smallest of
    them). If nothing is within one edit, these are null, 0 and null.
    """
    vocabulary = reference_df.select(reference_col).dropna().distinct()
    query_lengths = _long_text_candidate_lengths(queries, col)
    reference_lengths = _long_text_candidate_lengths(reference_df, reference_col)
    variant_index = stage(
        _deletion_variants(
            vocabulary, reference_col, _KNOWN_LONGER, _QUERY_LONGER, query_lengths
        )
        .groupBy("tag", "form")
        .agg(F.count("*").alias("candidates"), F.min(reference_col).alias("smallest"))
    )
    query_variants = _deletion_variants(
        queries, col, _QUERY_LONGER, _KNOWN_LONGER, reference_lengths
    )
    matches = balanced_join(query_variants, variant_index, ["tag", "form"], "left")

    is_exact = F.col("tag") == _EQUAL
    exact_count = F.sum(F.when(is_exact, F.col("candidates")))
    exact_suggestion = F.min(F.when(is_exact, F.col("smallest")))
    return matches.groupBy(*queries.columns).agg(
        F.when(exact_count > 0, 0).when(F.sum("candidates") > 0, 1).alias("distance"),
        F.coalesce(exact_count, total("candidates")).alias("candidate_count"),
        F.coalesce(exact_suggestion, F.min("smallest")).alias("suggestion"),
    )
