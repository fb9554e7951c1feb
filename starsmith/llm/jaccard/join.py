"""Cluster documents by Jaccard similarity and drop near duplicates.

Documents with identical shingle sets are collapsed into one graph node up front, so exact
duplicates need no comparisons. Links are never capped or sampled. Shingles are compared by 54-bit
hashes and whole sets by 64-bit hashes.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.columns import temp_column_name
from starsmith.llm.jaccard.prefixes import build_prefixed_sets
from starsmith.llm.jaccard.shingles import JaccardSimilarity
from starsmith.llm.jaccard.tiles import AnchorGroups
from starsmith.llm.workers import map_texts
from starsmith.operators.components import connected_components
from starsmith.operators.joins import balanced_join
from starsmith.sources.staging import releasing_shuffles, stage

CHUNK_SIZE = 256
HOT_SHINGLE_HOLDERS = 1000
MAX_HOT_SHINGLES = 1_000_000

# A shingle that occurs in at least this many texts of one slice is reported as a hot key candidate.
_MIN_LOCAL_FREQUENCY = 4
_SUMMARY_TYPE = "struct<node: long, size: long, frequent: array<struct<shingle: long, holders: long>>>"


def _row_identity() -> Column:
    """Return a row key whose sort order selects each group's representative. Null ids sort last."""
    doc_id = F.col("doc_id")
    return F.struct(
        F.isnull(doc_id).alias("unnamed"), doc_id, F.xxhash64("text").alias("text")
    )


def _summarize(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's key, node and shingle count.

    The first row of each slice also lists that slice's frequent shingles.
    """

    def summarize_slice(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        shingles, doc_freqs = np.unique(sets.shingles, return_counts=True)
        shingle_counts = pa.StructArray.from_arrays(
            [shingles, doc_freqs], ["shingle", "holders"]
        )
        frequent = shingle_counts.filter(doc_freqs >= _MIN_LOCAL_FREQUENCY)
        frequent_lists = pa.ListArray.from_arrays(
            [0] + [len(frequent)] * len(texts), frequent
        )
        columns = [sets.keys, np.diff(sets.offsets), frequent_lists]
        return pa.StructArray.from_arrays(columns, ["node", "size", "frequent"])

    summary_col = map_texts(
        docs.sparkSession, summarize_slice, _SUMMARY_TYPE, "text"
    ).alias("summary")
    return stage(
        docs.select(_row_identity().alias("row"), summary_col).select(
            "row", "summary.*"
        )
    )


def _collect_hot_shingles(summaries: DataFrame) -> pd.Series:
    hot_shingles = (
        summaries.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") >= HOT_SHINGLE_HOLDERS)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(
        hot_shingles["holders"].to_numpy(), hot_shingles["shingle"].to_numpy()
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: JaccardSimilarity, chunk_size: int
) -> tuple[DataFrame, DataFrame, AnchorGroups]:
    """Return the row summaries, the distinct non-empty shingle sets and the candidate groups."""
    summaries = _summarize(docs, similarity)
    sets = stage(
        summaries.where(F.col("size") > 0)
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            F.count("*").alias("copies"),
            F.min("row").alias("first"),
        )
    )
    candidates = build_prefixed_sets(
        docs, sets.drop("first"), _collect_hot_shingles(summaries), similarity
    )
    with releasing_shuffles(docs.sparkSession):
        candidates = stage(candidates)
    return (
        summaries.drop("frequent"),
        sets,
        AnchorGroups(candidates, similarity, chunk_size),
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.where("parent < node").select("node", "parent"))


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def jaccard_join(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    `n_links` is the number of other rows linked to the row, including its exact duplicates.
    `component_id` is the smallest `doc_id` in its connected component, including its own. A row
    with no words has no links. Rows with null or duplicate ids are treated like any other;
    `component_id` is null only if every id in the component is null.

    Counting links is quadratic in the size of a group of distinct near duplicates, with the work
    distributed over tiles of `chunk_size` by `chunk_size` sets. `drop_near_duplicates` does not
    count links.
    """
    summaries, sets, groups = _prepare_join_inputs(docs, similarity, chunk_size)
    links = stage(groups.all_links())
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked_nodes = stage(
        _with_component(sets, _find_components(links))
        .join(link_counts, "node", "left")
        .select("node", "component", "first.doc_id", n_links.alias("n_links"))
        .where(F.col("n_links") > 0)
    )
    component_ids = stage(
        linked_nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    node_results = stage(
        balanced_join(linked_nodes.drop("doc_id"), component_ids, ["component"]).drop(
            "component"
        )
    )
    return balanced_join(summaries, node_results, ["node"], "left").select(
        "row.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "row.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of `jaccard_join`.

    Null ids sort last, and ties are broken by a hash of the text. Rows with no words are all kept,
    except that any rows with the same id and text are deduplicated.
    """
    summaries, sets, groups = _prepare_join_inputs(docs, similarity, chunk_size)
    components = _find_components(groups.links_within_chunks())
    remaining_links = stage(groups.remaining_links(components))
    if not remaining_links.isEmpty():
        known_links = components.withColumnRenamed("component", "parent")
        components = _find_components(
            known_links.unionByName(remaining_links.select("node", "parent"))
        )

    by_component = _with_component(sets, components).groupBy("component")
    representatives = by_component.agg(F.min("first").alias("row")).select("row")
    keys_to_keep = representatives.union(
        summaries.where(F.col("size") == 0).select("row").distinct()
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(docs["*"]).cast("string"))
    )
    return (
        docs.withColumn(key_col, _row_identity())
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .where(F.col(row_number_col) == 1)
        .join(stage(keys_to_keep).toDF(key_col), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
