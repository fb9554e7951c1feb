"""Tiled similarity self-join over prefixed sets that never shuffles candidate pairs.

Each probe shingle is represented by its anchor, the smallest node ID among the sets that probe it.
Similar sets share a probe and therefore an anchor, so a set is shuffled once per anchor instead of
once per shingle. Each pair is assigned to its smallest common anchor to avoid double counting.

An anchor's group is split into chunks of bounded size, and each pair of chunks forms a tile. A tile
emits one row per matched set, with its link count (the number of similar documents) and the
smallest node ID in its connected component within the tile.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.batches import offsets_to_segment_ids, get_text_buffers
from starsmith.llm.jaccard.shingles import JaccardSimilarity
from starsmith.operators.components import link_to_min_node
from starsmith.operators.joins import balanced_join
from starsmith.sources.staging import stage

SHINGLES_PER_SET = 1024
"""A set with more shingles than this counts as multiple sets toward the chunk size."""

_MAX_CELLS_PER_BATCH = 1 << 22


class _Items(NamedTuple):
    """Small integer sets in coordinate (COO) format: `values[i]` belongs to set `rows[i]`."""

    rows: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "_Items":
        return _Items(self.rows[mask], self.values[mask])

    def incidence(self, n_rows: int) -> Iterator[np.ndarray]:
        """Yield the incidence matrix (sets by distinct values) in column blocks of bounded width."""
        distinct, columns = np.unique(self.values, return_inverse=True)
        width = 64 * min(
            len(distinct) // 64 + 1, _MAX_CELLS_PER_BATCH // (64 * n_rows) + 1
        )
        for start in range(0, len(distinct), width):
            in_block = (columns >= start) & (columns < start + width)
            matrix = np.zeros((n_rows, width), bool)
            matrix[self.rows[in_block], columns[in_block] - start] = True
            yield matrix


def _count_cross_overlaps(
    items: _Items, n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every `left` set with every `right` set."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for matrix in items.incidence(n_rows):
        overlaps += (matrix[left].astype("f4") @ matrix[right].astype("f4").T).astype(
            np.int64
        )
    return overlaps


def _count_pair_overlaps(
    items: _Items, n_rows: int, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets `(left_rows[i], right_rows[i])`."""
    is_paired = np.zeros(n_rows, bool)
    is_paired[left_rows] = is_paired[right_rows] = True
    overlaps = np.zeros(len(left_rows), np.int64)
    for matrix in items.where(is_paired[items.rows]).incidence(n_rows):
        bitsets = np.packbits(matrix, axis=1).view(np.uint64)
        batch_size = _MAX_CELLS_PER_BATCH // matrix.shape[1] + 1
        for pairs in (
            slice(start, start + batch_size)
            for start in range(0, len(left_rows), batch_size)
        ):
            popcounts = np.bitwise_count(
                bitsets[left_rows[pairs]] & bitsets[right_rows[pairs]]
            )
            overlaps[pairs] += popcounts.sum(axis=1, dtype=np.int64)
    return overlaps


def _find_component_roots(
    n_rows: int, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (roots[left_rows] != roots[right_rows]).any():
        endpoint_roots = roots[left_rows], roots[right_rows]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_similar_pairs(
    tile: pa.Table, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the similar pairs assigned to this tile."""
    sizes, prefix_lengths, matches, chunks = (
        tile[name].to_numpy() for name in ["size", "prefix_length", "matches", "chunk"]
    )
    anchor, low, high = (tile[name][0].as_py() for name in ["anchor", "low", "high"])
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)

    anchor_lists = tile["anchors"].combine_chunks()
    anchors = _Items(
        anchor_lists.value_parent_indices().to_numpy(),
        anchor_lists.flatten().to_numpy(),
    )
    is_assigned = (
        _count_cross_overlaps(
            anchors.where(anchors.values < anchor), len(tile), left, right
        )
        == 0
    )
    if low == high:
        is_assigned = np.triu(is_assigned, 1)

    data, byte_offsets = get_text_buffers(tile["shared"].combine_chunks())
    offsets = byte_offsets // 8
    shared = _Items(offsets_to_segment_ids(offsets), data.view(np.int64))
    prefixes = shared.where(
        np.arange(offsets[-1]) < (offsets[:-1] + prefix_lengths)[shared.rows]
    )

    # Each shingle of overlap required beyond a set's minimum adds one required prefix match.
    required_overlap = similarity.needed_overlap(sizes[left, None], sizes[right])
    suffix_lengths = similarity.least_overlap(sizes) - matches
    required_matches = required_overlap - np.maximum(
        suffix_lengths[left, None], suffix_lengths[right]
    )
    is_candidate = is_assigned & (
        _count_cross_overlaps(prefixes, len(tile), left, right) >= required_matches
    )

    left_indices, right_indices = np.nonzero(is_candidate)
    left_rows = left[left_indices]
    right_rows = right[right_indices]
    is_similar = (
        _count_pair_overlaps(shared, len(tile), left_rows, right_rows)
        >= required_overlap[is_candidate]
    )
    return left_rows[is_similar], right_rows[is_similar]


def _join_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left_rows, right_rows = _find_similar_pairs(tile, similarity)
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left_rows, copies[right_rows])
    np.add.at(link_counts, right_rows, copies[left_rows])
    roots = nodes[_find_component_roots(len(tile), left_rows, right_rows)]
    return pa.table({"node": nodes, "parent": roots, "links": link_counts}).filter(
        link_counts > 0
    )


class AnchorGroups:
    """Groups the output of `build_prefixed_sets` by anchor, in chunks of about `chunk_size` sets.

    All public methods return the columns node (a set's ID), parent (a connected set whose ID is no
    larger) and links (a partial count of the similar documents that belong to other sets).
    """

    def __init__(self, sets: DataFrame, similarity: JaccardSimilarity, chunk_size: int):
        self._sets = sets
        self._similarity = similarity
        self._chunk_size = chunk_size
        probes = sets.select("node", F.explode("probes").alias("shingle"))
        edges = link_to_min_node(probes, ["shingle"], "node").withColumnRenamed(
            "parent", "anchor"
        )
        members = edges.select(
            F.explode(F.array("node", "anchor")).alias("node"), "anchor"
        )
        weights = sets.select(
            "node", F.ceil(F.col("size") / SHINGLES_PER_SET).alias("room")
        )
        self._members = stage(members.distinct().join(weights, "node"))

    def all_links(self) -> DataFrame:
        """Verify every candidate pair once, so that each set's link counts sum to the exact total."""
        return self._between_chunks(self._members.withColumn("settled", F.lit(False)))

    def links_within_chunks(self) -> DataFrame:
        """Compare each set only with its anchor and its own chunk, which takes linear time."""
        members = self._with_chunks(self._members.withColumn("settled", F.lit(False)))
        anchor_chunks = F.when(
            F.col("node") == F.col("anchor"), F.sequence(F.lit(0), F.col("n_open") - 1)
        )
        chunks = anchor_chunks.otherwise(F.array("chunk"))
        return self._verify(
            members, F.transform(chunks, lambda chunk: _tile_address(chunk, chunk))
        )

    def remaining_links(self, components: DataFrame) -> DataFrame:
        """Find the links that can still merge the `components` built from `links_within_chunks`.

        A set that is already in its anchor's component is marked as settled, and two settled sets
        are not compared. A large group of near-duplicates therefore only needs comparisons for the
        members that are not yet connected.
        """
        members = self._members
        for join_key in ["node", "anchor"]:
            lookup = components.select(F.col("node").alias(join_key), "component")
            joined = balanced_join(members, lookup, [join_key], "left")
            members = joined.withColumn(
                f"{join_key}_in", F.coalesce("component", join_key)
            ).drop("component")
        is_settled = (F.col("node_in") == F.col("anchor_in")).alias("settled")
        return self._between_chunks(
            stage(members.select(*self._members.columns, is_settled))
        )

    def _with_chunks(self, members: DataFrame) -> DataFrame:
        """Add each member's chunk and its group's chunk counts: n_open first, then n_settled."""

        def count_chunks(condition: Column) -> Column:
            n_chunks = F.ceil(
                F.sum(F.col("room") * condition.cast("int")) / self._chunk_size
            )
            return F.least(n_chunks, F.count_if(condition)).cast("int")

        is_settled = F.col("settled")
        member_hash = F.hash("node", "anchor")
        chunk_counts = members.groupBy("anchor").agg(
            count_chunks(~is_settled).alias("n_open"),
            count_chunks(is_settled).alias("n_settled"),
        )
        chunk = F.when(is_settled, F.col("n_open") + F.pmod(member_hash, "n_settled"))
        joined = balanced_join(members, stage(chunk_counts), ["anchor"])
        return joined.withColumn(
            "chunk", chunk.otherwise(F.pmod(member_hash, "n_open"))
        )

    def _between_chunks(self, members: DataFrame) -> DataFrame:
        n_paired_chunks = F.col("n_open") + F.when(F.col("settled"), 0).otherwise(
            F.col("n_settled")
        )
        paired_chunks = F.when(
            F.col("n_open") > 0, F.sequence(F.lit(0), n_paired_chunks - 1)
        )
        tiles = F.transform(
            paired_chunks,
            lambda other_chunk: _tile_address(F.col("chunk"), other_chunk),
        )
        return self._verify(self._with_chunks(members), tiles)

    def _verify(self, members: DataFrame, tiles: Column) -> DataFrame:
        similarity = self._similarity
        assignments = members.groupBy("node").agg(
            F.collect_list("anchor").alias("anchors"),
            F.flatten(F.collect_list(tiles)).alias("tiles"),
        )
        assigned_sets = self._sets.drop("probes").join(assignments, "node")

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, similarity)

        return (
            assigned_sets.select(
                *assigned_sets.drop("tiles").columns, F.inline("tiles")
            )
            .groupBy("anchor", "low", "high")
            .applyInArrow(join_tile, "node long, parent long, links long")
        )


def _tile_address(chunk: Column, other_chunk: Column) -> Column:
    """Return a struct of the tile key (anchor, low, high) for two chunks and the member's chunk."""
    low = F.least(chunk, other_chunk)
    high = F.greatest(chunk, other_chunk)
    return F.struct(
        "anchor", low.alias("low"), high.alias("high"), chunk.alias("chunk")
    )
