"""Adaptive prefix filtering: sort each set's shingles by frequency and choose its prefix length.

If a set needs an overlap of `a` shingles to be similar to any other set, then dropping its last
`a - m` shingles leaves a prefix with the first `m` that it shares with each similar set. A longer
prefix means more lookups but fewer candidates to verify, so each set uses the `m` with the lowest
estimated cost.

Shingles that occur in only one set sort first and can never match, so only their count matters.
Most sets have too many of them to reach the threshold and are pruned at this stage.

Counting frequencies takes two shuffles, first by shingle and then by set. Each shuffled row packs
many values into binary blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsmith.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices,
    get_text_buffers,
)
from starsmith.llm.columns import sanitize_text
from starsmith.llm.jaccard.shingles import JaccardSimilarity

MAX_MATCHES = 16
SHINGLES_PER_BUCKET = 2 << 20
MIN_BUCKETS = 64

_ROWS_PER_SHUFFLE_BATCH = 1 << 20
_MAX_CACHED_SETS = 500_000

PREFIXED_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "copies": pa.int64(),
        "shared": pa.binary(),
        "prefix_length": pa.int64(),
        "matches": pa.int64(),
        "probes": pa.list_(pa.int64()),
    }
)
"""`shared` holds the shingles that also occur in other sets, rarest first. Any similar set contains
at least `matches` of the first `prefix_length` shingles, and at least one of the `probes`."""


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a single binary value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(buckets[order])
    blocks = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[offsets[:-1]]], **blocks})


def _unpack_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    return get_text_buffers(blocks.combine_chunks())[0].view(np.int64)


def _iter_postings(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of shingles and their set keys, skipping recently seen sets."""
    seen_keys: set[int] = set()
    pending: list[np.ndarray] = []
    for texts in (
        batch["text"][rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        sets = similarity.sets(texts)
        is_new = np.zeros(len(texts), bool)
        for i, key in enumerate(sets.keys.tolist()):
            is_new[i] = key not in seen_keys
            seen_keys.add(key)
        sizes = np.diff(sets.offsets)
        shingles = sets.shingles[np.repeat(is_new, sizes)]
        pending.append(np.stack([shingles, np.repeat(sets.keys, sizes * is_new)]))
        if sum(block.shape[1] for block in pending) >= _ROWS_PER_SHUFFLE_BATCH:
            yield np.hstack(pending)
            pending = []
        if len(seen_keys) > _MAX_CACHED_SETS:
            seen_keys.clear()
    if pending:
        yield np.hstack(pending)


def _count_shingle_frequencies(
    shingles: np.ndarray, nodes: np.ndarray, hot_shingles: pd.Series
) -> dict[str, np.ndarray]:
    """Return the distinct postings of shingles found in multiple sets, with their frequencies."""
    order = np.argsort(shingles)
    run_lengths = np.diff(find_run_offsets(shingles[order]))
    maybe_shared = hot_shingles.index.get_indexer(shingles) >= 0
    maybe_shared[order[np.repeat(run_lengths > 1, run_lengths)]] = True
    shingles = shingles[maybe_shared]
    nodes = nodes[maybe_shared]

    order = np.lexsort((nodes, shingles))
    order = order[find_run_offsets(shingles[order], nodes[order])[:-1]]
    shingles, nodes = shingles[order], nodes[order]
    run_lengths = np.diff(find_run_offsets(shingles))
    frequencies = np.repeat(run_lengths, run_lengths)
    hot_indices = hot_shingles.index.get_indexer(shingles)
    frequencies[hot_indices >= 0] = hot_shingles.to_numpy()[
        hot_indices[hot_indices >= 0]
    ]
    is_shared = frequencies > 1
    return {
        "shingles": shingles[is_shared],
        "nodes": nodes[is_shared],
        "holders": frequencies[is_shared],
    }


def choose_prefix_match_counts(
    frequencies: np.ndarray,
    starts: np.ndarray,
    n_probes: np.ndarray,
    min_overlap: np.ndarray,
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes each set's estimated cost.

    Set i's shingle frequencies begin at `frequencies[starts[i]]`. Filtering costs one step for each
    occurrence of a prefix shingle in another set. With m matches required, at most one in m steps
    yields a candidate, and verifying a candidate costs about `min_overlap` steps.
    """
    match_counts = np.minimum(np.arange(1, MAX_MATCHES + 1), min_overlap[:, None])
    cumulative_steps = lengths_to_offsets(frequencies - 1)
    filter_steps = (
        cumulative_steps[(starts + n_probes - 1)[:, None] + match_counts]
        - cumulative_steps[starts][:, None]
    )
    n_candidates = np.minimum.accumulate(filter_steps // match_counts, axis=1)
    costs = filter_steps + n_candidates.astype(float) * min_overlap[:, None]
    return match_counts[np.arange(len(match_counts)), costs.argmin(axis=1)]


def _build_bucket_prefixes(
    postings: pa.Table, sets: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Build `PREFIXED_SETS_SCHEMA` rows for a bucket's sets that have enough shared shingles."""
    shingles, nodes, frequencies = (
        _unpack_blocks(postings[name]) for name in ["shingles", "nodes", "holders"]
    )
    set_indices = pd.Index(sets["node"].to_numpy()).get_indexer(nodes)
    n_shared = np.bincount(set_indices, minlength=len(sets))
    min_overlap = similarity.least_overlap(sets["size"].to_numpy())
    is_candidate = n_shared >= min_overlap

    selected = np.flatnonzero(is_candidate[set_indices])
    selected = selected[
        np.lexsort((shingles[selected], frequencies[selected], set_indices[selected]))
    ]
    shingles = shingles[selected]
    offsets = lengths_to_offsets(n_shared[is_candidate])
    n_probes = (n_shared - min_overlap + 1)[is_candidate]
    matches = choose_prefix_match_counts(
        frequencies[selected], offsets[:-1], n_probes, min_overlap[is_candidate]
    )
    probe_shingles = shingles[concat_ranges(offsets[:-1], n_probes)]
    probes = pa.ListArray.from_arrays(lengths_to_offsets(n_probes), probe_shingles)
    set_columns = sets.select(["node", "size", "copies"]).filter(is_candidate).columns
    columns = [
        *set_columns,
        to_binary_array(shingles, offsets),
        n_probes + matches - 1,
        matches,
        probes,
    ]
    return pa.table(columns, schema=PREFIXED_SETS_SCHEMA)


def build_prefixed_sets(
    docs: DataFrame,
    sets: DataFrame,
    hot_shingles: pd.Series,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the sets that may be similar to another set, as `PREFIXED_SETS_SCHEMA` rows.

    `sets` lists the distinct non-empty sets of `docs` with columns node, size and copies.
    `hot_shingles` gives an estimated frequency (at least 2) for shingles that are too frequent to
    count in one task. These are salted across all buckets instead. Prefix filtering is correct for
    any global shingle order, so the estimates only affect performance.
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(MIN_BUCKETS, n_shingles // SHINGLES_PER_BUCKET)
    hot_shingles_bc = docs.sparkSession.sparkContext.broadcast(hot_shingles)

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, nodes in _iter_postings(batches, similarity):
            salts = nodes * (hot_shingles_bc.value.index.get_indexer(shingles) >= 0)
            yield _pack_by_bucket(
                (shingles ^ salts) % n_buckets, shingles=shingles, nodes=nodes
            )

    def count_and_bucket_by_set(blocks: pa.Table) -> pa.Table:
        shingles = _unpack_blocks(blocks["shingles"])
        nodes = _unpack_blocks(blocks["nodes"])
        postings = _count_shingle_frequencies(shingles, nodes, hot_shingles_bc.value)
        return pa.table(_pack_by_bucket(postings["nodes"] % n_buckets, **postings))

    def build_prefixes(postings: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        return _build_bucket_prefixes(postings, bucket_sets, similarity)

    return (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(bucket_by_shingle, "bucket long, shingles binary, nodes binary")
        .groupBy("bucket")
        .applyInArrow(
            count_and_bucket_by_set,
            "bucket long, shingles binary, nodes binary, holders binary",
        )
        .groupBy("bucket")
        .cogroup(sets.withColumn("bucket", F.pmod("node", n_buckets)).groupBy("bucket"))
        .applyInArrow(build_prefixes, from_arrow_schema(PREFIXED_SETS_SCHEMA))
    )
