"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never grows. A node's neighbours are aggregated to their minimum and never
collected into an array, so high-degree nodes are handled efficiently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.operators.joins import balanced_join
from starsmith.sources.staging import prepare_join_lookup, stage


def link_to_min_node(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Return distinct (node, parent) edges from each node to the minimum node with the same keys.

    A group of n nodes is connected by n - 1 edges instead of one edge per pair.
    """
    groups = df.groupBy(*keys).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("largest")
    )
    multi_node_groups = groups.where(F.col("parent") < F.col("largest")).drop("largest")
    joined = balanced_join(df, prepare_join_lookup(multi_node_groups), keys)
    return _select_distinct_edges(joined, node_col, "parent")


def _select_distinct_edges(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    edges = df.select(node_col, parent_col).toDF("node", "parent")
    return edges.where(F.col("node") != F.col("parent")).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_join_lookup(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = balanced_join(edges, grandparents, ["parent"], "left")
    return _select_distinct_edges(
        joined.withColumn("parent", F.coalesce("lowest", "parent")), "node", "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the node's minimum parent."""
    joined = balanced_join(edges, _get_min_parents(edges), ["node"])
    endpoints = joined.select(
        F.explode(F.array("node", "parent")).alias("end"), "lowest"
    )
    return _select_distinct_edges(endpoints, "end", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("role") == "node").alias("parents"),
    )
    return degrees.where((F.col("parents") > 0) & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, as columns node and component.

    `edges` has the columns node and parent, with parent < node, as returned by `link_to_min_node`.
    The minimum node of a component has no row of its own.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_large_star(stage(_small_star(edges))))
    return edges.withColumnRenamed("parent", "component")
