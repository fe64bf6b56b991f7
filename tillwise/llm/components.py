"""Distributed connected components for an edge list of any size.

Each task first contracts a bounded subset of the edges to stars. Large-star and small-star steps
then alternate until every component is one star rooted at its minimum node, as in Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Even a long chain takes only a logarithmic
number of steps, and the joins are salted to handle skew from high-degree nodes.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import materialise, skew_safe_join

EDGE_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (minimum node) as ``parent``.

    ``input_edges`` has the same two columns. Edges may be duplicated or point in either direction.
    """
    edges = materialise(
        _contract_edges(materialise(input_edges.distinct(), "links")), "links"
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "links")
    return edges


def build_star_edges(
    ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Link each non-root id to the minimum id in its component using union-find.

    ``pairs`` supplies the edges as arrays of indices into ``ids``.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        src, dst = node_indices[left], node_indices[right]
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each hash bucket of edges to stars, preserving the components.

    Every output edge points from a larger node to a smaller one.
    """

    def contract(table: pa.Table) -> pa.Table:
        ids = np.concatenate([table["node"].to_numpy(), table["parent"].to_numpy()])
        return build_star_edges(ids, [np.split(np.arange(len(ids)), 2)])

    bucket = F.pmod(
        F.xxhash64("node", "parent"), F.lit(edges.count() // LINKS_PER_TASK + 1)
    )
    return (
        edges.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(contract, EDGE_SCHEMA)
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_safe_join(edges, grandparents, ["parent"], "node", "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined = skew_safe_join(edges, _min_parents(edges), ["node"], "parent")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node").union(edges.select("parent").distinct())
    return endpoints.groupBy("node").count().where(F.col("count") > 1).count() == 0
