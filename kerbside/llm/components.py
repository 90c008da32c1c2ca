"""Connected components of an undirected graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from kerbside.sources.scratch import CheckpointWorkspace


def connected_components(edges: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges must satisfy ``high`` > ``low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, and
    the number of iterations is logarithmic in path length. High-degree nodes are aggregated
    map-side, and both sides of each join are checkpointed so that skewed partitions can be split.
    """
    edges = workspace.store(edges.distinct())
    parents = None
    while True:
        parents = workspace.store(_min_neighbours(edges), replacing=parents)
        with_parents = edges.join(parents, col("low") == col("node"), "left")
        multi_parent_nodes = parents.filter(col("root") != col("greatest")).select(
            "node"
        )
        if with_parents.select("node").dropna().union(multi_parent_nodes).isEmpty():
            workspace.release(edges)
            return parents.select("node", "root")

        large_star = with_parents.select("high", coalesce("root", "low").alias("low"))
        edges = workspace.store(large_star, replacing=edges)
        parents = workspace.store(_min_neighbours(edges), replacing=parents)
        small_star = edges.join(parents, col("high") == col("node")).selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
        edges = workspace.store(small_star.distinct(), replacing=edges)


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.r_[left, right], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("root"), F.max("low").alias("greatest")
    )
