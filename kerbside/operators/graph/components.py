"""Strongly connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from kerbside.operators.graph.propagation import (
    get_edge_nodes,
    propagate,
    reverse_edges,
    build_self_loops,
)
from kerbside.sources.frames import union_all
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

STEPS_PER_PASS = 6


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node ID.

    Label propagation finds the minimum node ID upstream and downstream of every node. If the two
    labels match, that is the node's component. Members of any other component share both labels, so
    edges between nodes with different labels are removed and the search repeats on the remaining
    graph. The transitive closure is never materialized.
    """
    components = [nodes.select("node", col("node").alias("component"))]
    with CheckpointWorkspace(edges.sparkSession) as workspace:
        edges = workspace.store(_trim_dead_ends(edges.select("src", "dst")))
        while not edges.isEmpty():
            labels = _propagate_min_labels(edges, workspace)
            is_resolved = col("upstream") == col("downstream")
            components.append(
                labels.filter(is_resolved).selectExpr("node", "upstream AS component")
            )

            unresolved = labels.filter(~is_resolved)
            remaining_edges = (
                edges.join(unresolved.withColumnRenamed("node", "src"), "src")
                .join(
                    unresolved.withColumnRenamed("node", "dst"),
                    ["dst", "upstream", "downstream"],
                )
                .select("src", "dst")
            )
            edges = workspace.store(_trim_dead_ends(remaining_edges), replacing=edges)
        min_component = F.min("component").alias("component")
        return checkpoint(union_all(components).groupBy("node").agg(min_component))


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges that leave a source node or enter a sink node, since they cannot be on a cycle."""
    with_incoming = edges.select(col("dst").alias("src"))
    with_outgoing = edges.select(col("src").alias("dst"))
    edges = edges.join(with_incoming.distinct(), "src", "left_semi")
    return edges.join(with_outgoing.distinct(), "dst", "left_semi")


def _propagate_min_labels(
    edges: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """For each node, find the minimum node ID that reaches it and the minimum it can reach."""
    is_forward = col("forward")
    nodes = get_edge_nodes(edges).withColumn("forward", explode(lit([True, False])))
    bidirectional_edges = union_all(
        [
            edges.withColumn("forward", lit(True)),
            reverse_edges(edges).withColumn("forward", lit(False)),
            build_self_loops(nodes),
        ]
    )
    bidirectional_edges = workspace.store(bidirectional_edges)
    labels = nodes.withColumn("value", col("node"))
    delta = True
    while delta:
        prev_labels = labels
        labels, delta = propagate(
            bidirectional_edges,
            prev_labels,
            F.min("value"),
            STEPS_PER_PASS,
            workspace,
            by=["forward"],
        )
        workspace.release(prev_labels)
    workspace.release(bidirectional_edges)
    return labels.groupBy("node").agg(
        F.min(when(is_forward, col("value"))).alias("upstream"),
        F.min(when(~is_forward, col("value"))).alias("downstream"),
    )
