"""Message passing for graph algorithms in which each node aggregates its neighbours' values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from kerbside.sources.scratch import CheckpointWorkspace


def propagate(
    edges: DataFrame,
    values: DataFrame,
    agg_expr: Column,
    num_steps: int,
    workspace: CheckpointWorkspace,
    by: Sequence[str] = (),
) -> tuple[DataFrame, float]:
    """Set each node's ``value`` to ``agg_expr`` over its incoming edges, ``num_steps`` times.

    Returns the values, checkpointed in the workspace, and the total absolute change in the last
    step. ``agg_expr`` aggregates the edge columns and the source node's ``value``. Every node needs
    a self-loop, which keeps it in the result and carries its ``previous`` value. ``by`` lists the
    columns that identify independent graphs.

    Each step's output is already partitioned by the next join key, so a step costs one shuffle.
    """
    previous = F.max(when(col("src") == col("dst"), col("value"))).alias("previous")
    new_value = agg_expr.alias("value")
    next_src = col("dst").alias("src")
    values = values.select(*by, col("node").alias("src"), "value")
    for _ in range(num_steps):
        values = (
            edges.join(values.hint("shuffle_hash"), [*by, "src"])
            .groupBy(*by, next_src)
            .agg(new_value, previous)
        )
    values = workspace.store(values.withColumnRenamed("src", "node"))
    delta = values.agg(
        F.sum(F.abs(col("value") - col("previous")).cast("double"))
    ).first()[0]
    return values, delta or 0


def build_self_loops(nodes: DataFrame) -> DataFrame:
    """Return a self-loop for each node, preserving the node's other columns."""
    return nodes.withColumnRenamed("node", "src").withColumn("dst", col("src"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def get_edge_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes that appear in at least one edge."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()
