"""Weighted PageRank."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.operators.graph.propagation import propagate, build_self_loops
from kerbside.sources.scratch import CheckpointWorkspace

STEPS_PER_PASS = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the converged PageRank ``score`` of each ``node``, normalized to sum to 1.

    A node distributes its score over its outgoing edges in proportion to ``weight``. A dangling
    node distributes it uniformly over all nodes. That only rescales the solution, so the loop drops
    the dangling mass and the result is normalized at the end. Iteration stops when a step changes
    the scores by at most ``tolerance`` in L1 norm.

    The distribution across subgraphs that exchange no weight converges slowest, at the known rate
    ``damping``. Every other pass therefore extrapolates toward the limit, as in Haveliwala et al.,
    "Computing PageRank using power extrapolation" (2003).
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", "weight / outgoing AS share"
    )
    self_loops = build_self_loops(nodes.select("node", lit(0.0).alias("share")))
    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("share") * col("value")
    )
    decay = damping**STEPS_PER_PASS
    scores = nodes.select("node", lit(uniform_score).alias("value"))
    checkpoints = []
    with CheckpointWorkspace(edges.sparkSession) as workspace:
        transitions = workspace.store(transitions.unionByName(self_loops))
        # With slower decay, extrapolation could add more error than two passes remove.
        for extrapolate in cycle([False, decay < 0.5]):
            prev_scores = scores.select("node", col("value").alias("before"))
            scores, delta = propagate(
                transitions, scores, new_score, STEPS_PER_PASS, workspace
            )
            if delta <= tolerance:
                workspace.keep(scores)
                break
            workspace.release(*checkpoints[:-1])
            checkpoints = [*checkpoints[-1:], scores]
            if extrapolate:
                extrapolated = (col("value") - decay * col("before")) / (1 - decay)
                scores = scores.join(prev_scores, "node").select(
                    "node", extrapolated.alias("value")
                )

    total = scores.agg(F.sum("value")).scalar()
    return scores.select("node", (col("value") / total).alias("score"))
