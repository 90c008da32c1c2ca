"""Community detection by modularity maximization, using a parallel variant of the Louvain method.

Blondel et al., "Fast unfolding of communities in large networks" (2008), move one node at a time to
the neighbouring community with the highest gain, collapse each community into a node, and repeat.
Here all nodes pick their best community in parallel, but only a random subset moves, because
neighbours would otherwise oscillate. Modularity is measured after every sweep: a sweep that
improves it is kept, and one that doesn't is retried with fewer nodes moving. Several independently
randomized trials run in the same Spark jobs, and the best result is returned.

A community assignment has the columns ``trial``, ``node``, ``degree`` and ``community``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.predicates import any_of
from kerbside.operators.graph.propagation import reverse_edges, build_self_loops
from kerbside.sources.frames import union_all
from kerbside.sources.scratch import CheckpointWorkspace, checkpoint

NODE_UPDATE_FRACTION = 0.65
# A trial has converged when the total modularity gain of its nodes' best moves is below this.
TOLERANCE = 1e-4


def louvain(edges: DataFrame, trials: int = 8, seed: int = 42) -> DataFrame:
    """Detect communities in an undirected graph, whose edges may be given in either direction.

    Returns each ``node`` with its ``degree``, its ``community`` (identified by its minimum node ID)
    and the ``modularity`` of the overall assignment. Self-loops are ignored.
    """
    edges = edges.filter(col("src") != col("dst")).select("src", "dst", "weight")
    edges = edges.unionByName(reverse_edges(edges))
    total_degree = edges.agg(F.sum("weight")).first()[0] or 1
    trial_ids = explode(sequence(lit(1), lit(trials)))
    with CheckpointWorkspace(edges.sparkSession) as workspace:
        graph = level = _GraphLevel(
            edges.withColumn("trial", trial_ids), total_degree, workspace
        )
        assignment = graph.singletons()
        for depth in count(1):
            merged, gains = level.improve(level.singletons(), f"{seed}:{depth}")
            if not any(gains.values()):
                break
            assignment = workspace.store(
                _map_to_communities(assignment, "community", merged),
                replacing=assignment,
            )
            level = _GraphLevel(level.between(merged), total_degree, workspace)

        # Merging cannot undo an early misassignment, so refine once more on the original graph.
        assignment, _ = graph.improve(assignment, f"{seed}:last")
        scores = assignment.groupBy("trial").agg(F.sum("part").alias("modularity"))
        best_trial, modularity = scores.orderBy(
            desc("modularity"), "trial"
        ).first() or (1, 0.0)
        best_assignment = checkpoint(assignment.filter(col("trial") == best_trial))
    labels = best_assignment.groupBy("community").agg(F.min("node").alias("least"))
    return best_assignment.join(labels, "community").select(
        "node",
        "degree",
        col("least").alias("community"),
        lit(modularity).alias("modularity"),
    )


@dataclass
class _TrialState:
    """A trial's best assignment so far and the parameters for its next sweep.

    Attributes:
        sweep: the evaluated sweep that contains the trial's best assignment.
        modularity: the modularity of that assignment.
        promised: the total modularity gain of all nodes' best moves.
        keenest: the node with the highest gain.
        acting_share: the fraction of nodes sampled to move in the next sweep.
    """

    sweep: DataFrame
    modularity: float
    promised: float
    keenest: int
    acting_share: float = NODE_UPDATE_FRACTION


class _GraphLevel:
    """One level of the Louvain hierarchy: a graph per ``trial``, with edges in both directions."""

    def __init__(
        self, edges: DataFrame, total_degree: float, workspace: CheckpointWorkspace
    ) -> None:
        edges = edges.groupBy("trial", "src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        degrees = edges.groupBy("trial", "src").agg(F.sum("weight").alias("degree"))
        # A zero-weight self-loop keeps a node's own community a candidate if it has no neighbour there.
        self_loops = build_self_loops(
            degrees.withColumnRenamed("src", "node")
        ).withColumn("weight", lit(0))
        self.edges = workspace.store(
            edges.join(degrees, ["trial", "src"]).unionByName(self_loops)
        )
        self.total_degree = total_degree
        self.workspace = workspace

    def singletons(self) -> DataFrame:
        """Return the assignment that puts every node in its own community."""
        self_loops = self.edges.filter(
            (col("src") == col("dst")) & (col("weight") == 0)
        )
        return self_loops.selectExpr(
            "trial", "src AS node", "degree", "src AS community"
        )

    def improve(
        self, assignment: DataFrame, seed: str
    ) -> tuple[DataFrame, dict[int, float]]:
        """Run sweeps until every trial converges. Return the assignment and each trial's gain.

        The node with the highest gain always moves. Once no other nodes are sampled, a sweep is
        guaranteed to improve modularity, so the loop terminates without an iteration limit.
        """
        trials: dict[int, _TrialState] = {}
        initial_modularity, sweeps = {}, []
        for iteration in count():
            sweeps.append(sweep := self.workspace.store(self._assess(assignment)))
            max_gain_node = max_by("node", struct("gain", "node"))
            metrics = sweep.groupBy("trial").agg(
                F.sum("part"), F.sum("gain"), max_gain_node
            )
            for trial, modularity, *gain_stats in metrics.collect():
                initial_modularity.setdefault(trial, modularity)
                if trial not in trials or modularity > trials[trial].modularity:
                    trials[trial] = _TrialState(sweep, modularity, *gain_stats)
                else:
                    trials[trial].acting_share /= 2
            in_use = {id(state.sweep) for state in trials.values()}
            self.workspace.release(*(df for df in sweeps if id(df) not in in_use))
            unconverged = {
                trial: t for trial, t in trials.items() if t.promised >= TOLERANCE
            }
            if not unconverged:
                break
            assignment = _move_nodes(unconverged, f"{seed}:{iteration}")
        gains = {
            trial: t.modularity - initial_modularity[trial]
            for trial, t in trials.items()
        }
        return (
            _union_best_assignments(trials) if trials else self._assess(assignment)
        ), gains

    def between(self, assignment: DataFrame) -> DataFrame:
        """Return the edges with both endpoints replaced by their communities."""
        return _map_to_communities(
            _map_to_communities(self.edges, "src", assignment), "dst", assignment
        )

    def _assess(self, assignment: DataFrame) -> DataFrame:
        """Add each node's modularity contribution (``part``), ``best`` community and ``gain``."""
        volume = (
            F.sum("degree")
            .over(Window.partitionBy("trial", "community"))
            .alias("volume")
        )
        neighbours = assignment.select(
            "trial", col("node").alias("dst"), "community", volume
        )
        total = self.total_degree
        # Proportional to the modularity gain of joining a community after leaving the current one.
        score = f"links - degree / {total} * (volume - if(is_own, degree, 0))"
        return (
            self.edges.join(neighbours, ["trial", "dst"])
            .groupBy("trial", "src", "degree", "community", "volume")
            .agg(
                expr("sum(if(src = dst, 0, weight)) AS links"),
                expr("sum(weight) AS inside"),
                expr("bool_or(src = dst) AS is_own"),
            )
            .groupBy("trial", "src", "degree")
            .agg(
                expr(f"max(struct({score} AS score, is_own, community)) AS best"),
                expr(f"max({score}) FILTER (WHERE is_own) AS own_score"),
                expr("max(community) FILTER (WHERE is_own) AS community"),
                expr(
                    f"max(inside - degree / {total} * volume) FILTER (WHERE is_own) AS excess"
                ),
            )
            .selectExpr(
                "trial",
                "src AS node",
                "degree",
                "community",
                f"excess / {total} AS part",
                "best.community AS best",
                f"2 * (best.score - own_score) / {total} AS gain",
            )
        )


def _union_best_assignments(trials: dict[int, _TrialState]) -> DataFrame:
    sweeps = {id(state.sweep): state.sweep for state in trials.values()}.values()
    return union_all(
        sweep.filter(
            col("trial").isin(
                [n for n, state in trials.items() if state.sweep is sweep]
            )
        )
        for sweep in sweeps
    )


def _move_nodes(trials: dict[int, _TrialState], seed: str) -> DataFrame:
    """Move a sample of the nodes in each trial's best assignment to their best communities."""
    rand = pmod(xxhash64("trial", "node", lit(seed)), lit(2**30)) / 2**30
    should_move = any_of(
        (col("trial") == trial)
        & ((rand < state.acting_share) | (col("node") == state.keenest))
        for trial, state in trials.items()
    )
    community = (
        when(should_move, col("best")).otherwise(col("community")).alias("community")
    )
    return _union_best_assignments(trials).select("trial", "node", "degree", community)


def _map_to_communities(df: DataFrame, column: str, assignment: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their community IDs."""
    lookup = assignment.selectExpr("trial", f"node AS {column}", "community AS owner")
    return (
        df.join(lookup, ["trial", column])
        .drop(column)
        .withColumnRenamed("owner", column)
    )
