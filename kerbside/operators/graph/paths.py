"""All-pairs shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from kerbside.sources.scratch import CheckpointWorkspace


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``src`` to every other reachable ``dst``.

    ``legs`` is the fewest hops that achieve that cost, and ``direct`` is the cost of the edge
    between the two nodes, if there is one. Costs must be positive, and edges must be unique on
    ``(src, dst)``.

    This runs Bellman-Ford from all sources at once. Iteration ``k`` extends only the paths improved
    in iteration ``k - 1``, and skips edges with a known cheaper indirect route, since those cannot
    be on a shortest path. A pair's ``legs`` is the last iteration that lowered its cost. Each task
    pre-aggregates its candidate paths to one per pair before the shuffle.
    """
    direct_paths = edges.filter(col("src") != col("dst")).select(
        "src", "dst", "cost", lit(1).alias("legs"), col("cost").alias("direct")
    )
    with CheckpointWorkspace(edges.sparkSession) as workspace:
        paths, hops = workspace.store(direct_paths), 1
        while not paths.filter(col("legs") == hops).isEmpty():
            hops += 1
            paths = workspace.store(_extend_paths(paths, hops), replacing=paths)
        return workspace.keep(paths)


def _extend_paths(paths: DataFrame, hops: int) -> DataFrame:
    next_edges = paths.filter(col("legs") == 1).select(
        col("src").alias("via"), "dst", col("cost").alias("last_leg")
    )
    # The input is small but the join fans out, so repartition first to spread the work.
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        paths.filter(col("legs") == hops - 1)
        .select("src", col("dst").alias("via"), "cost")
        .repartition(num_partitions, "src")
        .join(next_edges, "via")
        .filter(col("src") != col("dst"))
        .select("src", "dst", (col("cost") + col("last_leg")).alias("offer"))
    )
    is_improved = F.min("cost").isNull() | (F.min("offer") < F.min("cost"))
    return (
        paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            least(F.min("cost"), F.min("offer")).alias("cost"),
            when(is_improved, hops).otherwise(F.min("legs")).alias("legs"),
            F.min("direct").alias("direct"),
        )
    )
