"""PageRank, shortest paths, connected components and communities on the zone graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbside.operators.graph.communities import louvain
from kerbside.operators.graph.components import strongly_connected_components
from kerbside.operators.graph.pagerank import pagerank
from kerbside.operators.graph.paths import shortest_paths
from kerbside.operators.graph.propagation import get_edge_nodes
from kerbside.operators.ordered import exact_quantiles, value_counts
from kerbside.sources.scratch import checkpoint, staged
from kerbside.trips import DROPOFF_ID, PICKUP_ID, duration_seconds


def long_run_ranking(valid: DataFrame) -> DataFrame:
    """Return each zone's PageRank over inter-zone trips, with outbound and inbound trip counts."""
    nodes, edges = _build_trip_graph(valid)
    ranking = pagerank(nodes, edges)
    for endpoint, count_column in (("src", "out_trips"), ("dst", "in_trips")):
        trip_counts = edges.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_column)
        )
        ranking = ranking.join(trip_counts, "node", "left").fillna(0, [count_column])
    return ranking.withColumnRenamed("node", "location_id")


def fastest_connections(valid: DataFrame) -> DataFrame:
    """Return all-pairs shortest travel times, using each route's median duration as edge cost."""
    durations = valid.select(*_edge_columns(), duration_seconds().alias("time"))
    durations = durations.filter((col("src") != col("dst")) & (col("time") > 0))
    edge_keys = ["src", "dst"]
    with staged(value_counts(durations, edge_keys, "time")) as duration_counts:
        paths = shortest_paths(
            exact_quantiles(duration_counts, edge_keys, "time", {"cost": 50})
        )
    return paths.withColumnsRenamed(
        {
            "src": "origin_id",
            "dst": "destination_id",
            "cost": "seconds",
            "direct": "direct_seconds",
        }
    )


def circulation_areas(valid: DataFrame, one_in: int = 50) -> DataFrame:
    """Return the strongly connected components of the zone graph, using only frequent edges.

    An edge is frequent if it carries at least one in ``one_in`` of its source's outbound trips.
    """
    nodes, edges = _build_trip_graph(valid)
    outbound_totals = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    frequent_edges = edges.join(outbound_totals, "src").filter(
        col("weight") * one_in >= col("leaving")
    )
    components = strongly_connected_components(nodes, frequent_edges)
    sizes = components.groupBy("component").agg(count("*").alias("component_size"))
    return components.join(sizes, "component").selectExpr(
        "node AS location_id", "component AS component_id", "component_size"
    )


def service_areas(valid: DataFrame) -> DataFrame:
    """Group zones into Louvain communities, with many trips within each and few between them."""
    _, edges = _build_trip_graph(valid)
    return louvain(edges).withColumnsRenamed(
        {"node": "location_id", "degree": "trip_count", "community": "community_id"}
    )


def _build_trip_graph(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a node per zone in use and edges weighted by trip count, excluding self-loops."""
    routes = checkpoint(valid.groupBy(*_edge_columns()).agg(count("*").alias("weight")))
    return get_edge_nodes(routes), routes.filter(col("src") != col("dst"))


def _edge_columns() -> tuple[Column, Column]:
    return col(PICKUP_ID).alias("src"), col(DROPOFF_ID).alias("dst")
