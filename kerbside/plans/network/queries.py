"""Queries that run each zone graph analysis on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.network import flows
from kerbside.trips import read_valid_trips


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank: where cabs end up in the long run if they follow observed trips."""
    return flows.long_run_ranking(read_valid_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between each pair of zones, direct or via other zones."""
    return flows.fastest_connections(read_valid_trips(spark, data_dir))


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components of zones linked by frequent routes."""
    return flows.circulation_areas(read_valid_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service areas: communities of zones with many internal trips and few external ones."""
    return flows.service_areas(read_valid_trips(spark, data_dir))
