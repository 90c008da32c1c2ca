"""Registry of named queries (run on a directory of tables) and reports (run on valid trips)."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.estimates import sketches
from kerbside.plans.models import anomalies
from kerbside.plans.network import flows
from kerbside.plans.reports import demand, fleet, headline, revenue, routes, sharing
from kerbside.plans.warehouse import gold

QUERY_PACKAGES = (
    "kerbside.plans.ingest",
    "kerbside.plans.reports",
    "kerbside.plans.quality",
    "kerbside.plans.warehouse",
    "kerbside.plans.estimates",
    "kerbside.plans.network",
    "kerbside.plans.models",
    "kerbside.streaming",
)

# Every report takes the valid trips. Reports that label zones also take the lookup as ``zones``.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "busiest_pickup_zones": headline.rank_zones,
    "avg_fare_by_hour": headline.fares_by_hour,
    "tips_by_payment_type": headline.tips_by_payment,
    "trips_with_pickup_zone": headline.with_pickup_zone,
    "tip_rate_bands": revenue.tip_bands,
    "airfield_traffic": revenue.airfield_flows,
    "fare_change_bridge": revenue.fare_bridge,
    "shared_ride_potential": sharing.ride_sharing,
    "route_matrix": routes.origin_destination_matrix,
    "top_routes_per_borough": routes.busiest_routes,
    "speed_by_borough_hour": routes.speeds_between_boroughs,
    "weekday_hour_demand": demand.weekly_pattern,
    "daily_trend": demand.daily_totals_with_trend,
    "zone_rank_by_month": demand.monthly_zone_ranks,
    "demand_spikes": demand.largest_spikes,
    "zone_net_flow": fleet.net_flow,
    "trips_under_way": fleet.peak_concurrency,
    "zone_peak_hour": fleet.busiest_sixty_minutes,
    "next_pickup_wait": fleet.waits_for_next_pickup,
    "gold_daily_zone": gold.daily_zone_mart,
    "approx_fare_quantiles": sketches.borough_percentiles,
    "zone_pagerank": flows.long_run_ranking,
    "fastest_zone_paths": flows.fastest_connections,
    "zone_components": flows.circulation_areas,
    "zone_communities": flows.service_areas,
    "trip_anomaly_scores": anomalies.score_trips,
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_report(name: str, valid_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Run a report from ``REPORTS`` by name.

    On persisted trips, the report reads only the columns it needs and does not rerun cleaning.
    """
    report = REPORTS[name]
    needs_zones = "zones" in inspect.signature(report).parameters
    return report(valid_df, zones) if needs_zones else report(valid_df)
