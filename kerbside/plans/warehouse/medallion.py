"""Build the bronze, silver and gold layers in one restartable run.

Each layer is written to storage and read back to build the next. Completed datasets are not
rewritten, so an interrupted run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from kerbside.functions.numbers import sum_as_long
from kerbside.operators.cleaning import deduplicate_records
from kerbside.operators.rules import get_violating_rows, get_passing_rows
from kerbside.plans.reports.headline import (
    fares_by_hour,
    tips_by_payment,
    count_trips_by_zone,
)
from kerbside.sources.frames import union_with_label
from kerbside.sources.runs import Run
from kerbside.sources.tables import ReconciliationError
from kerbside.trips import SOURCE_MONTH, TRIP_RULES, row_rules

JOB = "medallion"
BRONZE = "bronze_trips"
SILVER = "silver_trips"
REJECTED = "rejected_trips"
GOLD_ZONES, GOLD_HOURS, GOLD_TIPS = GOLD = ("gold_zones", "gold_hours", "gold_tips")


def build_layers(raw_trips: DataFrame, zones: DataFrame, run: Run) -> None:
    """Build all layers from raw trips. The run is complete only if gold reconciles with silver."""
    run.check_writable()
    store_bronze(raw_trips, run)
    store_silver(run)
    store_gold(zones, run)

    trip_counts = {
        row.table_name: row.trip_count for row in get_layer_sizes(run).collect()
    }
    for name in GOLD:
        if trip_counts[name] != trip_counts[SILVER]:
            raise ReconciliationError(
                f"{name} counts {trip_counts[name]} of {trip_counts[SILVER]} trips"
            )
    run.finish(trip_counts)


def store_bronze(raw_trips: DataFrame, run: Run) -> None:
    """Write all raw rows unchanged, partitioned by source month."""
    run.write(BRONZE, raw_trips, partition_by=[SOURCE_MONTH])


def store_silver(run: Run) -> None:
    """Write the deduplicated valid rows, and the rejected rows with duplicates and failed rules."""
    bronze = run.read(BRONZE)
    rules = row_rules(bronze)
    run.write(SILVER, deduplicate_records(get_passing_rows(bronze, rules), TRIP_RULES))
    run.write(REJECTED, get_violating_rows(bronze, rules))


def store_gold(zones: DataFrame, run: Run) -> None:
    """Write the three headline reports in full. Each reads only the silver columns it needs."""
    silver = run.read(SILVER)
    run.write(GOLD_ZONES, count_trips_by_zone(silver, zones))
    run.write(GOLD_HOURS, fares_by_hour(silver))
    run.write(GOLD_TIPS, tips_by_payment(silver))


def get_layer_sizes(run: Run) -> DataFrame:
    """Return each stored table's row count and the number of trips those rows represent."""
    sizes = {}
    for name in (BRONZE, SILVER, REJECTED, *GOLD):
        trip_count = sum_as_long("trip_count") if name in GOLD else count("*")
        sizes[name] = run.read(name).agg(
            count("*").alias("row_count"), trip_count.alias("trip_count")
        )
    return union_with_label("table_name", sizes)
