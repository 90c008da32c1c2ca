"""The three reports shown for every run: top zones, fares by hour and tips by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    when,
)

from kerbside.functions.numbers import strict_cast
from kerbside.operators.joins import join_lookup
from kerbside.operators.ordered import rank_rows
from kerbside.sources.frames import union_with_label
from kerbside.sources.scratch import checkpoint
from kerbside.trips import FARE, PAYMENT, PICKUP_ID, TIP, pickup_hour
from kerbside.zones import (
    BOROUGH,
    ZONE,
    ZONE_LABELS,
    join_pickup_labels,
    prepare_zone_lookup,
)

# Maximum number of rows shown for each report.
MAX_REPORT_ZONES = 10
MAX_REPORT_HOURS = 24
MAX_REPORT_PAYMENT_TYPES = 20


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join pickup zone labels onto trips. ``matched`` is false where the id is unknown."""
    lookup = prepare_zone_lookup(
        zones, PICKUP_ID, *ZONE_LABELS, lit(True).alias("matched")
    )
    joined = join_lookup(trips, lookup, PICKUP_ID).fillna(False, ["matched"])
    return joined.select(*trips.columns, *ZONE_LABELS, "matched")


def count_trips_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trip_count`` by pickup zone and borough name, combining ids that share both."""
    return _aggregate_by_zone_name(
        trips.groupBy(PICKUP_ID).agg(count("*").alias("trip_count")), zones
    )


def rank_zones(
    trips: DataFrame, zones: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank pickup zones by descending trip count. Ties break by name for a deterministic order."""
    return _rank_by_trip_count(count_trips_by_zone(trips, zones), limit)


def fares_by_hour(trips: DataFrame) -> DataFrame:
    """Return the average fare and trip count for each pickup hour of day that has trips."""
    return trips.groupBy(pickup_hour()).agg(
        avg(FARE).alias("avg_fare"), count("*").alias("trip_count")
    )


def tips_by_payment(trips: DataFrame) -> DataFrame:
    """Return the average tip by payment type. ``trip_count`` includes trips with a null tip."""
    return trips.groupBy(strict_cast(PAYMENT, "int").alias(PAYMENT)).agg(
        avg(TIP).alias("avg_tip"), count("*").alias("trip_count")
    )


def build_headline_reports(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the top rows of all three reports in one table, keyed by ``report`` and ``position``.

    The trips are scanned once, using grouping sets for pickup id, hour and payment type.
    """
    keys = [PICKUP_ID, "hour", PAYMENT]
    aggregates = checkpoint(
        trips.select(
            PICKUP_ID,
            pickup_hour(),
            strict_cast(PAYMENT, "int").alias(PAYMENT),
            FARE,
            TIP,
        )
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            coalesce(*(when(grouping(key) == 0, key) for key in keys)).alias("by"),
            count("*").alias("trip_count"),
            avg(FARE).alias(FARE),
            avg(TIP).alias(TIP),
        )
    )
    by_id, by_hour, by_payment = (aggregates.filter(col("by") == key) for key in keys)
    by_hour = by_hour.selectExpr("hour AS code", "trip_count", f"{FARE} AS average")
    by_payment = by_payment.selectExpr(
        f"{PAYMENT} AS code", "trip_count", f"{TIP} AS average"
    )
    reports = {
        "zones": _rank_by_trip_count(
            _aggregate_by_zone_name(by_id.select(PICKUP_ID, "trip_count"), zones),
            MAX_REPORT_ZONES,
        ),
        "hours": rank_rows(by_hour, asc("code"), limit=MAX_REPORT_HOURS),
        "tips": rank_rows(
            by_payment, asc_nulls_first("code"), limit=MAX_REPORT_PAYMENT_TYPES
        ),
    }
    return union_with_label("report", reports).select(
        "report", "position", ZONE, BOROUGH, "code", "trip_count", "average"
    )


def split_reports(reports: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``build_headline_reports`` into one sorted DataFrame per report."""
    column_mappings = {
        "zones": {ZONE: ZONE, BOROUGH: BOROUGH, "trip_count": "count"},
        "hours": {"code": "hour", "average": "avg_fare"},
        "tips": {"code": PAYMENT, "average": "avg_tip", "trip_count": "trip_count"},
    }
    return {
        name: reports.filter(col("report") == name)
        .orderBy("position")
        .select(*columns)
        .withColumnsRenamed(columns)
        for name, columns in column_mappings.items()
    }


def _aggregate_by_zone_name(counts_by_id: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        join_pickup_labels(counts_by_id, zones, ZONE, BOROUGH)
        .groupBy(ZONE, BOROUGH)
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def _rank_by_trip_count(zone_counts: DataFrame, limit: int | None) -> DataFrame:
    sort_cols = desc("trip_count"), asc_nulls_first(ZONE), asc_nulls_first(BOROUGH)
    return rank_rows(zone_counts, *sort_cols, limit=limit)
