"""Gold layer: daily summaries, fully rebuilt or incrementally refreshed after month reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kerbside.downloads import split_replaced
from kerbside.functions.numbers import nan_to_null, total, sum_as_long
from kerbside.functions.times import is_on_dates
from kerbside.operators.cleaning import is_valid
from kerbside.sources.frames import collect_distinct_values
from kerbside.sources.tables import Table
from kerbside.trips import (
    DISTANCE,
    FARE,
    PASSENGERS,
    PICKUP,
    PICKUP_ID,
    TIP,
    TRIP_RULES,
    pickup_date,
    get_valid_trips,
)
from kerbside.zones import BOROUGH, ZONE, join_pickup_labels


def daily_zone_mart(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, distance, fares and tips by pickup date and location."""
    totals = valid.groupBy(pickup_date(), PICKUP_ID).agg(
        count("*").alias("trip_count"),
        sum_as_long(PASSENGERS).alias("passengers"),
        total(DISTANCE).alias("distance_total"),
        total(FARE).alias("fare_total"),
        total(TIP).alias("tip_total"),
        count_if(nan_to_null(TIP) > 0).alias("tipped_trips"),
    )
    keys = totals.columns[:2]
    measures = totals.columns[2:]
    return join_pickup_labels(totals, zones, ZONE, BOROUGH).select(
        *keys, ZONE, BOROUGH, *measures
    )


def build_daily_summary(raw_trips: DataFrame) -> DataFrame:
    """Return the valid trip count and fare total for each pickup date."""
    return (
        get_valid_trips(raw_trips)
        .groupBy(pickup_date())
        .agg(count("*").alias("trip_count"), F.sum(FARE).alias("fare_total"))
    )


def refresh_daily_summary(
    summary: Table, trips: DataFrame, reloads: DataFrame
) -> list[dt.date]:
    """Incrementally apply ``reloads`` to a stored summary of ``trips``; return the affected dates.

    Late-arriving rows can belong to other months, and a record removed from one file may still
    exist in another. Every date with valid rows in the old or new files is therefore recomputed
    from all current files. Dates with no remaining trips are deleted.
    """
    unchanged, replaced, replacements = split_replaced(trips, reloads)
    changed = replaced.unionByName(replacements)
    changed = changed.filter(is_valid(changed, TRIP_RULES)).select(pickup_date())
    dates = collect_distinct_values(changed, "pickup_date")

    recomputed = build_daily_summary(
        unchanged.unionByName(replacements).filter(is_on_dates(PICKUP, dates))
    )
    summary.update(
        lambda existing: existing.filter(~col("pickup_date").isin(dates)).union(
            recomputed
        )
    )
    return sorted(dates)
