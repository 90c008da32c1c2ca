"""Forecast each zone's hourly pickups for the week after a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    explode,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    try_divide,
    weekday,
    when,
)

from kerbside.functions.numbers import total, sum_as_long
from kerbside.functions.times import HOURS_IN_WEEK, WEEK, hour_of_week, wall_clock
from kerbside.plans.reports.demand import count_hourly_pickups
from kerbside.sources.scratch import checkpoint
from kerbside.trips import PICKUP, PICKUP_ID

HALF_LIFE_DAYS = 35
# Prior strengths: the trip count above which a zone's own data outweighs the coarser estimate.
DAILY_PRIOR_TRIPS = 8
WEEKLY_PRIOR_TRIPS = 60


def forecast_week(valid: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return forecast, actual and prior-week pickups per known zone for 168 hours from ``cutoff``.

    The baseline is the zone's share of the citywide weekly pattern. It is adjusted toward the
    zone's own pattern by hour of day and then by hour of week, with shrinkage based on trip count.
    Low-volume zones therefore stay close to the citywide pattern, while high-volume zones follow
    their own. Recent weeks get more weight. Trips from the cutoff on affect only ``actual_trips``.
    """
    start = wall_clock(cutoff)
    end = wall_clock(cutoff + WEEK)
    hourly_pickups = checkpoint(count_hourly_pickups(valid.filter(col(PICKUP) < end)))
    hour = col("hour_start")
    trip_count = col("trip_count")
    is_past = hour < start
    recency_weight = F.pow(0.5, date_diff(lit(cutoff), to_date(hour)) / HALF_LIFE_DAYS)

    slot_totals = hourly_pickups.groupBy(
        PICKUP_ID, hour_of_week(hour).alias("slot")
    ).agg(
        sum_as_long(trip_count, where=~is_past).alias("actual_trips"),
        sum_as_long(trip_count, where=is_past & (hour >= start - WEEK)).alias(
            "last_week_trips"
        ),
        total(when(is_past, trip_count * recency_weight)).alias("observed"),
    )
    # Only dates with trips count as observed, so a short history isn't mistaken for low demand.
    exposure = (
        hourly_pickups.filter(is_past)
        .select(to_date(hour).alias("hour_start"))
        .distinct()
        .groupBy(weekday(hour).alias("weekday"))
        .agg(F.sum(recency_weight).alias("weeks"))
    )
    grid = (
        hourly_pickups.filter(is_past)
        .select(PICKUP_ID)
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), lit(HOURS_IN_WEEK - 1))))
        .withColumn("hour_start", start + make_dt_interval(hours="offset"))
        .withColumns({"slot": hour_of_week(hour), "weekday": weekday(hour)})
        .join(slot_totals, [PICKUP_ID, "slot"], "left")
        .join(exposure, "weekday", "left")
        .fillna(0)
    )

    zone_share = try_divide("zone_trips", _sum_by("city_trips", PICKUP_ID))
    daily_keys = PICKUP_ID, F.hour(hour), col("weekday") >= 5
    daily_factor = (_sum_by("observed", *daily_keys) + DAILY_PRIOR_TRIPS) / (
        _sum_by("expected", *daily_keys) + DAILY_PRIOR_TRIPS
    )
    weekly_factor = (col("observed") + WEEKLY_PRIOR_TRIPS) / (
        col("expected") + WEEKLY_PRIOR_TRIPS
    )
    forecast = try_divide(col("expected") * weekly_factor, "weeks")
    return (
        grid.withColumn("city_trips", _sum_by("observed", "slot"))
        .withColumn("zone_trips", _sum_by("observed", PICKUP_ID))
        .withColumn("expected", zone_share * col("city_trips"))
        .withColumn("expected", col("expected") * daily_factor)
        .select(
            PICKUP_ID,
            "hour_start",
            "actual_trips",
            "last_week_trips",
            coalesce(forecast, lit(0.0)).alias("forecast_trips"),
        )
    )


def _sum_by(column: str, *keys: Column | str) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys))
