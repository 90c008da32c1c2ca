"""Demand over time. Trips are pre-aggregated, so window functions only run over counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    rank,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from kerbside.functions.numbers import integer_divide
from kerbside.functions.times import (
    HOURS_IN_WEEK,
    WEEK,
    hour_of_week,
    hour_start,
    month_label,
    month_start,
)
from kerbside.operators.ordered import rank_rows
from kerbside.trips import FARE, PICKUP, PICKUP_ID, pickup_date
from kerbside.zones import BOROUGH, join_pickup_labels


def weekly_pattern(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate pickups by borough, weekday and hour, including hours with no trips."""
    slot_totals = _aggregate_by_borough(
        valid, zones, hour_of_week(PICKUP).alias("slot")
    )
    borough_totals = slot_totals.groupBy(BOROUGH).agg(
        F.sum("trip_count").alias("borough_trips"),
        map_from_entries(
            collect_list(struct("slot", struct("trip_count", "fare_total")))
        ).alias("week"),
    )
    slot = col("slot")
    slot_stats = try_element_at("week", slot)
    trip_count = coalesce(slot_stats.trip_count, lit(0))
    all_slots = explode(sequence(lit(0), lit(HOURS_IN_WEEK - 1)))
    return borough_totals.withColumn("slot", all_slots).select(
        BOROUGH,
        (integer_divide(slot, 24) + 1).cast("int").alias("weekday"),
        (slot % 24).alias("hour"),
        trip_count.alias("trip_count"),
        (trip_count / col("borough_trips")).alias("share"),
        (slot_stats.fare_total / slot_stats.trip_count).alias("avg_fare"),
    )


def daily_totals_with_trend(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Return daily borough totals with a 7-day average, prior-week trips and month-to-date fares.

    The window frames are ranges of calendar days, so a day without trips counts as 0.
    """
    epoch_day = unix_date("pickup_date")
    borough_window = Window.partitionBy(BOROUGH).orderBy(epoch_day)
    month_window = Window.partitionBy(BOROUGH, month_start("pickup_date")).orderBy(
        epoch_day
    )
    prior_week_trips = F.sum("trip_count").over(borough_window.rangeBetween(-7, -7))
    return _aggregate_by_borough(valid, zones, pickup_date()).withColumns(
        {
            "avg_trips_7d": F.sum("trip_count").over(borough_window.rangeBetween(-6, 0))
            / 7,
            "trips_week_before": coalesce(prior_week_trips, lit(0)),
            "fare_month_to_date": F.sum("fare_total").over(month_window),
        }
    )


def monthly_zone_ranks(valid: DataFrame) -> DataFrame:
    """Rank pickup ids by monthly trip count, with cumulative share and previous month's rank."""
    counts = valid.groupBy(month_start(PICKUP).alias("month"), PICKUP_ID).agg(
        count("*").alias("trip_count")
    )
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(desc("trip_count"))
    ranked = counts.withColumns(
        {
            "zone_rank": rank().over(rank_window),
            "cumulative_share": F.sum("trip_count").over(rank_window)
            / F.sum("trip_count").over(month_window),
        }
    )
    zone_window = Window.partitionBy(PICKUP_ID).orderBy("month")
    is_consecutive = lag("month").over(zone_window) == add_months("month", -1)
    return ranked.select(
        month_label("month").alias("pickup_month"),
        PICKUP_ID,
        "trip_count",
        "zone_rank",
        "cumulative_share",
        when(is_consecutive, lag("zone_rank").over(zone_window)).alias("previous_rank"),
        when(is_consecutive, lag("trip_count").over(zone_window)).alias(
            "previous_count"
        ),
    )


def count_hourly_pickups(valid: DataFrame) -> DataFrame:
    """Return ``trip_count`` for each pickup id and clock hour that has trips."""
    return valid.groupBy(PICKUP_ID, hour_start(PICKUP).alias("hour_start")).agg(
        count("*").alias("trip_count")
    )


def largest_spikes(valid: DataFrame, limit: int = 100) -> DataFrame:
    """Return the zone-hours that most exceed the mean of the same hour in the adjacent weeks."""
    window = Window.partitionBy(PICKUP_ID, hour_of_week("hour_start")).orderBy(
        "hour_start"
    )

    def get_count_at_offset(weeks: int) -> Column:
        lead_hour, lead_count = (
            lead(name, weeks).over(window) for name in ("hour_start", "trip_count")
        )
        return when(
            lead_hour == col("hour_start") + weeks * WEEK, lead_count
        ).otherwise(0)

    scored = (
        count_hourly_pickups(valid)
        .withColumn("baseline", (get_count_at_offset(-1) + get_count_at_offset(1)) / 2)
        .withColumn("excess", col("trip_count") - col("baseline"))
    )
    return rank_rows(
        scored, desc("excess"), asc("hour_start"), asc(PICKUP_ID), limit=limit
    )


def _aggregate_by_borough(
    valid: DataFrame, zones: DataFrame, period: Column
) -> DataFrame:
    totals_by_id = valid.groupBy(PICKUP_ID, period).agg(
        count("*").alias("trips"), F.sum(FARE).alias("fares")
    )
    return (
        join_pickup_labels(totals_by_id, zones, BOROUGH)
        .groupBy(BOROUGH, totals_by_id.columns[1])
        .agg(F.sum("trips").alias("trip_count"), F.sum("fares").alias("fare_total"))
    )
