"""Fleet reports on where and when cabs are needed.

These reports relate trips to each other in time, which would normally need a range join or one
large window partition per zone. Instead, each trip is exploded into a few events, which are
aggregated by timestamp and processed with a sweep line in time buckets of at most an hour. This
limits skew, because even the busiest zone is split into one window partition per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.functions.times import (
    HOUR,
    interval_to_fractional_seconds,
    hour_start,
    minute_start,
)
from kerbside.trips import DROPOFF, DROPOFF_ID, PICKUP, PICKUP_ID


def net_flow(valid: DataFrame) -> DataFrame:
    """Return dropoffs minus pickups by location and hour of day, and a running sum from midnight."""
    events = _explode_events(
        valid,
        {"location_id": col(PICKUP_ID), "hour": F.hour(PICKUP), "arrives": False},
        {"location_id": col(DROPOFF_ID), "hour": F.hour(DROPOFF), "arrives": True},
    )
    running_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        events.groupBy("location_id", "hour")
        .agg(
            count_if(~col("arrives")).alias("pickups"),
            count_if("arrives").alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )


def peak_concurrency(valid: DataFrame) -> DataFrame:
    """Return the maximum number of concurrent trips for each clock hour in which a trip starts.

    A trip is active over the half-open interval [pickup, dropoff). Timestamps are rolled up into
    minutes and then hours, and each bucket stores its net change and its peak relative to its
    start. Only the hourly rows go through a global window, which adds the trips still active from
    earlier hours. A zero-change event marks the start of each hour, in case the peak occurs there.
    """
    buckets = (
        _explode_events(
            valid.filter(col(DROPOFF) > col(PICKUP)),
            {"at": col(PICKUP), "change": 1},
            {"at": col(DROPOFF), "change": -1},
            {"at": hour_start(PICKUP), "change": 0},
        )
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("started"),
        )
        .withColumns({"peak": col("change"), "peak_at": col("at")})
    )
    for bucket_start in (minute_start, hour_start):
        buckets = (
            _add_cumulative_offset(
                buckets.withColumn("block", bucket_start("at")), "block"
            )
            .groupBy(col("block").alias("at"))
            .agg(
                F.sum("change").alias("change"),
                F.sum("started").alias("started"),
                *_peak_aggregates(),
            )
        )
    return (
        _add_cumulative_offset(buckets)
        .filter(col("started") > 0)
        .selectExpr(
            "at AS hour_start",
            "started AS trips_started",
            "peak AS peak_trips",
            "peak_at",
        )
    )


def busiest_sixty_minutes(valid: DataFrame) -> DataFrame:
    """Find each pickup id's busiest 60-minute sliding window, starting at any of its pickups.

    A window that starts within a clock hour covers the rest of that hour and part of the next.
    Each pickup is therefore also emitted one hour earlier, at the point where it enters the
    sliding window, so that every clock hour can be processed independently.
    """
    pickup_counts = valid.groupBy(PICKUP_ID, PICKUP).count()
    zero = lit(0).cast("bigint")
    events = _explode_events(
        pickup_counts,
        {"zone": col(PICKUP_ID), "at": col(PICKUP), "own": col("count"), "next": zero},
        {
            "zone": col(PICKUP_ID),
            "at": col(PICKUP) - HOUR,
            "own": zero,
            "next": col("count"),
        },
    )
    # On ties the unshifted pickup sorts first, so its window excludes one exactly an hour later.
    hour_window = Window.partitionBy(hour_start("at"), "zone").orderBy("at", "next")
    full_frame = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = coalesce(F.sum(col("next") - col("own")).over(preceding_frame), zero)
    return (
        events.withColumn("peak", F.sum("own").over(full_frame) + net_change)
        .filter(col("own") > 0)
        .groupBy("zone", "peak")
        .agg(F.min("at").alias("peak_at"), F.sum("own").alias("trips"))
        .groupBy(col("zone").alias(PICKUP_ID))
        .agg(F.sum("trips").alias("trip_count"), *_peak_aggregates())
        .selectExpr(
            PICKUP_ID, "peak_at AS window_start", "peak AS peak_trips", "trip_count"
        )
    )


def waits_for_next_pickup(valid: DataFrame) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, by dropoff id and hour of day.

    A dropoff counts as served if the wait is at most an hour, so its pickup falls in the same clock
    hour or the next. Each pickup is therefore replicated into its own and the previous hour bucket.
    """
    events = (
        _explode_events(
            valid,
            {"zone": col(PICKUP_ID), "at": col(PICKUP), "arrives": False},
            {"zone": col(DROPOFF_ID), "at": col(DROPOFF), "arrives": True},
        )
        .groupBy("zone", "at")
        .agg(
            count_if("arrives").alias("dropoffs"),
            bool_or(~col("arrives")).alias("departs"),
        )
        .withColumn("hour", hour_start("at"))
    )
    hour = col("hour")
    buckets = when(col("departs"), array(hour, hour - HOUR)).otherwise(array(hour))
    # Sort descending so that the frame only grows and the minimum is computed incrementally.
    later_events_window = (
        Window.partitionBy("block", "zone")
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.min(when(col("departs"), col("at"))).over(later_events_window) - col("at")
    wait, dropoffs = col("wait"), col("dropoffs")
    served_count = sum_as_long(dropoffs, where=wait.isNotNull())
    return (
        events.withColumn("block", explode(buckets))
        .withColumn("gap", gap)
        .filter((dropoffs > 0) & (col("block") == hour))
        .withColumn(
            "wait", when(col("gap") <= HOUR, interval_to_fractional_seconds(col("gap")))
        )
        .groupBy(col("zone").alias(DROPOFF_ID), F.hour("block").alias("hour"))
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            served_count.alias("served"),
            try_divide(F.sum(wait * dropoffs), served_count).alias("avg_wait_seconds"),
            F.max(wait).alias("max_wait_seconds"),
        )
    )


def _explode_events(trips: DataFrame, *events: dict[str, Column | int]) -> DataFrame:
    """Emit one row per trip and event in a single pass. Each event maps column names to values."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in e.items())) for e in events
    )
    return trips.select(inline(array(*structs)))


def _add_cumulative_offset(buckets: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the cumulative ``change`` of all preceding buckets to each bucket's ``peak``."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("change").over(window), lit(0))
    return buckets.withColumn("peak", col("peak") + offset)


def _peak_aggregates() -> list[Column]:
    """Return aggregates for the maximum ``peak`` and the earliest ``peak_at`` with that value."""
    sort_key = struct(-col("peak"), "peak_at")
    return [F.max("peak").alias("peak"), min_by("peak_at", sort_key).alias("peak_at")]
