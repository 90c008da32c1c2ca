"""Volume, duration and speed reports for routes (ordered pairs of pickup and dropoff IDs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, when

from kerbside.functions.numbers import sum_as_long
from kerbside.functions.predicates import is_finite
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.operators.ordered import exact_quantiles, value_counts
from kerbside.sources.scratch import checkpoint
from kerbside.trips import (
    DISTANCE,
    DROPOFF_ID,
    FARE,
    PICKUP_ID,
    ROUTE,
    duration_seconds,
    pickup_hour,
)
from kerbside.zones import BOROUGH, ZONE, join_pickup_labels, prepare_zone_lookup

MAX_PLAUSIBLE_MPH = 100


def origin_destination_matrix(valid: DataFrame) -> DataFrame:
    """Return each route's trip count, average fare, and exact median and p90 duration.

    Trips shorter than one second are excluded from the percentiles but included in the trip count
    and average fare.
    """
    seconds = duration_seconds()
    with_duration = valid.select(
        *ROUTE, FARE, when(seconds > 0, seconds).alias("seconds")
    )
    counts = checkpoint(
        value_counts(with_duration, ROUTE, "seconds", F.sum(FARE).alias("fares"))
    )
    volumes = counts.groupBy(*ROUTE).agg(
        sum_as_long("rows").alias("trip_count"),
        (F.sum("fares") / F.sum("rows")).alias("avg_fare"),
        sum_as_long("rows", where=isnotnull("seconds")).alias("timed_trips"),
    )
    quantiles = exact_quantiles(
        counts, ROUTE, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    # Join keys are non-null for valid trips. Unlike a null-safe join, this reuses both shuffles.
    return volumes.join(quantiles.drop("value_count"), list(ROUTE), "left")


def busiest_routes(
    valid: DataFrame, zones: DataFrame, per_borough: int = 10
) -> DataFrame:
    """Return each pickup borough's top routes by trip count, with their share of its trips."""
    route_counts = join_pickup_labels(
        valid.groupBy(*ROUTE).agg(count("*").alias("trip_count")),
        zones,
        BOROUGH,
        col(ZONE).alias("pickup_zone"),
    )
    borough_totals = route_counts.groupBy(BOROUGH).agg(
        F.sum("trip_count").alias("borough_trips")
    )
    rank_window = Window.partitionBy(BOROUGH).orderBy(desc("trip_count"), *ROUTE)
    top_routes = route_counts.withColumn("position", row_number().over(rank_window))
    top_routes = top_routes.filter(col("position") <= per_borough)
    return (
        join_null_safe(top_routes, borough_totals, [BOROUGH])
        .join(
            prepare_zone_lookup(zones, DROPOFF_ID, col(ZONE).alias("dropoff_zone")),
            DROPOFF_ID,
            "left",
        )
        .select(
            BOROUGH,
            "position",
            *ROUTE,
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            (col("trip_count") / col("borough_trips")).alias("share"),
        )
    )


def speeds_between_boroughs(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the exact median speed for each borough pair and pickup hour of the day.

    Implausible speeds are counted but not filtered out, since the median is robust to outliers.
    """
    seconds = duration_seconds()
    speeds = valid.filter(
        is_finite(DISTANCE) & (col(DISTANCE) > 0) & (seconds > 0)
    ).select(*ROUTE, pickup_hour(), (3600 * col(DISTANCE) / seconds).alias("mph"))
    for key, alias in ((PICKUP_ID, "pickup_borough"), (DROPOFF_ID, "dropoff_borough")):
        speeds = join_lookup(
            speeds, prepare_zone_lookup(zones, key, col(BOROUGH).alias(alias)), key
        )

    group_cols = ["pickup_borough", "dropoff_borough", "hour"]
    counts = checkpoint(value_counts(speeds, group_cols, "mph"))
    medians = exact_quantiles(counts, group_cols, "mph", {"median_mph": 50})
    implausible_counts = counts.groupBy(*group_cols).agg(
        sum_as_long("rows", where=col("mph") > MAX_PLAUSIBLE_MPH).alias(
            "implausible_trips"
        )
    )
    return join_null_safe(medians, implausible_counts, group_cols).withColumnRenamed(
        "value_count", "trip_count"
    )
