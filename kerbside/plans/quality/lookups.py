"""Referential integrity checks for the zone lookup. Trips are aggregated by ID before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.sources.scratch import checkpoint
from kerbside.trips import DROPOFF_ID, FETCHED_AT, PICKUP_ID, SOURCE_MONTH
from kerbside.zones import ZONE_LABELS, prepare_zone_lookup, try_parse_zone_key


def check_lookup_keys(downloads: DataFrame, raw: DataFrame) -> DataFrame:
    """Report invalid and duplicate keys in each downloaded lookup, and their impact on joins.

    A missing key leaves trips unmatched. A duplicate key is worse, as it causes join fan-out.
    """
    key_counts = downloads.groupBy(
        FETCHED_AT, try_parse_zone_key().alias(PICKUP_ID)
    ).agg(
        count("*").alias("rows"),
        count_distinct(struct(*ZONE_LABELS)).alias("labellings"),
    )
    pickup_counts = checkpoint(
        raw.groupBy(PICKUP_ID).agg(count(PICKUP_ID).alias("trips"))
    )
    total_pickups = pickup_counts.agg(sum_as_long("trips")).scalar()

    is_valid_key = isnotnull(PICKUP_ID)
    row_count = col("rows")
    return (
        key_counts.join(pickup_counts, PICKUP_ID, "left")
        .groupBy(FETCHED_AT)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_as_long(row_count, where=~is_valid_key).alias("bad_keys"),
            count_if(is_valid_key & (row_count > 1)).alias("repeated_keys"),
            count_if(is_valid_key & (col("labellings") > 1)).alias("conflicting_keys"),
            sum_as_long("trips").alias("matched"),
            sum_as_long(col("trips") * (row_count - 1)).alias("surplus_matches"),
        )
        .withColumn("matched", total_pickups - col("matched"))
        .withColumnRenamed("matched", "unmatched_trips")
        .withColumn("passed", (col("bad_keys") == 0) & (col("repeated_keys") == 0))
    )


def find_unmatched_ids(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff IDs missing from the lookup, and zones that no trip references."""
    trip_locations = raw.select(
        SOURCE_MONTH,
        col(PICKUP_ID).alias("unknown_pickup"),
        col(DROPOFF_ID).alias("unknown_dropoff"),
    ).unpivot(SOURCE_MONTH, None, "finding", "location_id")
    referenced_ids = (
        trip_locations.filter(isnotnull("location_id"))
        .groupBy("finding", "location_id", SOURCE_MONTH)
        .count()
        .groupBy("finding", "location_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.min(SOURCE_MONTH).alias("first_month"),
            F.max(SOURCE_MONTH).alias("last_month"),
        )
    )
    lookup_ids = prepare_zone_lookup(zones, "location_id", lit(True).alias("is_listed"))
    return (
        referenced_ids.join(lookup_ids, "location_id", "full")
        .filter(isnull("is_listed") | isnull("finding"))
        .fillna({"finding": "unused_zone", "row_count": 0})
        .select(*referenced_ids.columns)
    )
