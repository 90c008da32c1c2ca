"""Current and historical zone dimensions, built from the initial lookup and later downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.downloads import with_fetched_at
from kerbside.functions.times import month_label, month_start
from kerbside.operators.changes import (
    deduplicate_by_key,
    null_safe_equal,
    build_scd2_history,
)
from kerbside.operators.joins import join_null_safe
from kerbside.sources.frames import create_small_df
from kerbside.sources.tables import Table
from kerbside.trips import FETCHED_AT, PICKUP, PICKUP_ID
from kerbside.zones import (
    BOROUGH,
    ZONE,
    ZONE_COLUMNS,
    ZONE_ID,
    ZONE_LABELS,
    parse_zone_listings,
)


def create_dimension(dimension_table: Table, zones_df: DataFrame) -> None:
    """Initialize the current zone dimension from the initial lookup.

    ``last_listed`` is the timestamp of the latest download that listed a zone, and ``as_of`` is
    that of the latest download merged overall. Both are null until a download is merged.
    """
    null_timestamp = lit(None).cast("timestamp_ntz")
    dimension_table.overwrite(
        zones_df.select(
            *ZONE_COLUMNS,
            null_timestamp.alias("last_listed"),
            null_timestamp.alias("as_of"),
        )
    )


def upsert_zone_downloads(dimension_table: Table, downloads_df: DataFrame) -> None:
    """Upsert downloaded zones into the dimension (SCD Type 1). Zones are never deleted.

    The latest listing of each zone is kept. This is equivalent to applying the downloads
    chronologically, so the upsert is idempotent and independent of arrival order.
    """
    listings_df = parse_zone_listings(downloads_df).withColumnRenamed(
        FETCHED_AT, "last_listed"
    )

    def merge_listings(existing_df: DataFrame) -> DataFrame:
        fetch_times_df = existing_df.select("as_of").union(
            downloads_df.select(FETCHED_AT)
        )
        candidates_df = existing_df.drop("as_of").unionByName(listings_df)
        latest_df = deduplicate_by_key(candidates_df, [ZONE_ID], ["last_listed"])
        return latest_df.withColumn(
            "as_of", fetch_times_df.agg(F.max("as_of")).scalar()
        )

    dimension_table.update(merge_listings)


def diff_against_lookup(dimension_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return each zone with its change ``status`` relative to a lookup and an ``is_listed`` flag."""
    baseline_df = zones_df.select(ZONE_ID, struct(*ZONE_LABELS).alias("before"))
    status = (
        when(isnull("before"), "inserted")
        .when(
            null_safe_equal(ZONE_LABELS, [f"before.{label}" for label in ZONE_LABELS]),
            "unchanged",
        )
        .otherwise("updated")
    )
    is_listed = coalesce(col("last_listed") == col("as_of"), lit(False))
    return dimension_df.join(baseline_df, ZONE_ID, "left").select(
        *ZONE_COLUMNS,
        "last_listed",
        status.alias("status"),
        is_listed.alias("is_listed"),
    )


def build_zone_history(zones_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per zone version and its validity period."""
    initial_time_df = create_small_df(
        zones_df.sparkSession, [(None,)], f"{FETCHED_AT} timestamp_ntz"
    )
    fetch_times_df = initial_time_df.union(downloads_df.select(FETCHED_AT).distinct())
    return build_scd2_history(
        _union_zone_listings(zones_df, downloads_df),
        fetch_times_df,
        ZONE_ID,
        ZONE_LABELS,
    )


def count_pickups_by_as_of_zone_name(
    valid_df: DataFrame, zones_df: DataFrame, downloads_df: DataFrame
) -> DataFrame:
    """Count monthly pickups by the zone name and borough in effect at pickup time.

    Each trip only looks up its effective download in a small array of download timestamps. Trips
    are aggregated by that timestamp, and the counts are then labelled with an equi-join.
    """
    fetch_times = downloads_df.agg(collect_set(FETCHED_AT)).scalar()
    effective_fetch_time = array_max(
        F.filter("times", lambda fetch_time: fetch_time <= col(PICKUP))
    )
    counts_df = (
        valid_df.withColumn("times", fetch_times)
        .groupBy(
            month_start(PICKUP).alias("month"),
            col(PICKUP_ID).alias(ZONE_ID),
            effective_fetch_time.alias(FETCHED_AT),
        )
        .count()
    )
    return (
        join_null_safe(
            counts_df,
            _union_zone_listings(zones_df, downloads_df),
            [ZONE_ID, FETCHED_AT],
            "left",
        )
        .groupBy(month_label("month").alias("pickup_month"), ZONE, BOROUGH)
        .agg(F.sum("count").alias("trip_count"))
    )


def _union_zone_listings(zones_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    return with_fetched_at(zones_df.select(*ZONE_COLUMNS)).unionByName(
        parse_zone_listings(downloads_df)
    )
