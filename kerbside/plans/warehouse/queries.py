"""Build each warehouse layer from the input tables in a new scratch directory and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.downloads import get_current_rows, with_fetched_at
from kerbside.plans.warehouse import (
    compaction,
    gold,
    medallion,
    release,
    silver,
    star,
    zone_dimension,
)
from kerbside.plans.warehouse.bronze import BronzeTrips
from kerbside.plans.warehouse.loads import Warehouse
from kerbside.sources.frames import read_table
from kerbside.sources.runs import RunStore
from kerbside.sources.scratch import checkpoint, new_scratch_path
from kerbside.sources.tables import Table
from kerbside.sources.tiers import MAIN
from kerbside.trips import read_trips, read_valid_trips


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads into bronze twice to exercise idempotency, and list the stored versions."""
    bronze = BronzeTrips(spark, new_scratch_path(spark, "bronze"))
    trips, reloads = _read_trips_and_reloads(spark, data_dir)
    downloads = with_fetched_at(trips).unionByName(reloads)
    bronze.load(downloads)
    bronze.load(downloads)
    return bronze.versions()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver trips from the current version of every month."""
    current_trips = get_current_rows(*_read_trips_and_reloads(spark, data_dir))
    return silver.build_silver(current_trips, new_scratch_path(spark, "silver")).read()


def silver_merge_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip's fare and tip after upserting the reloads by natural key."""
    trips, reloads = _read_trips_and_reloads(spark, data_dir)
    amounts = silver.TripAmounts(spark, new_scratch_path(spark, "amounts"))
    amounts.create(trips)
    amounts.merge(reloads)
    return amounts.read()


def gold_daily_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data mart aggregated by pickup date and zone."""
    zones = read_table(spark, data_dir, "zones")
    mart = gold.daily_zone_mart(read_valid_trips(spark, data_dir), zones)
    return Table(spark, new_scratch_path(spark, "mart")).overwrite(mart).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily summary before and after an incremental refresh of the reloaded months."""
    trips, reloads = _read_trips_and_reloads(spark, data_dir)
    summary = Table(spark, new_scratch_path(spark, "summary")).overwrite(
        gold.build_daily_summary(trips)
    )

    def read_summary(suffix: str) -> DataFrame:
        return summary.read().select(
            "pickup_date",
            col("trip_count").alias(f"trips_{suffix}"),
            col("fare_total").alias(f"fare_{suffix}"),
        )

    before = checkpoint(read_summary("before"))
    gold.refresh_daily_summary(summary, trips, reloads)
    return before.join(read_summary("after"), "pickup_date", "full").fillna(0)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after bronze and silver, resume it to completion, and return each table's size."""
    raw_trips = read_trips(spark, data_dir)
    zones = read_table(spark, data_dir, "zones")
    store = RunStore(spark, new_scratch_path(spark, "runs"), medallion.JOB)
    interrupted_run = store.run(MAIN)
    medallion.store_bronze(raw_trips, interrupted_run)
    medallion.store_silver(interrupted_run)

    run = store.run(MAIN, interrupted_run.run_id, resume=True)
    medallion.build_layers(raw_trips, zones, run)
    return medallion.get_layer_sizes(run)


def compact_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw trips into pickup date partitions and summarize each partition."""
    compacted = compaction.compact_by_date(
        read_trips(spark, data_dir), new_scratch_path(spark, "dates")
    )
    return compaction.summarize_date_partitions(compacted)


def dim_zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension after upserting all downloaded lookups into it."""
    zones, downloads = _read_zones_and_reloads(spark, data_dir)
    dimension = Table(spark, new_scratch_path(spark, "zones"))
    zone_dimension.create_dimension(dimension, zones)
    zone_dimension.upsert_zone_downloads(dimension, downloads)
    return zone_dimension.diff_against_lookup(dimension.read(), zones)


def dim_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone dimension's SCD Type 2 history: versions with validity periods."""
    history = zone_dimension.build_zone_history(
        *_read_zones_and_reloads(spark, data_dir)
    )
    return Table(spark, new_scratch_path(spark, "history")).overwrite(history).read()


def zone_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly pickups by zone name as of each trip's pickup time."""
    valid_trips = read_valid_trips(spark, data_dir)
    return zone_dimension.count_pickups_by_as_of_zone_name(
        valid_trips, *_read_zones_and_reloads(spark, data_dir)
    )


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return every fact joined to its dimensions."""
    run = RunStore(spark, new_scratch_path(spark, "runs"), star.JOB).run(MAIN)
    star.load_star(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones"), run
    )
    return star.read_star(run)


def warehouse_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each download, rerun to exercise idempotency, and return the load log."""
    initial_downloads = with_fetched_at(read_trips(spark, data_dir))
    downloads = initial_downloads.unionByName(
        read_table(spark, data_dir, "trip_reloads")
    )
    zones = read_table(spark, data_dir, "zones")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), zones)
    for _ in range(2):
        warehouse.load(downloads)
    return warehouse.log()


def anonymous_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips that satisfy k-anonymity (k=5), withhold the rest, and return the release."""
    public_run, private_run = (
        RunStore(spark, new_scratch_path(spark, job), job).run(MAIN)
        for job in (release.JOB, release.PRIVATE_JOB)
    )
    zones = read_table(spark, data_dir, "zones")
    release.write_anonymized_release(
        read_valid_trips(spark, data_dir), zones, public_run, private_run
    )
    return public_run.read(release.TRIPS)


def _read_trips_and_reloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_trips(spark, data_dir), read_table(spark, data_dir, "trip_reloads")


def _read_zones_and_reloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "zones"), read_table(
        spark, data_dir, "zone_reloads"
    )
