"""Run each ingest job on a directory of tables, writing any output to new scratch directories."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kerbside.downloads import list_downloads
from kerbside.functions.numbers import total, sum_as_long
from kerbside.functions.times import wall_clock
from kerbside.operators.cleaning import (
    NULL_DROPPED,
    cast_codes,
    get_negative_records,
    get_null_rows,
    count_record_copies,
)
from kerbside.operators.gate import GateFailure
from kerbside.plans.ingest import cleaning_job, recovery
from kerbside.plans.ingest.backfill import backfill, get_backfill_status
from kerbside.plans.ingest.inspection import inspect_tier
from kerbside.plans.ingest.ledger import clean_leniently, reconcile_monthly_counts
from kerbside.plans.ingest.sample_tier import build_sample_tier
from kerbside.sources.frames import (
    read_table,
    create_small_df,
    table_path,
    union_with_label,
)
from kerbside.sources.runs import RunExistsError, RunStore
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tiers import MAIN, SAMPLE, InputTier
from kerbside.trips import (
    DISTANCE,
    FARE,
    FETCHED_AT,
    NEGATIVE,
    PASSENGERS,
    PAYMENT,
    SOURCE_MONTH,
    RATE_CODE,
    TRIP_QUALITY_GATE,
    TRIP_KEY,
    TRIP_RULES,
    VALID,
    read_trips,
    read_valid_trips,
    trip_schema,
    get_valid_trips,
)
from kerbside.zones import ZONE_COLUMNS, try_parse_zone_key

# Maps each input tier to its trips table in the data directory.
TIER_TABLES = {MAIN: "trips", SAMPLE: "trips_small"}


def trips_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid population: complete, deduplicated trips with a non-negative fare."""
    return cast_codes(read_valid_trips(spark, data_dir), TRIP_RULES)


def negative_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated trips quarantined for a negative fare."""
    raw_df = read_trips(spark, data_dir)
    return cast_codes(get_negative_records(raw_df, TRIP_RULES), TRIP_RULES)


def null_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips quarantined for a null in a required column, unmodified."""
    return get_null_rows(read_trips(spark, data_dir), TRIP_RULES)


def row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file's row counts, including rows not written to any population."""
    return reconcile_monthly_counts(read_trips(spark, data_dir))


def clean_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy trips, labeling those whose codes cannot be cast."""
    return clean_leniently(read_table(spark, data_dir, "trips_legacy"))


def quality_gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every quality gate check for both tiers, without stopping at a failure."""
    return union_with_label(
        "source",
        {
            source: TRIP_QUALITY_GATE.checks(
                count_record_copies(read_table(spark, data_dir, table), TRIP_RULES)
            )
            for source, table in TIER_TABLES.items()
        },
    )


def ingest_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's three reports for the sample tier, if it passes the quality gate."""
    raw_df = read_table(spark, data_dir, TIER_TABLES[SAMPLE])
    return cleaning_job.build_gated_reports(
        raw_df, read_table(spark, data_dir, "zones")
    )


def ingest_exclude_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient job, which excludes rule violations, and return its stored findings."""
    run = _create_run_store(spark).run(MAIN)
    raw_df = read_trips(spark, data_dir)
    zones_df = read_table(spark, data_dir, "zones")
    cleaning_job.run_lenient_ingest(raw_df, zones_df, run)
    return run.read(cleaning_job.FINDINGS)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted after one dataset, resume it and return totals per population."""
    raw_df = read_trips(spark, data_dir)
    store = _create_run_store(spark)
    interrupted_run = store.run(MAIN)
    interrupted_run.write(VALID, cast_codes(get_valid_trips(raw_df), TRIP_RULES))
    complete_after_stop = interrupted_run.is_complete()

    resumed_run = store.run(MAIN, interrupted_run.run_id, resume=True)
    cleaning_job.store_populations(raw_df, resumed_run)
    agg_exprs = [
        count("*").alias("row_count"),
        total(FARE).alias("fare_total"),
        total(DISTANCE).alias("distance_total"),
    ]
    population_totals = {
        name: resumed_run.read(name).agg(*agg_exprs)
        for name in TRIP_RULES.population_names
    }
    return union_with_label("population", population_totals).withColumns(
        {
            "complete_after_stop": lit(complete_after_stop),
            "complete_after_restart": lit(resumed_run.is_complete()),
        }
    )


def run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three runs, attempt a fourth whose duplicate ID is rejected, and return the history."""
    store = _create_run_store(spark)
    raw_dfs = {
        source: read_table(spark, data_dir, table)
        for source, table in TIER_TABLES.items()
    }
    earlier_run_id = "20260601_080000"
    later_run_id = "20260601_090000"
    for source, run_id in (
        (SAMPLE, earlier_run_id),
        (MAIN, earlier_run_id),
        (SAMPLE, later_run_id),
    ):
        cleaning_job.store_populations(raw_dfs[source], store.run(source, run_id))
    with suppress(RunExistsError):
        cleaning_job.store_populations(raw_dfs[MAIN], store.run(SAMPLE, earlier_run_id))
    return store.history().withColumnRenamed("dataset", "population")


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every monthly file that passes the quality gate, and return each month's status."""
    root = new_scratch_path(spark, "backfill")
    backfill(read_trips(spark, data_dir), root)
    return get_backfill_status(spark, root)


def recover_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from similar valid trips, and return the recovered trips."""
    run = RunStore(spark, new_scratch_path(spark, "recovery"), recovery.JOB).run(MAIN)
    recovery.recover_trips(read_trips(spark, data_dir), run)
    return run.read(recovery.RECOVERED).select(
        *TRIP_KEY, *recovery.MEASURES, "filled_columns", "basis", "peer_count"
    )


def _create_run_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, new_scratch_path(spark, "runs"), cleaning_job.JOB)
