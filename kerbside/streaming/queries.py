"""Replay a directory's trips through each streaming job, with restarts, and read the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from kerbside.functions.numbers import total
from kerbside.operators.cleaning import POPULATION_COLUMN
from kerbside.sources.frames import read_table
from kerbside.sources.scratch import new_scratch_path
from kerbside.streaming.ingest import BronzeIngest, CleaningRouter, LatestDownloads
from kerbside.streaming.job import StreamJob
from kerbside.streaming.refunds import RefundMatching
from kerbside.streaming.replay import replay
from kerbside.streaming.sessions import ZoneSessions
from kerbside.streaming.totals import RefundRateAlerts, RunningReports, ZoneHourCounts
from kerbside.trips import (
    FARE,
    FETCHED_AT,
    PICKUP,
    SOURCE_MONTH,
    pickup_date,
    read_trips,
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze table by source month after ingesting all files."""
    return (
        _replay_and_read(
            BronzeIngest(spark, new_scratch_path(spark, "stream")), data_dir
        )
        .groupBy(SOURCE_MONTH)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(PICKUP)).alias("null_pickups"),
            total(FARE).alias("fare_total"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def stream_clean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and fare totals by population and pickup date."""
    return (
        _replay_and_read(
            CleaningRouter(spark, new_scratch_path(spark, "stream")), data_dir
        )
        .groupBy(POPULATION_COLUMN, pickup_date())
        .agg(count("*").alias("row_count"), total(FARE).alias("fare_total"))
    )


def stream_running_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running reports of fares by hour and tips by payment type."""
    reports_df = _replay_and_read(
        RunningReports(spark, new_scratch_path(spark, "stream")), data_dir
    )
    return reports_df.select("report", "code", "trip_count", "average")


def stream_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickup counts and fares for each named zone."""
    zones_df = read_table(spark, data_dir, "zones")
    return _replay_and_read(
        ZoneHourCounts(spark, new_scratch_path(spark, "stream"), zones_df), data_dir
    )


def stream_refund_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert status for the negative fare rate in each 24-hour sliding window."""
    return _replay_and_read(
        RefundRateAlerts(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickup sessions, split at inactivity gaps longer than ten minutes."""
    return _replay_and_read(
        ZoneSessions(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund and whether it has a matching charge, regardless of arrival order."""
    return _replay_and_read(
        RefundMatching(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month's active download after streaming the reloads out of order."""
    job = LatestDownloads(spark, new_scratch_path(spark, "stream"))
    job.seed(read_trips(spark, data_dir))
    replay(read_table(spark, data_dir, "trip_reloads"), job, in_order=False)
    return (
        job.read()
        .groupBy(SOURCE_MONTH, FETCHED_AT)
        .agg(
            count("*").alias("row_count"),
            count_if(col(FARE) < 0).alias("negative_rows"),
            total(FARE).alias("fare_total"),
        )
    )


def _replay_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    replay(read_trips(job.spark, data_dir), job)
    return job.read()
