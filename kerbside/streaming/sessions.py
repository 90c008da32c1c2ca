"""Sessionize pickups by zone using an inactivity gap."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from kerbside.functions.numbers import total
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import create_empty_df
from kerbside.streaming.job import MicroBatchJob
from kerbside.streaming.stores import MONTH, IncrementalAggregate, with_month
from kerbside.trips import FARE, PICKUP, PICKUP_ID, trip_schema

SESSION_GAP = dt.timedelta(minutes=10)


class ZoneSessions(MicroBatchJob):
    """Group each zone's raw pickups into sessions with no gap longer than ten minutes.

    Spark's session windows would sort all of a busy zone's rows in one task and require a
    watermark. Pickups in the same ten-minute tumbling window always share a session, so each batch
    is pre-aggregated to one span per zone and window, and only spans are sorted and merged. Stored
    sessions are split at month boundaries, so a late row rewrites only its own month's partition,
    and are merged again on read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_spans = _aggregate_slot_spans(create_empty_df(spark, trip_schema()))
        self._sessions = IncrementalAggregate(
            safe_join_path(root, "sessions"), empty_spans, _merge_spans
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.fold(_aggregate_slot_spans(batch_df), batch_df, batch_id)

    def read(self) -> DataFrame:
        return _merge_spans(self._sessions.read(), keys=[PICKUP_ID])


def _aggregate_slot_spans(raw_df: DataFrame) -> DataFrame:
    tumbling_window = window(PICKUP, f"{SESSION_GAP.seconds} seconds")
    return (
        raw_df.dropna(subset=[PICKUP, PICKUP_ID])
        .groupBy(PICKUP_ID, tumbling_window)
        .agg(
            F.min(PICKUP).alias("session_start"),
            F.max(PICKUP).alias("session_end"),
            count("*").alias("row_count"),
            total(FARE).alias("fare_total"),
        )
        .drop("window")
        .transform(with_month, "session_start")
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str] = (PICKUP_ID, MONTH)
) -> DataFrame:
    """Merge spans that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", col("session_start") > max_prev_end + SESSION_GAP)
        .withColumn("session", count_if("is_new").over(window_spec))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("fare_total").alias("fare_total"),
        )
        .drop("session")
    )
