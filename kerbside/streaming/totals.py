"""Streaming jobs that maintain running counts and sums over deduplicated trips."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, try_divide

from kerbside.functions.times import hour_start
from kerbside.operators.cleaning import is_complete, is_valid
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import create_empty_df, union_with_label
from kerbside.streaming.job import MicroBatchJob
from kerbside.streaming.stores import MONTH, IncrementalAggregate, TripLog, with_month
from kerbside.trips import (
    FARE,
    PAYMENT,
    PICKUP,
    PICKUP_ID,
    TIP,
    TRIP_QUALITY_GATE,
    TRIP_RULES,
    trip_schema,
)
from kerbside.zones import BOROUGH, ZONE, join_pickup_labels


class RunningTotals(MicroBatchJob):
    """Aggregate each batch's new trips and add the result to a stored table.

    Trips are deduplicated, so each counts only on first arrival. Subclasses define the trip filter,
    the grouping ``keys``, the measures to sum and any derived columns. If ``month`` is a key, the
    table is partitioned by month and a batch rewrites only its pickup months.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = create_empty_df(spark, trip_schema()).drop(*TRIP_RULES.lineage)
        self._seen = TripLog(spark, safe_join_path(root, "seen"), empty_df.schema)
        self._totals = IncrementalAggregate(
            safe_join_path(root, "totals"), self._sums(empty_df), self._add_up
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_trips_df = self._seen.add_unseen(
            batch_df.filter(self._counts(batch_df)), batch_id
        )
        self._totals.fold(self._sums(new_trips_df), batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().drop(MONTH)

    def _logs(self) -> list[TripLog]:
        return [self._seen]

    def _counts(self, raw_df: DataFrame) -> Column:
        return is_valid(raw_df, TRIP_RULES)

    @abstractmethod
    def _sums(self, trips_df: DataFrame) -> DataFrame:
        """Return the grouping keys and measures that are additive across batches."""

    def _derived(self) -> dict[str, Column]:
        return {}

    def _add_up(self, partial_sums_df: DataFrame) -> DataFrame:
        measures = (
            F.sum(name).alias(name)
            for name in partial_sums_df.columns
            if name not in self.keys
        )
        return (
            partial_sums_df.groupBy(*self.keys)
            .agg(*measures)
            .withColumns(self._derived())
        )


class RunningReports(RunningTotals):
    """Mean fare by pickup hour and mean tip by payment type, maintained as sums and counts."""

    keys = ("report", "code")

    def _sums(self, trips_df: DataFrame) -> DataFrame:
        reports = {"hours": (hour(PICKUP), FARE), "tips": (col(PAYMENT), TIP)}
        return union_with_label(
            "report",
            {
                name: trips_df.groupBy(group_key.cast("bigint").alias("code")).agg(
                    count("*").alias("trip_count"),
                    count(amount_col).alias("amount_count"),
                    F.sum(amount_col).alias("amount_total"),
                )
                for name, (group_key, amount_col) in reports.items()
            },
        )

    def _derived(self) -> dict[str, Column]:
        return {"average": try_divide("amount_total", "amount_count")}


class ZoneHourCounts(RunningTotals):
    """Hourly pickup counts and fare totals by zone name. Late rows update earlier windows."""

    keys = ("window_start", ZONE, BOROUGH, MONTH)

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame) -> None:
        self._zones = zones
        super().__init__(spark, root)

    def _sums(self, trips_df: DataFrame) -> DataFrame:
        hourly_df = trips_df.groupBy(
            hour_start(PICKUP).alias("window_start"), PICKUP_ID
        ).agg(count("*").alias("trip_count"), F.sum(FARE).alias("fare_total"))
        labelled_df = join_pickup_labels(hourly_df, self._zones, ZONE, BOROUGH).drop(
            PICKUP_ID
        )
        return with_month(labelled_df, "window_start")


class RefundRateAlerts(RunningTotals):
    """Monitor the quality gate's negative fare threshold over 24-hour windows sliding by six hours.

    An alert is a stored flag and does not fail the job. Late rows can raise or clear it.
    """

    keys = ("window_start",)

    def _counts(self, raw_df: DataFrame) -> Column:
        return is_complete(raw_df, TRIP_RULES)

    def _sums(self, trips_df: DataFrame) -> DataFrame:
        hourly_df = trips_df.groupBy(hour_start(PICKUP).alias("hour")).agg(
            count("*").alias("trip_count"),
            count_if(col(FARE) < 0).alias("negative_fares"),
        )
        window = F.window("hour", "24 hours", "6 hours")
        return hourly_df.select(
            window.start.alias("window_start"), "trip_count", "negative_fares"
        )

    def _derived(self) -> dict[str, Column]:
        rate = col("negative_fares") / col("trip_count")
        return {
            "negative_rate": rate,
            "alert": rate > TRIP_QUALITY_GATE.max_negative_rate,
        }
