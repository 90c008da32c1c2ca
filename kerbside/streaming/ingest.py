"""Streaming ingestion of raw trips, cleaned trips, and the latest download of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from kerbside.downloads import (
    downloads_to_df,
    list_downloads,
    get_latest_downloads,
    filter_by_downloads,
    with_fetched_at,
)
from kerbside.operators.cleaning import (
    NULL_DROPPED,
    POPULATION_COLUMN,
    cast_codes,
    is_complete,
    get_null_rows,
    classify_population,
)
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import create_empty_df
from kerbside.sources.tables import Table
from kerbside.streaming.job import MicroBatchJob, StreamJob
from kerbside.streaming.stores import BATCH, TripLog, with_batch_id
from kerbside.trips import FETCHED_AT, SOURCE_MONTH, TRIP_RULES, trip_schema


class BronzeIngest(StreamJob):
    """Append incoming rows, unchanged, to a bronze table partitioned by ``source_month``.

    Spark's file sink logs the files of each committed batch and readers see only those files,
    which gives exactly-once semantics.
    """

    def read(self) -> DataFrame:
        return self.spark.read.schema(trip_schema()).parquet(
            safe_join_path(self.root, "trips")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format("parquet").partitionBy(SOURCE_MONTH)
        return writer.option("path", safe_join_path(self.root, "trips"))


class CleaningRouter(MicroBatchJob):
    """Route incoming trips to the three populations, removing duplicates however late they arrive.

    The declared code columns hold integer values, so casting them first can't collapse distinct
    rows. The cleaned populations can therefore double as the deduplication state.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        empty_df = create_empty_df(spark, trip_schema())
        self._cleaned = TripLog(
            spark,
            safe_join_path(root, "cleaned"),
            _cleaned(empty_df).schema,
            [POPULATION_COLUMN],
        )
        self._incomplete = Table(spark, safe_join_path(root, NULL_DROPPED), [BATCH])
        self._incomplete.declare(
            with_batch_id(get_null_rows(empty_df, TRIP_RULES), 0).schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._incomplete.overwrite_partitions(
            with_batch_id(get_null_rows(batch_df, TRIP_RULES), batch_id)
        )
        self._cleaned.add_unseen(_cleaned(batch_df), batch_id)

    def population(self, name: str) -> DataFrame:
        """Return one population's rows, matching the batch job's output."""
        if name == NULL_DROPPED:
            return self._incomplete.read().drop(BATCH)
        return (
            self._cleaned.read()
            .filter(col(POPULATION_COLUMN) == name)
            .drop(POPULATION_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return the rows of all three populations, labelled with a ``population`` column."""
        incomplete_df = self.population(NULL_DROPPED).withColumn(
            POPULATION_COLUMN, lit(NULL_DROPPED)
        )
        return self._cleaned.read().unionByName(incomplete_df)

    def _logs(self) -> list[TripLog]:
        return [self._cleaned]


class LatestDownloads(MicroBatchJob):
    """Track each month's latest download as downloads arrive across batches and out of order.

    Rows are partitioned by download and batch, and a small pointer table records each month's
    active download. Replacing a month only updates that table, so no data is rewritten and a month
    never mixes two downloads. Superseded partitions are no longer read and can be expired.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._rows = Table(
            spark, safe_join_path(root, "trips"), [SOURCE_MONTH, FETCHED_AT, BATCH]
        )
        self._in_force = Table(spark, safe_join_path(root, "in_force"))

    def seed(self, trips_df: DataFrame) -> None:
        """Load the initial trips. This is a no-op if the job is already initialized."""
        self._in_force.recover()
        if not self._in_force.exists():
            initial_df = with_fetched_at(trips_df)
            self._rows.overwrite(with_batch_id(initial_df, -1))
            self._in_force.overwrite(
                initial_df.select(SOURCE_MONTH, FETCHED_AT).distinct()
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seed(batch_df.limit(0))
        active_by_month = {
            download.month: download
            for download in list_downloads(self._in_force.read())
        }
        incoming_downloads = get_latest_downloads(batch_df)
        accepted_downloads = [
            download
            for download in incoming_downloads
            if download.age_order
            >= active_by_month.get(download.month, download).age_order
        ]
        if accepted_downloads:
            self._rows.overwrite_partitions(
                with_batch_id(
                    filter_by_downloads(batch_df, accepted_downloads), batch_id
                )
            )
        updated_by_month = active_by_month | {
            download.month: download for download in accepted_downloads
        }
        if updated_by_month != active_by_month:
            self._in_force.update(
                lambda _: downloads_to_df(self.spark, updated_by_month.values())
            )

    def read(self) -> DataFrame:
        """Return the raw rows of each month's active download."""
        return filter_by_downloads(
            self._rows.read(), list_downloads(self._in_force.read())
        ).drop(BATCH)


def _cleaned(raw_df: DataFrame) -> DataFrame:
    complete_df = raw_df.filter(is_complete(raw_df, TRIP_RULES)).drop(
        *TRIP_RULES.lineage
    )
    return cast_codes(
        complete_df.withColumn(
            POPULATION_COLUMN, classify_population(raw_df, TRIP_RULES)
        ),
        TRIP_RULES,
    )
