"""Bronze layer: append-only raw storage for every download of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, row_number

from kerbside.downloads import (
    Download,
    downloads_to_df,
    list_downloads,
    filter_by_downloads,
    with_fetched_at,
)
from kerbside.sources.files import safe_join_path
from kerbside.sources.tables import Table
from kerbside.trips import FETCHED_AT, PICKUP, SOURCE_MONTH


class BronzeTrips:
    """Raw trips partitioned by download, with a manifest of committed downloads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._trips = Table(
            spark, safe_join_path(root, "trips"), [SOURCE_MONTH, FETCHED_AT]
        )
        self._downloads = Table(spark, safe_join_path(root, "downloads"))

    def downloads(self) -> list[Download]:
        self._downloads.recover()
        return (
            list_downloads(self._downloads.read()) if self._downloads.exists() else []
        )

    def load(self, incoming: DataFrame) -> list[Download]:
        """Append the incoming downloads that are not yet committed, and return them.

        A download is added to the manifest only after its rows are written. If the job fails in
        between, the next load overwrites that download's partition, so retries are idempotent.
        """
        incoming = with_fetched_at(incoming)
        self._trips.declare(incoming.schema)
        committed = set(self.downloads())
        new_downloads = [
            download
            for download in list_downloads(incoming)
            if download not in committed
        ]
        if new_downloads:
            self._trips.overwrite_partitions(
                filter_by_downloads(incoming, new_downloads)
            )
            manifest_entries = downloads_to_df(self.spark, new_downloads)
            self._downloads.declare(manifest_entries.schema).update(
                manifest_entries.unionByName
            )
        return new_downloads

    def read(self) -> DataFrame:
        """Read all versions of all months. Filter with ``Download.holds_row`` to select one."""
        return filter_by_downloads(self._trips.read(), self.downloads())

    def current(self) -> DataFrame:
        """Read each month's latest download, pruning the partitions of older versions."""
        latest_by_month = {download.month: download for download in self.downloads()}
        return filter_by_downloads(self._trips.read(), latest_by_month.values())

    def versions(self) -> DataFrame:
        """Return one row per committed download, numbered oldest first within its month."""
        month_window = Window.partitionBy(SOURCE_MONTH)
        return (
            self.read()
            .groupBy(SOURCE_MONTH, FETCHED_AT)
            .agg(
                count("*").alias("row_count"),
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
            )
            .select(
                SOURCE_MONTH,
                row_number()
                .over(month_window.orderBy(asc_nulls_first(FETCHED_AT)))
                .alias("version"),
                FETCHED_AT,
                "row_count",
                "first_pickup",
                "last_pickup",
            )
            .withColumn(
                "is_current", col("version") == F.max("version").over(month_window)
            )
        )
