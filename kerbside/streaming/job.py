"""File stream source and base classes for resumable streaming jobs."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbside.sources.files import safe_join_path
from kerbside.streaming.stores import TripLog
from kerbside.trips import trip_schema


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | None = None,
    batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an explicit schema.

    Files must appear atomically, for example by being moved in. A backlog is processed in
    micro-batches of about ``batch_bytes``. Files are never skipped because of their age.
    """
    return (
        spark.readStream.schema(schema or trip_schema())
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
        )
        .parquet(inbox)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``availableNow`` unless a trigger interval is given."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", safe_join_path(self.root, "progress")
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available files, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer configured with the job's sink."""


class MicroBatchJob(StreamJob):
    """Base class for streaming jobs that update their tables with ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when the latest batch is replayed."""

    def compact(self, month: dt.date) -> None:
        """Compact a month's small log files. Only call this while the job is stopped."""
        for log in self._logs():
            log.compact(month)

    def _logs(self) -> Sequence[TripLog]:
        return ()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)
