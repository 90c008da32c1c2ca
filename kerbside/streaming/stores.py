"""State stores for the streaming jobs: a log of ingested rows and an incremental aggregate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructType

from kerbside.functions.predicates import any_of
from kerbside.functions.times import month_start, wall_clock
from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import collect_distinct_values
from kerbside.sources.tables import Table
from kerbside.trips import PICKUP, TRIP_KEY, pickup_date

BATCH = "batch"
MONTH = "month"

# Maximum number of 64-bit words in a batch's Bloom filter, which caps the broadcast at about 100 MB.
# The false positive rate is 1% for a batch of 15 million rows, and lower for smaller batches.
FILTER_WORDS = 2**22
# Batch ID assigned to compacted rows. It is lower than any real batch ID.
MERGED_BATCH_ID = -1

PickupRanges = dict[dt.date, tuple[dt.datetime, dt.datetime]]


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH, lit(batch_id).cast("bigint"))


def with_month(rows: DataFrame, time: str = PICKUP) -> DataFrame:
    return rows.withColumn(MONTH, month_start(time))


class TripLog:
    """A log of rows with a trip key, partitioned by pickup month and batch ID.

    A replayed batch overwrites only its own partitions. Each batch lists files only for the months
    in which it has pickups, so it doesn't slow down as history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: Sequence[str] = (),
    ) -> None:
        self._columns = schema.names
        table_schema = (
            StructType(list(schema)).add(MONTH, DateType()).add(BATCH, LongType())
        )
        self._table = Table(spark, path, [MONTH, *split_by, BATCH]).declare(
            table_schema
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, sorted by pickup time within each file to enable data skipping."""
        batch_df = with_batch_id(with_month(rows.select(*self._columns)), batch_id)
        sorted_df = batch_df.sortWithinPartitions(*self._table.partition_by, PICKUP)
        self._table.overwrite_partitions(sorted_df)

    def add_unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the distinct rows that did not appear in any earlier batch.

        A single aggregation deduplicates both within and across batches, and partial aggregation
        reduces both inputs before the shuffle.
        """
        rows = rows.select(*self._columns)
        pickup_ranges = _collect_pickup_ranges(rows)
        unseen_df = (
            rows.withColumn("_is_old", lit(False))
            .union(
                self._search(rows, pickup_ranges, batch_id).withColumn(
                    "_is_old", lit(True)
                )
            )
            .groupBy(*self._columns)
            .agg(bool_or("_is_old").alias("_is_old"))
            .filter(~col("_is_old"))
        )
        self.add(unseen_df, batch_id)
        return (
            self._months_of(pickup_ranges)
            .filter(col(BATCH) == batch_id)
            .select(*self._columns)
        )

    def candidates(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return all earlier batches' rows sharing a trip key with ``rows``, plus false positives."""
        return self._search(rows, _collect_pickup_ranges(rows), batch_id)

    def compact(self, month: dt.date) -> None:
        """Compact a closed month's batches. Call only between batches or while the job is stopped.

        The month's latest batch keeps its partition, since it is the only one that can be replayed.
        """
        month_df = self._months_of([month])
        latest_batch_id = month_df.agg(F.max(BATCH)).first()[0]
        compacted_df = month_df.withColumn(
            BATCH,
            when(col(BATCH) == latest_batch_id, col(BATCH)).otherwise(MERGED_BATCH_ID),
        )
        sort_keys = [*self._table.partition_by, PICKUP]
        self._table.replace(
            compacted_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )

    def _search(
        self, rows: DataFrame, pickup_ranges: PickupRanges, batch_id: int
    ) -> DataFrame:
        """Scan earlier batches within ``pickup_ranges`` for possible key matches with ``rows``.

        The keys go into a blocked Bloom filter (three bits in one word per key) that is applied
        during the scan. A batch therefore shuffles little more than its own rows, regardless of how
        much data is stored for its dates.
        """
        key_hash = xxhash64(*TRIP_KEY)
        word_index = pmod(key_hash, lit(FILTER_WORDS))
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function(
                "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            )
            for shift in (40, 46, 52)
        )
        bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        bloom_filter_df = rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            bitmask.bitwiseAND(col("_bits")) == bitmask
        )

        history_df = self._months_of(pickup_ranges).filter(
            (col(BATCH) < batch_id) & _build_range_filter(pickup_ranges)
        )
        return history_df.select(*self._columns).join(
            broadcast(bloom_filter_df), may_match, "left_semi"
        )

    def _months_of(self, dates: Collection[dt.date]) -> DataFrame:
        return self._table.read_partitions({date.replace(day=1) for date in dates})


class IncrementalAggregate:
    """An aggregate table into which each batch's delta is merged exactly once.

    ``combine`` reduces the union of the stored rows and the delta to the rows to store.
    ``empty_delta_df`` provides the delta's schema. If it has a ``month`` column, the table is
    partitioned by month.

    Otherwise the table is a small report that is read while the stream runs. Each batch then writes
    a new version, which becomes visible once complete. The previous version is retained for
    concurrent readers.
    """

    def __init__(
        self,
        path: str,
        empty_delta_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = empty_delta_df.sparkSession
        self._path = path
        self._combine = combine
        self._by_month = MONTH in empty_delta_df.columns
        self._own_versions: list[Table] = []
        initial_table = (
            Table(self._spark, path, [MONTH]) if self._by_month else self._version(-1)
        )
        self._first = initial_table.declare(combine(empty_delta_df).schema)

    def read(self) -> DataFrame:
        return (self._first if self._by_month else self._latest_version()).read()

    def fold(self, delta_df: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the delta computed from ``batch_df``, rewriting only the batch's pickup months."""

        def merge_delta(stored_df: DataFrame) -> DataFrame:
            if self._by_month:
                stored_df = stored_df.filter(
                    col(MONTH).isin(
                        collect_distinct_values(with_month(batch_df), MONTH)
                    )
                )
            return self._combine(
                stored_df.select(*delta_df.columns).union(delta_df)
            ).select(*stored_df.columns)

        if self._by_month:
            self._first.update(merge_delta, name=f"batch-{batch_id}")
        elif self._latest_version().path < (version := self._version(batch_id)).path:
            self._own_versions.append(version.overwrite(merge_delta(self.read())))
            while len(self._own_versions) > 2:
                FileSystemClient(self._spark).discard(self._own_versions.pop(0).path)

    def _version(self, batch_id: int) -> Table:
        return Table(
            self._spark,
            safe_join_path(self._path, f"after-{batch_id + 1:012d}-batches"),
        )

    def _latest_version(self) -> Table:
        names = reversed(FileSystemClient(self._spark).names(self._path))
        return next(
            filter(
                Table.exists,
                (Table(self._spark, safe_join_path(self._path, n)) for n in names),
            )
        )


def _collect_pickup_ranges(rows: DataFrame) -> PickupRanges:
    """Return the earliest and latest pickup time for each date."""
    daily_bounds = (
        rows.groupBy(pickup_date()).agg(F.min(PICKUP), F.max(PICKUP)).collect()
    )
    return {date: (start, end) for date, start, end in daily_bounds}


def _build_range_filter(pickup_ranges: PickupRanges) -> Column:
    """Build a pickup time filter for predicate pushdown, merging ranges on consecutive dates."""
    merged_ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for start, end in sorted(pickup_ranges.values()):
        if merged_ranges and (start.date() - merged_ranges[-1][1].date()).days == 1:
            start, _ = merged_ranges.pop()
        merged_ranges.append((start, end))
    return any_of(
        col(PICKUP).between(*map(wall_clock, bounds)) for bounds in merged_ranges
    )
