"""Compact raw trips into pickup date partitions, so that single-day reads can prune the rest."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from kerbside.functions.numbers import total
from kerbside.sources.tables import ReconciliationError, Table
from kerbside.trips import FARE, PICKUP, SOURCE_MONTH, pickup_date

# A date is treated as skewed and salted if it exceeds both this share of all rows and this count.
HOT_DATE_SHARE = 0.05
HOT_DATE_ROWS = 100_000


def compact_by_date(raw_trips: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with all raw trips, partitioned by date and sorted by time.

    A small date is written as one file and a skewed date is split across tasks. Rows without a
    pickup time go to the null partition. Raises ``ReconciliationError`` if the written row count
    differs from the input row count.
    """
    with_date = raw_trips.select("*", pickup_date())
    row_counts = dict(with_date.groupBy("pickup_date").count().collect())
    rebalanced = with_date.withColumn("_piece", _piece(row_counts)).hint(
        "rebalance", "pickup_date", "_piece"
    )

    table = Table(raw_trips.sparkSession, path, ["pickup_date"])
    table.overwrite(
        rebalanced.drop("_piece").sortWithinPartitions("pickup_date", PICKUP)
    )
    input_count = sum(row_counts.values())
    written_count = table.read().count()
    if input_count != written_count:
        raise ReconciliationError(f"{path} holds {written_count} of {input_count} rows")
    return table


def summarize_date_partitions(table: Table) -> DataFrame:
    """Return the row count, source month count, fare total and file count for each date."""
    return (
        table.read()
        .groupBy("pickup_date", SOURCE_MONTH, col("_metadata.file_name").alias("file"))
        .agg(count("*").alias("rows"), total(FARE).alias("fares"))
        .groupBy("pickup_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct(SOURCE_MONTH).alias("month_count"),
            F.sum("fares").alias("fare_total"),
            count_distinct("file").alias("file_count"),
        )
    )


def _piece(sizes: dict[dt.date | None, int]) -> Column:
    """Return a salt that splits skewed dates into buckets by input partition ID.

    Adaptive query execution detects skew from compressed size, so it misses dates with many highly
    compressible rows, as when a faulty meter sends the same record millions of times.
    """
    skew_threshold = max(sum(sizes.values()) * HOT_DATE_SHARE, HOT_DATE_ROWS)
    num_buckets = lit(1)
    for date, row_count in sizes.items():
        if row_count > skew_threshold:
            is_hot_date = col("pickup_date").eqNullSafe(date)
            num_buckets = when(
                is_hot_date, math.ceil(row_count / skew_threshold)
            ).otherwise(num_buckets)
    return spark_partition_id() % num_buckets
