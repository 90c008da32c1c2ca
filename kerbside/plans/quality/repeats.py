"""Detect duplicate trips: exact duplicates, key conflicts, cross-month duplicates and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    least,
    posexplode,
    size,
)

from kerbside.functions.numbers import total, sum_as_long
from kerbside.functions.predicates import any_null
from kerbside.operators.cleaning import COPIES_COLUMN
from kerbside.trips import (
    DROPOFF,
    FARE,
    PICKUP,
    ROUTE,
    SOURCE_MONTH,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    pickup_date,
    get_record_columns_time_first,
)


def find_duplicate_trip_keys(raw: DataFrame) -> DataFrame:
    """Find natural keys with multiple rows, flagged as ``conflicting`` if those rows differ.

    Aggregates first by distinct record, collecting its few source months, and then by key. Two
    distinct counts in a single aggregation would shuffle every wide row three times.
    """
    records = (
        raw.filter(~any_null([PICKUP, DROPOFF, *ROUTE]))
        .groupBy(*get_record_columns_time_first(raw))
        .agg(count("*").alias(COPIES_COLUMN), collect_set(SOURCE_MONTH).alias("months"))
        .select(
            *TRIP_KEY,
            FARE,
            COPIES_COLUMN,
            posexplode("months").alias("nth", SOURCE_MONTH),
        )
    )
    is_first_row = col("nth") == 0
    counts = records.groupBy(*TRIP_KEY_BY_TIME).agg(
        sum_as_long(COPIES_COLUMN, where=is_first_row).alias("row_count"),
        count_if(is_first_row).alias("distinct_rows"),
        sum_as_long(COPIES_COLUMN, where=is_first_row & (col(FARE) < 0)).alias(
            "negative_rows"
        ),
        size(collect_set(SOURCE_MONTH)).cast("bigint").alias("month_count"),
    )
    return (
        counts.filter(col("row_count") > 1)
        .select(*TRIP_KEY, *counts.drop(*TRIP_KEY).columns)
        .withColumn("conflicting", col("distinct_rows") > 1)
    )


def find_cross_month_duplicates(raw: DataFrame) -> DataFrame:
    """Count records that reappear in a later monthly file, by first month and later month.

    Duplicates are pre-aggregated, so a record's window partition has at most one row per file.
    """
    record_cols = get_record_columns_time_first(raw)
    return (
        raw.groupBy(*record_cols, col(SOURCE_MONTH).alias("later_month"))
        .agg(count("*").alias(COPIES_COLUMN))
        .withColumn(
            "first_month", F.min("later_month").over(Window.partitionBy(*record_cols))
        )
        .filter(col("later_month") > col("first_month"))
        .groupBy("first_month", "later_month")
        .agg(
            count("*").alias("record_count"),
            F.sum(COPIES_COLUMN).alias("row_count"),
            total(FARE).alias("fare_total"),
        )
    )


def match_refunds(complete_trips: DataFrame) -> DataFrame:
    """Return the count and fare total of matched and unmatched refunds for each pickup date.

    A refund matches a charge with the same natural key and absolute amount. Matching is one-to-one,
    so a group's pair count is the smaller of its charge and refund counts and needs no join.
    """
    counts = (
        complete_trips.filter(col(FARE) != 0)
        .groupBy(*TRIP_KEY, F.abs(FARE).alias("amount"))
        .agg(
            count_if(col(FARE) > 0).alias("charges"),
            count_if(col(FARE) < 0).alias("refunds"),
        )
    )
    pair_count = least("charges", "refunds")
    unpaired_count = col("refunds") - pair_count
    return counts.groupBy(pickup_date()).agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum(pair_count).alias("pairs"),
        F.sum(unpaired_count).alias("unpaired_refunds"),
        total(pair_count * col("amount")).alias("paired_fare"),
        total(unpaired_count * col("amount")).alias("unpaired_fare"),
    )
