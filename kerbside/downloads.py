"""Versioning for republished monthly files. A download is one version of one month's file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.functions.predicates import any_of
from kerbside.functions.times import wall_clock
from kerbside.sources.frames import create_small_df
from kerbside.trips import FETCHED_AT, SOURCE_MONTH


@dataclass(frozen=True)
class Download:
    """A version of a monthly file. ``fetched_at`` is None for the initial, oldest version."""

    month: str
    fetched_at: dt.datetime | None = None

    @property
    def age_order(self) -> dt.datetime:
        return self.fetched_at or dt.datetime.min

    def holds_row(self) -> Column:
        """Return a predicate for this download's rows. Supports pushdown and partition pruning."""
        column = col(FETCHED_AT)
        same_time = (
            column == wall_clock(self.fetched_at)
            if self.fetched_at
            else column.isNull()
        )
        return (col(SOURCE_MONTH) == self.month) & same_time


def fetched_at_literal(fetched_at: dt.datetime | None) -> Column:
    return wall_clock(fetched_at) if fetched_at else lit(None).cast("timestamp_ntz")


def with_fetched_at(df: DataFrame, fetched_at: dt.datetime | None = None) -> DataFrame:
    """Add the ``fetched_at`` column if it is missing. Null marks a file's initial version."""
    if FETCHED_AT in df.columns:
        return df
    return df.withColumn(FETCHED_AT, fetched_at_literal(fetched_at))


def list_downloads(df: DataFrame) -> list[Download]:
    """Return the distinct downloads in ``df``, one per fetched file, oldest first."""
    rows = df.select(SOURCE_MONTH, FETCHED_AT).distinct().collect()
    return sorted(
        (Download(*row) for row in rows), key=lambda d: (d.age_order, d.month)
    )


def downloads_to_df(spark: SparkSession, downloads: Iterable[Download]) -> DataFrame:
    """Convert downloads to a DataFrame that ``list_downloads`` can read back."""
    return create_small_df(
        spark,
        [(download.month, download.fetched_at) for download in downloads],
        f"{SOURCE_MONTH} string, {FETCHED_AT} timestamp_ntz",
    )


def get_latest_downloads(df: DataFrame) -> list[Download]:
    """Return the latest download for each month."""
    rows = df.groupBy(SOURCE_MONTH).agg(F.max(FETCHED_AT)).collect()
    return [Download(*row) for row in sorted(rows, key=lambda row: row[0])]


def filter_by_downloads(df: DataFrame, downloads: Iterable[Download]) -> DataFrame:
    return df.filter(any_of(download.holds_row() for download in downloads))


def split_replaced(
    trips: DataFrame, reloads: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows of months not reloaded, the superseded rows, and their replacements.

    All three have the columns of ``trips``, and their filters are pushed down to the scan.
    """
    latest_downloads = get_latest_downloads(reloads)
    is_reloaded = col(SOURCE_MONTH).isin(
        [download.month for download in latest_downloads]
    )
    replacements_df = filter_by_downloads(reloads, latest_downloads).select(
        *trips.columns
    )
    return trips.filter(~is_reloaded), trips.filter(is_reloaded), replacements_df


def get_current_rows(trips: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return each month's rows from its latest reload, or its initial file if never reloaded."""
    unchanged_df, _, replacements_df = split_replaced(trips, reloads)
    return unchanged_df.unionByName(replacements_df)
