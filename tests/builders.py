"""Test data builders: start from a valid trip and override the fields under test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources.frames import create_small_df
from kerbside.trips import trip_schema

NAN = float("nan")
NOON = dt.datetime(2026, 1, 15, 12)


def trip(minute: float = 0, **changes: object) -> dict:
    """Build a ten-minute trip that starts ``minute`` minutes after ``NOON``."""
    pickup = NOON + dt.timedelta(minutes=minute)
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "source_month": "2026-01",
    } | changes


def trips(spark: SparkSession, rows: Iterable[dict], **types: str) -> DataFrame:
    """Build a DataFrame in the raw trip schema. ``types`` overrides column types or adds columns."""
    column_types = {
        field.name: field.dataType.simpleString() for field in trip_schema()
    } | types
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    return create_small_df(
        spark, ([row.get(name) for name in column_types] for row in rows), schema
    )


def reloads(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return trips(spark, rows, fetched_at="timestamp_ntz")


def zones(spark: SparkSession, *rows: tuple) -> DataFrame:
    rows = rows or (
        (1, "North", "Quay", "Inner Ring"),
        (2, "South", "Yards", "Outer Ring"),
    )
    return create_small_df(
        spark,
        rows,
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows, or only the given columns, into a multiset in which NaN equals NaN."""
    collected_rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple("NaN" if value != value else value for value in row)
        for row in collected_rows
    )


def values(rows: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]
