"""Column names, key parsing and join helpers for the zone lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, trim, when

from kerbside.functions.numbers import strict_cast
from kerbside.trips import FETCHED_AT, PICKUP_ID

ZONE_ID = "LocationID"
BOROUGH = "Borough"
ZONE = "Zone"
SERVICE_ZONE = "service_zone"
ZONE_LABELS = (BOROUGH, ZONE, SERVICE_ZONE)
ZONE_COLUMNS = (ZONE_ID, *ZONE_LABELS)

AIRFIELD = "Airfield"


def cast_zone_key(lookup_df: DataFrame) -> DataFrame:
    """Cast the string key to bigint. A malformed key such as ``x17`` or ``7.0`` fails the job."""
    return lookup_df.withColumn(ZONE_ID, strict_cast(ZONE_ID, "bigint"))


def try_parse_zone_key() -> Column:
    """Parse the key as an int if it is one to nine digits after trimming spaces, else return null."""
    trimmed_key = trim(ZONE_ID)
    return when(trimmed_key.rlike(r"\A[0-9]{1,9}\z"), trimmed_key.try_cast("int"))


def parse_zone_listings(snapshots_df: DataFrame) -> DataFrame:
    """Parse downloaded lookup snapshots into one row per ``fetched_at`` and valid key.

    For duplicate keys, keep the first row ordered by labels, nulls last, so that the result doesn't
    depend on the row order in the file.
    """
    sort_keys = []
    for label in ZONE_LABELS:
        sort_keys += [isnull(label).alias(f"no_{label}"), label]
    return (
        snapshots_df.withColumn(ZONE_ID, try_parse_zone_key().cast("bigint"))
        .filter(isnotnull(ZONE_ID))
        .groupBy(FETCHED_AT, ZONE_ID)
        .agg(F.min(struct(*sort_keys)).alias("first"))
        .select(FETCHED_AT, ZONE_ID, *(f"first.{label}" for label in ZONE_LABELS))
    )


def prepare_zone_lookup(
    zones_df: DataFrame, join_key: str, *labels: str | Column
) -> DataFrame:
    """Select the labels and the zone ID, aliased to ``join_key`` for a pickup or dropoff join."""
    return zones_df.select(col(ZONE_ID).alias(join_key), *labels)


def join_pickup_labels(
    summary_df: DataFrame, zones_df: DataFrame, *labels: str | Column
) -> DataFrame:
    """Left join zone labels to rows already aggregated by pickup ID; unmatched IDs get null labels.

    Aggregating first avoids joining the full trips table. For trip-level rows, use ``join_lookup``.
    """
    return summary_df.join(
        prepare_zone_lookup(zones_df, PICKUP_ID, *labels), PICKUP_ID, "left"
    )
