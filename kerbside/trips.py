"""Column names, schema and cleaning rules for trip records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    hour,
    lit,
    to_date,
)
from pyspark.sql.types import StructType

from kerbside.functions.predicates import any_nan, any_null
from kerbside.functions.times import interval_to_whole_seconds
from kerbside.operators.cleaning import (
    CleaningRules,
    get_complete_records,
    record_columns,
    get_valid_records,
)
from kerbside.operators.gate import QualityGate
from kerbside.sources.frames import collect_distinct_values, read_table

VENDOR = "VendorID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
RATE_CODE = "RatecodeID"
PICKUP_ID = "PULocationID"
DROPOFF_ID = "DOLocationID"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"

# Lineage columns: the month in the source file's name, and when that file was downloaded.
SOURCE_MONTH = "source_month"
FETCHED_AT = "fetched_at"

ROUTE = (PICKUP_ID, DROPOFF_ID)
# Trips have no ID. This natural key is not unique: a refund or a corrected record shares it.
TRIP_KEY = (VENDOR, PICKUP, DROPOFF, *ROUTE)
# Window functions and aggregates of strings, sets or structs sort by their keys. Spark compares a
# prefix of the first key before the remaining keys, so that key should have high cardinality.
TRIP_KEY_BY_TIME = (PICKUP, DROPOFF, *ROUTE, VENDOR)
# The amounts that make up a trip's total.
CHARGES = (FARE, "extra", TIP, "tolls_amount", "congestion_surcharge", "airport_fee")

CARD_PAYMENT = 1
FLAT_RATE_CODE = 2

VALID = "trips_valid"
NEGATIVE = "negative_fares"

# A trip's required fields, and the code columns that are stored as int.
TRIP_RULES = CleaningRules(
    required=(PICKUP, DROPOFF, PASSENGERS, DISTANCE, PICKUP_ID, DROPOFF_ID, FARE),
    amount=FARE,
    int_codes=(PASSENGERS, RATE_CODE, PAYMENT),
    lineage=(SOURCE_MONTH, FETCHED_AT),
    valid_name=VALID,
    negative_name=NEGATIVE,
)
# For per-file validation: the month is part of the deduplication key, so cross-file duplicates stay.
MONTHLY_RULES = replace(TRIP_RULES, lineage=(FETCHED_AT,))

NEGATIVE_DISTANCE = f"{DISTANCE} < 0"
DROPOFF_BEFORE_PICKUP = f"{DROPOFF} < {PICKUP}"

# Reject any structurally invalid trip, and allow negative fares in up to 5% of the cleaned trips.
TRIP_QUALITY_GATE = QualityGate(
    TRIP_RULES,
    defects={"distance": NEGATIVE_DISTANCE, "time": DROPOFF_BEFORE_PICKUP},
    max_negative_rate=0.05,
)

_TRIP_SCHEMA_DDL = """
    VendorID bigint,
    tpep_pickup_datetime timestamp_ntz,
    tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint,
    trip_distance double,
    RatecodeID bigint,
    store_and_fwd_flag string,
    PULocationID bigint,
    DOLocationID bigint,
    payment_type bigint,
    fare_amount double,
    extra double,
    tip_amount double,
    tolls_amount double,
    congestion_surcharge double,
    airport_fee double,
    total_amount double,
    source_month string
"""


def trip_schema() -> StructType:
    """Return the declared schema of raw trips."""
    return StructType.fromDDL(_TRIP_SCHEMA_DDL)


def get_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return complete, deduplicated trips with a non-negative fare, for reports and models."""
    return get_valid_records(raw_df, TRIP_RULES)


def get_complete_trips(raw_df: DataFrame) -> DataFrame:
    """Return both valid trips and refunds."""
    return get_complete_records(raw_df, TRIP_RULES)


def get_record_columns_time_first(raw_df: DataFrame) -> list[str]:
    """Return the record columns with pickup time first, for faster sorts (see ``TRIP_KEY_BY_TIME``)."""
    return [
        PICKUP,
        *(name for name in record_columns(raw_df, TRIP_RULES) if name != PICKUP),
    ]


def deduplicate_across_months(raw_df: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest ``source_month`` of each.

    Takes the minimum of the month's rank, because ``min`` on the string would force a sort-based
    aggregation over entire rows.
    """
    months = lit(sorted(collect_distinct_values(raw_df, SOURCE_MONTH))).cast(
        "array<string>"
    )
    min_month_rank = F.min(array_position(months, col(SOURCE_MONTH))).cast("int")
    grouped = raw_df.groupBy(*record_columns(raw_df, TRIP_RULES))
    return grouped.agg(element_at(months, min_month_rank).alias(SOURCE_MONTH))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``trips`` table from a data directory."""
    return read_table(spark, data_dir, "trips")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_trips(read_trips(spark, data_dir))


def structural_rules() -> dict[str, Column]:
    """Return predicates that flag physically impossible trips."""
    return {
        "negative_distance": expr(NEGATIVE_DISTANCE),
        "dropoff_before_pickup": expr(DROPOFF_BEFORE_PICKUP),
    }


def row_rules(raw_df: DataFrame) -> dict[str, Column]:
    """Return all predicates that exclude a raw row from the trusted tables."""
    return {
        "missing_required": any_null(TRIP_RULES.required),
        "nan_required": any_nan(raw_df, TRIP_RULES.required),
        "negative_fare": col(FARE) < 0,
        **structural_rules(),
    }


def pickup_date() -> Column:
    return to_date(PICKUP).alias("pickup_date")


def pickup_hour() -> Column:
    """Return the pickup hour of day, 0 to 23."""
    return hour(PICKUP).alias("hour")


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds, which is <= 0 if dropoff precedes pickup."""
    return interval_to_whole_seconds(col(DROPOFF) - col(PICKUP))


def filter_card_trips(valid_df: DataFrame) -> DataFrame:
    """Keep trips with a recorded tip: card payments with a plausible fare and tip."""
    max_amount = 1_000_000
    return valid_df.filter(
        (col(PAYMENT) == CARD_PAYMENT)
        & col(FARE).between(0.01, max_amount)
        & col(TIP).between(0, max_amount)
    )
