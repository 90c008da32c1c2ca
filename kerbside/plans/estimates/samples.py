"""Sample trips for testing and for quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    sqrt,
    substring_index,
    when,
)

from kerbside.operators.cleaning import is_complete, record_columns
from kerbside.operators.sampling import (
    sample_by_key_hash,
    sample_by_values,
    sample_stratified,
)
from kerbside.trips import (
    FARE,
    PICKUP,
    PICKUP_ID,
    TRIP_RULES,
    pickup_hour,
    structural_rules,
    get_valid_trips,
)

SEED = 42


def sample_whole_trips(
    raw_df: DataFrame, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Sample raw rows by pickup second and zone, keeping a trip with its duplicates and refunds."""
    # Casting preserves the timestamp as written; date_format would apply the session time zone.
    second = substring_index(col(PICKUP).cast("string"), ".", 1)
    key_parts = [
        coalesce(part, lit("")) for part in (second, col(PICKUP_ID).cast("string"))
    ]
    return sample_by_key_hash(raw_df, concat_ws(":", *key_parts), fraction, seed)


def sample_by_defect_type(
    raw_df: DataFrame, per_type: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Return a weighted sample of up to ``per_type`` raw rows per defect type, including no defect.

    A simple random sample of a few thousand rows misses defects that affect only a couple of rows
    in millions, so a job could pass on the sample and then fail on the full data.
    """
    rules = structural_rules()
    defect_type = (
        when(~is_complete(raw_df, TRIP_RULES), "missing_required")
        .when(rules["dropoff_before_pickup"], "dropoff_before_pickup")
        .when(rules["negative_distance"], "negative_distance")
        .when(col(FARE) < 0, "negative_fare")
        .otherwise("ordinary")
    )
    return sample_stratified(
        raw_df.withColumn("stratum", defect_type), "stratum", per_type, seed
    )


def estimate_hourly_fares(
    raw_df: DataFrame, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate valid trip counts and fare totals per pickup hour from a ``1 / one_in`` sample.

    Returns Horvitz-Thompson estimates and the standard error of the fare total. Sampling happens
    before deduplication, so only the sample is shuffled.
    """
    sample_df = get_valid_trips(
        sample_by_values(raw_df, record_columns(raw_df, TRIP_RULES), 1 / one_in, seed)
    )
    estimates_df = sample_df.groupBy(pickup_hour()).agg(
        count("*").alias("sample_trips"),
        (one_in * count("*")).alias("est_trips"),
        (one_in * F.sum(FARE)).alias("est_fare_total"),
        sqrt(one_in * (one_in - 1) * F.sum(col(FARE) * col(FARE))).alias(
            "fare_std_error"
        ),
    )
    hours_df = raw_df.sparkSession.range(0, 24, 1, 1).select(
        col("id").cast("int").alias("hour")
    )
    return hours_df.join(estimates_df, "hour", "left").fillna(0)
