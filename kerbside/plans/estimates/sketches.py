"""Fixed-size sketches that are built per partition and then merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.functions.predicates import any_null
from kerbside.operators.joins import join_lookup
from kerbside.trips import (
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    PICKUP_ID,
    ROUTE,
    SOURCE_MONTH,
    TRIP_KEY,
)
from kerbside.zones import BOROUGH, prepare_zone_lookup

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# 2**15 registers give a 16 KB HyperLogLog sketch with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def borough_percentiles(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute approximate fare and distance percentiles for each pickup borough.

    Each estimate is an observed value, not an interpolation.
    """
    measures = (FARE, DISTANCE)
    fractions = [percentile / 100 for percentile in PERCENTILES]
    trips_df = join_lookup(
        valid, prepare_zone_lookup(zones, PICKUP_ID, BOROUGH), PICKUP_ID
    )
    return (
        trips_df.groupBy(BOROUGH)
        .agg(
            count("*").alias("trip_count"),
            *(
                percentile_approx(name, fractions, RANK_ACCURACY).alias(name)
                for name in measures
            ),
        )
        .unpivot([BOROUGH, "trip_count"], list(measures), "measure", "estimates")
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            BOROUGH,
            "measure",
            get(lit(list(PERCENTILES)), "index").alias("percentile"),
            "trip_count",
            "estimate",
        )
    )


def build_monthly_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the row count and storable HLL sketches of trip keys and routes per source month."""
    return (
        raw_df.filter(~any_null([PICKUP, DROPOFF, *ROUTE]))
        .groupBy(SOURCE_MONTH)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*TRIP_KEY), HLL_LG_CONFIG_K).alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE), HLL_LG_CONFIG_K).alias("routes"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month, plus a grand total row with a null month.

    Merging sketches counts a key that appears in several months once, without rescanning trips.
    """
    aggs = [
        sum_as_long("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
    ]
    total_df = sketches_df.agg(lit(None).cast("string").alias(SOURCE_MONTH), *aggs)
    return sketches_df.groupBy(SOURCE_MONTH).agg(*aggs).unionByName(total_df)


def find_heavy_routes(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of rows with both location IDs.

    Counts are exact. Route cardinality is low regardless of input size, so each task's partial
    aggregate is already bounded in size and a lossy sketch would save nothing.
    """
    counts_df = (
        raw_df.filter(~any_null(ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("est_rows"))
    )
    return counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("est_rows")).scalar()
    ).filter(col("est_rows") / col("total_rows") >= min_share)
