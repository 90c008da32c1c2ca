"""Reconcile trip totals against their charges and detect fare outliers by route."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from kerbside.functions.numbers import total
from kerbside.functions.predicates import is_finite
from kerbside.operators.cleaning import deduplicate_records, is_valid
from kerbside.operators.joins import join_lookup
from kerbside.operators.ordered import exact_quantiles, value_counts
from kerbside.sources.scratch import checkpoint, staged
from kerbside.trips import (
    CHARGES,
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    ROUTE,
    SOURCE_MONTH,
    TOTAL,
    TRIP_RULES,
    VENDOR,
    get_valid_trips,
)

AMOUNT_TOLERANCE = 0.005


def audit_totals(raw: DataFrame) -> DataFrame:
    """Count rows whose total is above or below the sum of their charges, per file and vendor.

    Only rows with a finite fare and total are checked. Other null or non-finite charges count as 0.
    """
    charge_sum = reduce(
        add, (when(is_finite(name), col(name)).otherwise(0.0) for name in CHARGES)
    )
    is_checkable = is_finite(FARE) & is_finite(TOTAL)
    discrepancy = col("gap")
    return (
        raw.withColumn("gap", when(is_checkable, col(TOTAL) - charge_sum))
        .groupBy(SOURCE_MONTH, VENDOR)
        .agg(
            count("*").alias("row_count"),
            count(discrepancy).alias("checked_rows"),
            count_if(discrepancy > AMOUNT_TOLERANCE).alias("over_rows"),
            count_if(discrepancy < -AMOUNT_TOLERANCE).alias("under_rows"),
            total(
                when(F.abs(discrepancy) > AMOUNT_TOLERANCE, F.abs(discrepancy))
            ).alias("gap_total"),
        )
    )


def find_fare_outliers(raw: DataFrame, factor: float = 4) -> DataFrame:
    """Return valid trips whose fare is more than ``factor`` times above or below the route median.

    Medians require deduplicated trips. Outlier detection instead scans the raw rows and
    deduplicates only the few matches, which avoids a second shuffle of all trips.
    """
    with staged(value_counts(get_valid_trips(raw), ROUTE, FARE)) as fare_counts:
        medians = exact_quantiles(fare_counts, ROUTE, FARE, {"route_median": 50})
        medians = checkpoint(medians.withColumnRenamed("value_count", "route_trips"))

    fare, median = col(FARE), col("route_median")
    direction = when(fare > median * factor, "high").when(fare < median / factor, "low")
    outliers = (
        join_lookup(raw.filter(is_valid(raw, TRIP_RULES)), medians, ROUTE, "inner")
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )
    return deduplicate_records(outliers, TRIP_RULES).select(
        PICKUP,
        DROPOFF,
        *ROUTE,
        DISTANCE,
        FARE,
        "route_trips",
        "route_median",
        "direction",
    )
