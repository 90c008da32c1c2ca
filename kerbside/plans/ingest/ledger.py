"""Reconcile row counts per monthly file, and clean files whose codes may fail to cast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from kerbside.operators.cleaning import (
    NAN_DROPPED,
    NULL_DROPPED,
    POPULATION_COLUMN,
    cast_codes,
    has_uncastable_code,
    is_complete,
    negative_rate,
    classify_population,
)
from kerbside.trips import (
    FARE,
    NEGATIVE,
    SOURCE_MONTH,
    TRIP_RULES,
    VALID,
    get_complete_trips,
    deduplicate_across_months,
)

CAST_FAILED = "cast_failed"


def reconcile_monthly_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row per monthly file with ``input_rows`` and five outcome counts that sum to it.

    A record that appears in several files is kept in the earliest and counted as a duplicate in the
    rest. Only complete rows are shuffled; the other counts read just the required columns.
    """
    population = classify_population(raw_df, TRIP_RULES)
    input_counts_df = raw_df.groupBy(SOURCE_MONTH).agg(
        count("*").alias("input_rows"),
        count_if(population == NULL_DROPPED).alias(NULL_DROPPED),
        count_if(population == NAN_DROPPED).alias(NAN_DROPPED),
    )
    deduplicated_counts_df = (
        deduplicate_across_months(raw_df.filter(is_complete(raw_df, TRIP_RULES)))
        .groupBy(SOURCE_MONTH)
        .agg(
            count_if(col(FARE) < 0).alias(NEGATIVE),
            count_if(col(FARE) >= 0).alias(VALID),
        )
    )
    classified_count = sum(
        col(name) for name in (NULL_DROPPED, NAN_DROPPED, NEGATIVE, VALID)
    )
    return (
        input_counts_df.join(deduplicated_counts_df, SOURCE_MONTH, "left")
        .fillna(0, [NEGATIVE, VALID])
        .select(
            SOURCE_MONTH,
            "input_rows",
            NULL_DROPPED,
            NAN_DROPPED,
            (col("input_rows") - classified_count).alias("duplicates_removed"),
            NEGATIVE,
            VALID,
            negative_rate(TRIP_RULES).alias("negative_fare_rate"),
        )
    )


def clean_leniently(raw_df: DataFrame) -> DataFrame:
    """Return complete, deduplicated trips with their ``population``, tolerating cast failures.

    Legacy files store codes as floating point. A code that cannot be cast to int becomes null and
    its trip is labeled ``cast_failed``, whereas the main job would fail.
    """
    complete_df = get_complete_trips(raw_df)
    population = when(has_uncastable_code(TRIP_RULES), CAST_FAILED).otherwise(
        classify_population(complete_df, TRIP_RULES)
    )
    return cast_codes(
        complete_df.select(population.alias(POPULATION_COLUMN), "*"),
        TRIP_RULES,
        strict=False,
    )
