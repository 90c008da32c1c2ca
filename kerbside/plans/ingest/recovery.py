"""Recover trips missing only a passenger count, distance or fare, using median imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.functions.predicates import any_nan, any_null
from kerbside.operators.cleaning import deduplicate_records, is_complete, is_valid
from kerbside.operators.joins import join_lookup, join_null_safe
from kerbside.operators.key_filter import KeyBloomFilter
from kerbside.operators.ordered import exact_quantiles
from kerbside.sources.runs import Run
from kerbside.sources.scratch import CheckpointWorkspace
from kerbside.trips import (
    DISTANCE,
    DROPOFF,
    FARE,
    PASSENGERS,
    PICKUP,
    PICKUP_ID,
    ROUTE,
    TOTAL,
    TRIP_KEY,
    TRIP_RULES,
    get_valid_trips,
)

JOB = "recovery"
RECOVERED, QUARANTINE = "recovered", "quarantine"
MEASURES = (PASSENGERS, DISTANCE, FARE)
# Peer group levels and their grouping keys, in fallback order from most to least specific.
IMPUTATION_LEVELS = {"route": ROUTE, "zone": (PICKUP_ID,), "all": ()}


def recover_trips(raw_df: DataFrame, run: Run) -> None:
    """Deduplicate the incomplete records and write each to ``recovered`` or ``quarantine``.

    Missing values are imputed with the median of valid trips on the same route, falling back to the
    same pickup zone and then to all trips. ``filled_columns``, ``basis`` and ``peer_count`` record
    the imputation, so imputed values are not mistaken for measured ones. A record is quarantined
    with a ``reason`` if it lacks a timestamp or location, is a refund, has the same key as a valid
    trip, or has no peer group.
    """
    run.check_writable()
    incomplete_df = deduplicate_records(
        raw_df.filter(~is_complete(raw_df, TRIP_RULES)), TRIP_RULES
    )
    quarantine_reason = (
        when(any_null([PICKUP, DROPOFF, *ROUTE]), "no_time_or_place")
        .when((col(FARE) < 0) | (col(TOTAL) < 0), "refund")
        .when(col("_is_known"), "already_valid")
        .when(isnull("basis"), "no_peers")
    )
    with CheckpointWorkspace(raw_df.sparkSession) as workspace:
        candidates_df = _flag_existing_keys(workspace.store(incomplete_df), raw_df)
        candidates_df = _join_peer_medians(
            candidates_df, _compute_peer_medians(get_valid_trips(raw_df), workspace)
        )
        candidates_df = workspace.store(
            candidates_df.withColumn("reason", quarantine_reason)
        )
        is_missing = {name: isnull(name) | any_nan(raw_df, [name]) for name in MEASURES}

        def impute_column(name: str) -> Column:
            median = col(f"_{name}").try_cast(raw_df.schema[name].dataType)
            return when(is_missing[name], median).otherwise(col(name)).alias(name)

        filled_columns = array_compact(
            array(*(when(is_missing[name], name) for name in MEASURES))
        )
        recovered_df = candidates_df.filter(isnull("reason")).select(
            *(
                impute_column(name) if name in is_missing else name
                for name in incomplete_df.columns
            ),
            filled_columns.alias("filled_columns"),
            "basis",
            "peer_count",
        )
        run.write(RECOVERED, recovered_df)
        run.write(
            QUARANTINE,
            candidates_df.filter(isnotnull("reason")).select(
                *incomplete_df.columns, "reason"
            ),
        )
    run.finish()


def _flag_existing_keys(incomplete_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Flag records whose key matches a valid trip, using a Bloom filter to reduce the shuffle."""
    valid_keys_df = raw_df.filter(is_valid(raw_df, TRIP_RULES)).select(*TRIP_KEY)
    candidate_keys_df = (
        KeyBloomFilter(incomplete_df, *TRIP_KEY)
        .passing(valid_keys_df, *TRIP_KEY)
        .distinct()
    )
    return join_null_safe(
        incomplete_df,
        candidate_keys_df.withColumn("_is_known", lit(True)),
        TRIP_KEY,
        "left",
    )


def _compute_peer_medians(
    valid_df: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Compute medians per peer group, rolling up the route histograms for the coarser levels."""
    measures_df = valid_df.select(
        *ROUTE, *(col(name).cast("double") for name in MEASURES)
    )
    unpivoted_df = measures_df.unpivot(list(ROUTE), list(MEASURES), "measure", "value")
    route_histograms_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("rows")
    )
    grouping_sets = [
        struct(
            lit(level).alias("basis"),
            *(when(lit(name in level_keys), col(name)).alias(name) for name in ROUTE),
        )
        for level, level_keys in IMPUTATION_LEVELS.items()
    ]
    group_keys = ["basis", *ROUTE]
    histograms_df = workspace.store(
        route_histograms_df.select(
            inline(array(*grouping_sets)), "measure", "value", "rows"
        )
        .groupBy(*group_keys, "measure", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    medians_df = exact_quantiles(
        histograms_df, [*group_keys, "measure"], "value", {"median": 50}
    )
    return workspace.store(
        medians_df.groupBy(*group_keys).agg(
            F.max("value_count").alias("peer_count"),
            *(
                F.max(when(col("measure") == name, col("median"))).alias(f"_{name}")
                for name in MEASURES
            ),
        ),
        replacing=histograms_df,
    )


def _join_peer_medians(trips_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Join each trip to the medians of the most specific peer group available."""
    peer_columns = [name for name in medians_df.columns if name not in ROUTE]
    joined_df = trips_df.withColumn("_any", lit(0))
    for level, level_keys in IMPUTATION_LEVELS.items():
        level_medians_df = medians_df.filter(col("basis") == level).select(
            lit(0).alias("_any"),
            *level_keys,
            *(col(name).alias(f"{level}:{name}") for name in peer_columns),
        )
        joined_df = join_lookup(joined_df, level_medians_df, ["_any", *level_keys])
    coalesced_columns = (
        coalesce(*(f"{level}:{name}" for level in IMPUTATION_LEVELS)).alias(name)
        for name in peer_columns
    )
    return joined_df.select(*trips_df.columns, *coalesced_columns)
