"""Tests for sampling and sketch-based estimates, compared against exact results."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from kerbside.operators.sampling import sample_by_values, sample_stratified
from kerbside.plans.estimates import queries
from kerbside.plans.estimates.samples import sample_whole_trips
from kerbside.plans.shared_sql import (
    CLEANED_CTES,
    HAS_KEY,
    IS_COMPLETE,
    IS_REVERSED,
    LABELLED_CTES,
    PICKUP_HOUR,
    TRIP_KEY,
)
from kerbside.trips import read_trips
from tests.builders import to_multiset, trip, trips
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_refund_is_sampled_with_its_charge_regardless_of_partitioning(spark):
    pairs = (
        trip(minute, fare_amount=fare) for minute in range(200) for fare in (5.0, -5.0)
    )
    raw_df = trips(spark, pairs)
    sample_df = sample_whole_trips(raw_df, fraction=0.3)
    assert set(to_multiset(sample_df, "tpep_pickup_datetime").values()) == {2}
    assert to_multiset(
        sample_whole_trips(raw_df.repartition(5), fraction=0.3)
    ) == to_multiset(sample_df)


def test_duplicates_are_sampled_together_and_sample_varies_by_seed(spark):
    df = spark.range(20_000).select((col("id") % 10_000).alias("n"))
    first, second = (
        to_multiset(sample_by_values(df, ["n"], 0.1, seed)) for seed in (1, 2)
    )
    assert set(first.values()) == {2}
    assert 900 < len(first) < 1100 and len(first & second) < 150


def test_strata_are_filled_when_first_scan_undersamples(spark):
    df = spark.range(5003).select(
        expr("if(id < 3, 'rare', 'common')").alias("kind"), "id"
    )
    sample_df = sample_stratified(df, "kind", size=100, seed=1, margin=-7)
    assert to_multiset(sample_df, "kind", "weight") == {
        ("rare", 1.0): 3,
        ("common", 50.0): 100,
    }
    assert to_multiset(sample_df) == to_multiset(
        sample_stratified(df, "kind", size=100, seed=1)
    )


def test_stratified_sample_is_representative_of_each_defect_type(spark, data_dir):
    strata = query_exact_rows(
        data_dir,
        f"""SELECT CASE WHEN NOT {IS_COMPLETE} THEN 'missing_required'
            WHEN {IS_REVERSED} THEN 'dropoff_before_pickup'
            WHEN trip_distance < 0 THEN 'negative_distance'
            WHEN fare_amount < 0 THEN 'negative_fare' ELSE 'ordinary' END, source_month
        FROM trips""",
    )
    stratum_sizes = Counter(stratum for stratum, _ in strata)
    sample_df = queries.stratified_sample(spark, data_dir)

    assert to_multiset(sample_df, "stratum", "weight") == {
        (stratum, size / min(size, 1000)): min(size, 1000)
        for stratum, size in stratum_sizes.items()
    }
    assert to_multiset(sample_df.drop("stratum", "weight")) <= to_multiset(
        read_trips(spark, data_dir)
    )
    sample_counts = to_multiset(sample_df, "stratum", "source_month")
    for (stratum, month), row_count in Counter(strata).items():
        size = stratum_sizes[stratum]
        assert (
            abs(sample_counts[stratum, month] / min(size, 1000) - row_count / size)
            < 0.08
        )


def test_sampled_estimates_are_within_error_bounds(spark, data_dir):
    exact_by_hour = {
        hour: aggregates
        for hour, *aggregates in query_exact_rows(
            data_dir,
            f"""WITH {CLEANED_CTES} SELECT {PICKUP_HOUR}, count(*), sum(fare_amount),
                sum(fare_amount * fare_amount) FROM valid GROUP BY ALL""",
        )
    }
    estimates = queries.sampled_fare_estimates(spark, data_dir).collect()
    assert sorted(row.hour for row in estimates) == list(range(24))
    for row in estimates:
        count, fare_total, sum_of_squares = exact_by_hour.get(row.hour, (0, 0, 0))
        assert row.est_trips == 10 * row.sample_trips
        # The standard error is 3 * sqrt(...), so these bounds allow five standard errors.
        assert abs(row.est_trips - count) <= 15 * math.sqrt(count)
        assert abs(row.est_fare_total - fare_total) <= 15 * math.sqrt(sum_of_squares)
        assert row.fare_std_error <= math.sqrt(90 * sum_of_squares) * (1 + 1e-9)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_by_group = {
        (borough, measure): sorted_values
        for borough, *value_lists in query_exact_rows(
            data_dir,
            f"""WITH {LABELLED_CTES} SELECT Borough, list_sort(list(fare_amount)),
                list_sort(list(trip_distance)) FROM labelled GROUP BY Borough""",
        )
        for measure, sorted_values in zip(("fare_amount", "trip_distance"), value_lists)
    }
    estimates = queries.approx_fare_quantiles(spark, data_dir).collect()
    expected_keys = {
        (*key, percentile) for key in sorted_by_group for percentile in (10, 50, 90, 99)
    }
    assert {row[:3] for row in estimates} == expected_keys
    for row in estimates:
        sorted_values = sorted_by_group[row.Borough, row.measure]
        min_rank = bisect.bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, row.estimate)
        tolerance = 0.002 * len(sorted_values) + 1
        assert row.trip_count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile * len(sorted_values) / 100
            <= max_rank + tolerance
        )


def test_merged_sketches_do_not_double_count_keys(spark, data_dir):
    exact_counts = query_exact_rows(
        data_dir,
        f"""SELECT source_month, count(*), count(DISTINCT row({TRIP_KEY})),
            count(DISTINCT row(PULocationID, DOLocationID))
        FROM trips WHERE {HAS_KEY} GROUP BY ROLLUP (source_month)""",
    )
    estimates = queries.approx_distinct_trips(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        month: (
            row_count,
            pytest.approx(key_count, rel=0.03),
            pytest.approx(route_count, rel=0.03),
        )
        for month, row_count, key_count, route_count in exact_counts
    }
