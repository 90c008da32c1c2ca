"""Tests for model accuracy on holdout trips and robustness to invalid inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.operators.regression import NotConvergedError
from kerbside.plans.models import (
    anomalies,
    clusters,
    durations,
    fares,
    forecast,
    queries,
    tips,
)
from kerbside.plans.shared_sql import CLEANED_CTES, DURATION, PICKUP_HOUR
from tests.builders import NOON, to_multiset, trip, trips, values
from tests.comparison import assert_matches_sql, run_sql

HOLDOUT_FILTER = "tpep_pickup_datetime >= '2026-03-01'"
CARD_TRIP_FILTER = "payment_type = 1 AND fare_amount BETWEEN 0.01 AND 1e6 AND tip_amount BETWEEN 0 AND 1e6"
MINUTES_PER_DAY = 24 * 60


def scalar(data_dir, sql):
    return run_sql(data_dir, f"WITH {CLEANED_CTES} {sql}")[0][0].as_py()


def median_absolute_error(actual, predicted):
    return np.median(np.abs(actual - predicted))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column", "highest", "rows"),
    [
        (queries.fare_model, "predicted_fare", math.inf, HOLDOUT_FILTER),
        (
            queries.duration_model,
            "predicted_seconds",
            math.inf,
            f"{HOLDOUT_FILTER} AND {DURATION} > 0",
        ),
        (
            queries.tip_classifier,
            "probability",
            1,
            f"{HOLDOUT_FILTER} AND {CARD_TRIP_FILTER}",
        ),
        (queries.trip_anomaly_scores, "anomaly_score", math.inf, "true"),
    ],
    ids=["fare", "duration", "tip", "anomaly"],
)
def test_every_trip_gets_finite_in_range_prediction(
    spark, request, folder, query, column, highest, rows
):
    data_dir = request.getfixturevalue(folder)
    predictions = values(query(spark, data_dir), column)
    assert len(predictions) == scalar(
        data_dir, f"SELECT count(*) FROM valid WHERE {rows}"
    )
    assert all(math.isfinite(value) and 0 <= value <= highest for value in predictions)


def test_fare_model_beats_median_baseline_on_holdout(spark, small_dir):
    holdout = queries.fare_model(spark, small_dir).toPandas()
    train_median = scalar(
        small_dir, f"SELECT median(fare_amount) FROM valid WHERE NOT {HOLDOUT_FILTER}"
    )
    baseline_error = median_absolute_error(holdout.fare_amount, train_median)
    assert (
        median_absolute_error(holdout.fare_amount, holdout.predicted_fare)
        < 0.1 * baseline_error
    )


def test_fare_model_is_robust_to_outliers(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        miles = rng.uniform(0.5, 12)
        fare = (3 + 2.5 * miles) * (100 if i % 50 == 0 else 1)
        rows += [trip(i, trip_distance=miles, fare_amount=fare)]
        rows += [trip(i, trip_distance=miles, fare_amount=64.0, RatecodeID=2)]
    model = fares.fit_fare_model(trips(spark, rows))
    predictions_df = fares.predict_fares(
        trips(spark, [trip(trip_distance=4.0), trip(RatecodeID=2)]), model
    )
    assert values(predictions_df, "predicted_fare") == pytest.approx([13, 64], abs=0.05)


def test_fare_model_extrapolates_to_long_trips_and_fits_unlisted_rate_codes(spark):
    def make_metered_trip(miles, per_mile=2.5, **overrides):
        return trip(trip_distance=miles, fare_amount=3 + per_mile * miles, **overrides)

    rows = [make_metered_trip(0.5 + i / 40) for i in range(400)]
    rows += [make_metered_trip(1.0 + i, per_mile=6, RatecodeID=42) for i in range(12)]
    rows += [trip(trip_distance=miles) for miles in (1e5, 1e300, math.inf)]
    model = fares.fit_fare_model(trips(spark, rows))
    holdout_df = trips(
        spark,
        [
            make_metered_trip(400.0),
            make_metered_trip(5.0, RatecodeID=42),
            make_metered_trip(math.inf),
        ],
    )
    predictions = values(fares.predict_fares(holdout_df, model), "predicted_fare")
    assert predictions[0] < 13 and predictions[1:] == pytest.approx(
        [33, 1003], rel=0.02
    )


def test_normal_trip_on_rare_long_route_is_not_flagged(spark):
    def make_trip(minute, miles, **overrides):
        dropoff = NOON + dt.timedelta(minutes=minute + 5 * miles)
        fare = 3 + 2.5 * miles
        return trip(
            minute,
            trip_distance=miles,
            fare_amount=fare,
            tpep_dropoff_datetime=dropoff,
            **overrides,
        )

    rows = [make_trip(i / 10, 2 + i % 7 / 20) for i in range(300)]
    rows += [make_trip(1, 60.0, DOLocationID=9), make_trip(2, 60.0)]
    long_trips_df = anomalies.score_trips(trips(spark, rows)).where(
        "trip_distance = 60"
    )
    assert to_multiset(long_trips_df, "route_trips", "is_anomaly") == {
        (1, False): 1,
        (301, True): 1,
    }


def test_duration_model_learns_long_routes_and_ignores_outliers(spark):
    def make_trip(pickup_minute, duration_minutes, **overrides):
        dropoff = NOON + dt.timedelta(minutes=pickup_minute + duration_minutes)
        return trip(pickup_minute, tpep_dropoff_datetime=dropoff, **overrides)

    rows = [make_trip(i, 5000 if i % 10 == 0 else 10) for i in range(50)]
    rows += [make_trip(i, 540, DOLocationID=9) for i in range(50)]
    model = durations.fit_duration_model(durations.timed_trips(trips(spark, rows)))
    predictions_df = durations.predict_durations(
        trips(spark, [trip(), trip(DOLocationID=9)]), model
    )
    assert values(predictions_df, "predicted_seconds") == pytest.approx(
        [600, 540 * 60], rel=0.06
    )


@pytest.mark.parametrize(
    "module, query",
    [(tips, queries.tip_classifier), (clusters, queries.zone_profile_clusters)],
)
def test_unconverged_fit_raises(spark, tiny_dir, monkeypatch, module, query):
    monkeypatch.setattr(module, "STEP_LIMIT", 1)
    with pytest.raises(NotConvergedError):
        query(spark, tiny_dir)


def test_duration_model_beats_median_baseline_on_holdout(spark, small_dir):
    holdout = queries.duration_model(spark, small_dir).toPandas()
    train_median = scalar(
        small_dir, f"SELECT median({DURATION}) FROM valid WHERE NOT {HOLDOUT_FILTER}"
    )
    baseline_error = median_absolute_error(holdout.duration_seconds, train_median)
    assert (
        median_absolute_error(holdout.duration_seconds, holdout.predicted_seconds)
        < 0.5 * baseline_error
    )


def test_tip_classifier_meets_auc_and_calibration_thresholds(spark, small_dir):
    holdout = queries.tip_classifier(spark, small_dir).toPandas()
    positives = holdout.generous.sum()
    negatives = (~holdout.generous).sum()
    u_statistic = (
        holdout.probability.rank()[holdout.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.75
    assert holdout.probability.mean() == pytest.approx(
        holdout.generous.mean(), abs=0.03
    )


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir):
    predictions = queries.zone_demand_forecast(spark, small_dir).toPandas()
    forecast_rmse, naive_rmse = (
        np.sqrt(((predictions[column] - predictions.actual_trips) ** 2).mean())
        for column in ("forecast_trips", "last_week_trips")
    )
    assert forecast_rmse < 0.8 * naive_rmse
    assert predictions.forecast_trips.sum() == pytest.approx(
        predictions.actual_trips.sum(), rel=0.1
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_covers_every_hour_with_actual_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast_df = queries.zone_demand_forecast(spark, data_dir)
    assert all(0 <= value < math.inf for value in values(forecast_df, "forecast_trips"))
    assert_matches_sql(
        forecast_df.drop("forecast_trips"),
        data_dir,
        f"""WITH {CLEANED_CTES},
        pickups AS (
            SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour FROM valid)
        SELECT PULocationID, hour_start, count(*) FILTER (WHERE hour = hour_start) AS actual_trips,
            count(*) FILTER (WHERE hour = hour_start - INTERVAL 7 DAY) AS last_week_trips
        FROM pickups,
            range(TIMESTAMP '2026-03-23', TIMESTAMP '2026-03-30', INTERVAL 1 HOUR) t(hour_start)
        GROUP BY ALL HAVING min(hour) < '2026-03-23'""",
    )


def test_forecast_has_no_leakage_from_target_week(spark):
    past = [
        trip(day * MINUTES_PER_DAY + minute) for day in range(14) for minute in range(3)
    ]
    future = [trip(15 * MINUTES_PER_DAY + minute / 10) for minute in range(200)]
    past_only_df, with_future_df = (
        forecast.forecast_week(trips(spark, rows), dt.date(2026, 1, 29))
        for rows in (past, past + future)
    )
    assert values(with_future_df, "forecast_trips") == pytest.approx(
        values(past_only_df, "forecast_trips")
    )
    assert values(past_only_df, "forecast_trips")[-8:] == pytest.approx([0, *[3] * 7])


def best_k_means_cost(points: np.ndarray, runs: int) -> float:
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(runs):
        centroids = [rng.choice(points)]
        while len(centroids) < 4:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_clustering_cost_is_close_to_best_of_twenty_k_means_runs(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pickups_sql = (
        f"WITH {CLEANED_CTES} SELECT PULocationID, {PICKUP_HOUR} AS hour FROM valid"
    )
    counts = (
        run_sql(data_dir, pickups_sql).to_pandas().value_counts().unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20].sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = queries.zone_profile_clusters(spark, data_dir).toPandas()
    actual = actual.set_index("PULocationID").sort_index()
    centroids = profiles.groupby(actual.cluster_id).transform("mean")
    assert actual.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.distance.tolist() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    min_zone_ids = actual.reset_index().groupby("cluster_id").PULocationID.min()
    assert (
        min_zone_ids.tolist() == min_zone_ids.index.tolist() and len(min_zone_ids) <= 4
    )
    assert (actual.distance**2).sum() <= 1.15 * best_k_means_cost(
        profiles.to_numpy(), runs=20
    )


@pytest.mark.parametrize(("ids", "expected"), [(4, [0, 1, 2, 3]), (6, [0] * 6)])
def test_identical_zones_share_cluster_only_when_zone_count_exceeds_k(
    spark, ids, expected
):
    rows = [
        trip(minute, PULocationID=zone) for zone in range(ids) for minute in range(20)
    ]
    clusters_df = clusters.cluster_profiles(
        clusters.build_daily_profiles(trips(spark, rows)), restarts=2
    )
    assert values(clusters_df, "cluster_id") == expected
    assert set(to_multiset(clusters_df, "distance")) == {(0.0,)}


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(5)

    def make_metered_trip(
        pickup_minute, miles, duration_minutes, fare_multiplier=1, **overrides
    ):
        return trip(pickup_minute, trip_distance=miles, **overrides) | {
            "tpep_dropoff_datetime": NOON
            + dt.timedelta(minutes=pickup_minute + duration_minutes),
            "fare_amount": (3 + 2.5 * miles + 0.3 * duration_minutes) * fare_multiplier,
        }

    rows = []
    for i in range(500):
        zone, miles = rng.choice([(2, 2.0), (3, 20.0)])
        miles *= rng.uniform(0.8, 1.2)
        rows.append(
            make_metered_trip(i, miles, miles * rng.uniform(3, 5), DOLocationID=zone)
        )
    # Inject synthetic anomalies, each identified by its VendorID.
    rows += [
        make_metered_trip(1, 2.0, 8, fare_multiplier=10, VendorID=7),
        make_metered_trip(2, 20.0, 80, VendorID=8),
        make_metered_trip(3, 2.0, 300, VendorID=9),
    ]
    flagged_df = anomalies.score_trips(trips(spark, rows)).where(col("is_anomaly"))
    assert set(to_multiset(flagged_df, "VendorID", "reason")) == {
        (7, "fare"),
        (8, "distance"),
        (9, "speed"),
    }
