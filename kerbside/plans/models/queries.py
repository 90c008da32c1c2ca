"""Queries that train each model on a data directory's earlier trips and score the later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.times import wall_clock
from kerbside.plans.models import (
    anomalies,
    clusters,
    durations,
    fares,
    features,
    forecast,
    tips,
)
from kerbside.sources.runs import RunStore
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tiers import MAIN
from kerbside.trips import DISTANCE, DROPOFF, FARE, PICKUP, ROUTE, read_valid_trips

# Models are trained on pickups before these dates.
TRAIN_END_DATE = dt.date(2026, 3, 1)
FORECAST_START_DATE = dt.date(2026, 3, 23)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test trips with fares predicted from the fitted tariffs."""
    train_df, test_df = _split_by_time(read_valid_trips(spark, data_dir))
    predictions = fares.predict_fares(test_df, fares.fit_fare_model(train_df))
    return predictions.select(PICKUP, DROPOFF, *ROUTE, DISTANCE, FARE, "predicted_fare")


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test trips with durations predicted from features available at pickup."""
    train_df, test_df = _split_by_time(
        durations.timed_trips(read_valid_trips(spark, data_dir))
    )
    return durations.predict_durations(test_df, durations.fit_duration_model(train_df))


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test card trips with the probability of a tip of at least 20% of the fare."""
    train_df, test_df = _split_by_time(
        tips.label_card_trips(read_valid_trips(spark, data_dir))
    )
    return tips.predict_tipping(test_df, tips.fit_tip_model(train_df))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly pickups for each zone."""
    return forecast.forecast_week(
        read_valid_trips(spark, data_dir), FORECAST_START_DATE
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their daily demand profile."""
    return clusters.cluster_profiles(
        clusters.build_daily_profiles(read_valid_trips(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip by how far its fare, distance and speed deviate from similar trips."""
    return anomalies.score_trips(read_valid_trips(spark, data_dir))


def trip_features_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each valid trip's features, based on trips that ended before its pickup."""
    run = RunStore(spark, new_scratch_path(spark, "runs"), features.JOB).run(MAIN)
    features.store_features(read_valid_trips(spark, data_dir), run)
    return run.read(features.FEATURES).drop("pickup_month")


def _split_by_time(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into train and test sets by pickup time.

    The filters are pushed down to the scan, so each trip is cleaned for only one of the two sets.
    """
    is_train = col(PICKUP) < wall_clock(TRAIN_END_DATE)
    return trips.filter(is_train), trips.filter(~is_train)
