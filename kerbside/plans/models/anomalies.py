"""Compute trip anomaly scores to detect data quality issues that no validation rule covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, hour, least, log, sqrt, when

from kerbside.functions.numbers import clamp
from kerbside.operators.outliers import compute_robust_z_scores
from kerbside.plans.models.fares import fit_fare_model, predict_fares
from kerbside.sources.scratch import checkpoint
from kerbside.trips import (
    DISTANCE,
    FARE,
    PICKUP,
    ROUTE,
    RATE_CODE,
    TRIP_KEY,
    duration_seconds,
)

# Trips that score above this threshold are flagged for review.
ANOMALY_THRESHOLD = 6
# Lower bound on the spread, so deviations within about 10% score low even in very uniform groups.
MIN_SPREAD = 0.1


def score_trips(valid: DataFrame) -> DataFrame:
    """Return each trip with three signed scores, their L2 norm (``anomaly_score``) and ``reason``.

    Each score is a robust z-score of a log-transformed value within a group of similar trips:

    - ``fare_score``: the fare relative to the model's prediction for its distance and duration.
    - ``distance_score``: the distance relative to the ``route_trips`` between the same two zones.
    - ``speed_score``: the speed relative to other trips in the same hour of the day.

    A long, expensive airport trip scores low on all three. A misplaced decimal point in the fare,
    a stuck odometer or a meter left running each shows up in the corresponding score.
    """
    trips_df = checkpoint(valid.select(*TRIP_KEY, RATE_CODE, DISTANCE, FARE))
    log_distance = _log(col(DISTANCE), 0.1)
    features_df = predict_fares(trips_df, fit_fare_model(trips_df)).withColumns(
        {
            "low_id": least(*ROUTE),
            "high_id": greatest(*ROUTE),
            "hour": hour(PICKUP),
            "fare_score": _log(col(FARE), 1) - _log(col("predicted_fare"), 1),
            "distance_score": log_distance,
            "speed_score": log_distance - _log(duration_seconds(), 30),
        }
    )
    group_keys_by_score = {
        "fare_score": [RATE_CODE],
        "distance_score": ["low_id", "high_id"],
        "speed_score": ["hour"],
    }
    anomaly_score = sqrt(sum(col(score) * col(score) for score in group_keys_by_score))
    max_abs_score = greatest(*map(F.abs, group_keys_by_score))
    reason = coalesce(
        *(
            when(F.abs(score) == max_abs_score, score.removesuffix("_score"))
            for score in group_keys_by_score
        )
    )
    return compute_robust_z_scores(features_df, group_keys_by_score, MIN_SPREAD).select(
        *trips_df.columns,
        *group_keys_by_score,
        col("distance_score_peers").alias("route_trips"),
        anomaly_score.alias("anomaly_score"),
        reason.alias("reason"),
        (anomaly_score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _log(value: Column, offset: float) -> Column:
    """Return a clamped, offset logarithm that is finite for zero, negative and infinite values."""
    return log(clamp(value, 0, 1e12) + offset)
