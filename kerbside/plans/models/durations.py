"""Predict trip duration from the pickup time and the pickup and dropoff zones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, hour, least, log, weekday

from kerbside.operators.regression import GroupEffectsModel
from kerbside.trips import DROPOFF_ID, PICKUP, PICKUP_ID, ROUTE, duration_seconds

# Log residual at which a trip gets half weight. Limits the effect of a meter left running.
OUTLIER_SCALE = 0.7
TYPICAL_SECONDS = 600


def timed_trips(valid_df: DataFrame) -> DataFrame:
    """Return the trips that lasted at least one second, with their ``duration_seconds``."""
    durations_df = valid_df.select(
        PICKUP, *ROUTE, duration_seconds().alias("duration_seconds")
    )
    return durations_df.filter(col("duration_seconds") > 0)


def fit_duration_model(durations_df: DataFrame) -> GroupEffectsModel:
    """Fit a model of log duration, so that traffic scales every route by the same factor.

    Both directions of a route share one effect. For an unseen route, the prediction falls back on
    the time of day, whether the trip stays within its zone, and the pickup zone effect.
    """
    return GroupEffectsModel.fit(
        _add_features(durations_df).withColumn("log_seconds", log("duration_seconds")),
        "log_seconds",
        {
            ("hour", "is_weekend"): 5,
            (PICKUP_ID, "is_local"): 2,
            ("low_id", "high_id"): 0.3,
        },
        default=math.log(TYPICAL_SECONDS),
        outlier_scale=OUTLIER_SCALE,
    )


def predict_durations(trips_df: DataFrame, model: GroupEffectsModel) -> DataFrame:
    """Add a ``predicted_seconds`` column, which is always positive."""
    predictions_df = model.predict(_add_features(trips_df), "log_seconds")
    return predictions_df.select(
        *trips_df.columns, exp("log_seconds").alias("predicted_seconds")
    )


def _add_features(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumns(
        {
            "hour": hour(PICKUP),
            "is_weekend": weekday(PICKUP) >= 5,
            "is_local": col(PICKUP_ID) == col(DROPOFF_ID),
            "low_id": least(*ROUTE),
            "high_id": greatest(*ROUTE),
        }
    )
