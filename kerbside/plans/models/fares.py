"""Model metered fares to predict trip prices and validate the recorded fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from kerbside.functions.predicates import is_finite
from kerbside.operators.regression import SegmentedLinearModel
from kerbside.trips import DISTANCE, FARE, RATE_CODE, duration_seconds

# Trips above these values are down-weighted in the fit, not dropped. Not used for prediction.
TYPICAL_MAGNITUDES = {DISTANCE: 10, "minutes": 40, FARE: 100}


def fit_fare_model(valid_df: DataFrame) -> SegmentedLinearModel:
    """Fit the base fare, price per mile and price per minute for each rate code in the data.

    Bad records cannot be identified from their columns alone, so successive refits down-weight
    residuals above 10, then 3, then 1 currency units.
    """
    return SegmentedLinearModel.fit(
        _add_duration_minutes(valid_df), FARE, TYPICAL_MAGNITUDES, RATE_CODE, (10, 3, 1)
    )


def predict_fares(trips_df: DataFrame, model: SegmentedLinearModel) -> DataFrame:
    """Add a finite, non-negative ``predicted_fare`` based only on rate code, distance and duration.

    A non-finite prediction falls back to the base fare for the trip's rate code.
    """
    predictions_df = model.predict(
        _add_duration_minutes(trips_df), "predicted_fare", intercept="_base_fare"
    )
    fare = when(is_finite("predicted_fare"), col("predicted_fare"))
    fare = greatest(fare.otherwise(col("_base_fare")), lit(0.0))
    return predictions_df.select(*trips_df.columns, fare.alias("predicted_fare"))


def _add_duration_minutes(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn("minutes", duration_seconds() / 60)
