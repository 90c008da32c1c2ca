"""Estimate the probability that a card trip is tipped at least 20% of its fare."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hour, log2

from kerbside.functions.numbers import to_cents
from kerbside.operators.regression import NotConvergedError
from kerbside.sources.frames import create_small_df
from kerbside.sources.scratch import staged
from kerbside.trips import FARE, PICKUP, PICKUP_ID, ROUTE, TIP, filter_card_trips

_FEATURES = [PICKUP_ID, "hour", "fare_band"]
# Strength of the prior on each coefficient, in trips. Regularizes zones with little data.
_PRIOR_TRIPS = 3
# A fit that reaches this many iterations is rejected as not converged.
STEP_LIMIT = 2000


def label_card_trips(valid: DataFrame) -> DataFrame:
    """Return card trips with the ``generous`` label, dropping the tip to prevent target leakage."""
    is_generous = 5 * to_cents(TIP) >= to_cents(FARE)
    return filter_card_trips(valid).select(
        PICKUP, *ROUTE, FARE, is_generous.alias("generous")
    )


def fit_tip_model(labelled_trips: DataFrame) -> PipelineModel:
    """Fit a logistic regression on pickup zone, hour of day and fare band.

    Trips with the same features and label are pre-aggregated into one weighted row, so the
    optimizer iterates over a table whose size is bounded regardless of trip count. Feature hashing
    handles unseen zones.
    """
    label = col("generous").cast("double").alias("label")
    weighted_rows = (
        _add_features(labelled_trips)
        .groupBy(*_FEATURES, label)
        .agg(count("*").alias("trips"))
    )
    # One featureless pseudo-observation per class keeps the odds finite if a class is absent.
    prior = create_small_df(
        labelled_trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, trips bigint"
    )
    with staged(weighted_rows.unionByName(prior, allowMissingColumns=True)) as train_df:
        return _fit(train_df)


def predict_tipping(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``probability`` column with the predicted probability of a generous tip."""
    scored = model.transform(_add_features(trips))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    regression = LogisticRegression(
        weightCol="trips",
        regParam=_PRIOR_TRIPS / train_df.agg(F.sum("trips")).first()[0],
        standardization=False,
        maxIter=STEP_LIMIT,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=2**14,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= STEP_LIMIT:
        raise NotConvergedError(
            f"the tipping model is still changing after {STEP_LIMIT} steps"
        )
    return model


def _add_features(trips: DataFrame) -> DataFrame:
    """Add the pickup hour and a log-scale fare band, with three bands per doubling of the fare."""
    return trips.withColumns({"hour": hour(PICKUP), "fare_band": floor(log2(FARE) * 3)})
