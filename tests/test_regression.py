"""Tests for per-segment linear regression in Spark, compared with NumPy least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbside.operators.regression import PRIOR_ROWS, SegmentedLinearModel
from kerbside.sources.frames import create_small_df

POINTS_SCHEMA = "code long, x double, z double, y double"
MAX_MAGNITUDES = {"x": 1e6, "z": 1e6, "y": 1e6}


def collect_predictions(spark, model, rows):
    predictions_df = model.predict(
        create_small_df(spark, rows, POINTS_SCHEMA), "fitted"
    )
    return {row.code: row.fitted for row in predictions_df.collect()}


def test_segment_fit_matches_least_squares_with_weak_pooled_prior(spark):
    rng = np.random.default_rng(1)
    codes = np.repeat([0, 1, 2], [60, 20, 1])
    design_matrix = np.c_[np.ones(len(codes)), rng.uniform(0, 9, (len(codes), 2))]
    labels = design_matrix @ [3, 2, -1] * (1 + codes) + rng.normal(size=len(codes))

    def predict_with_numpy(weights):
        sqrt_weights = np.sqrt(weights)
        return np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], labels * sqrt_weights
        )[0] @ [1, 4, 7]

    rows = zip(
        codes.tolist(), *design_matrix.T[1:].tolist(), labels.tolist(), strict=True
    )
    model = SegmentedLinearModel.fit(
        create_small_df(spark, rows, POINTS_SCHEMA), "y", MAX_MAGNITUDES, "code"
    )
    test_codes = [0, 1, 2, 99, None]
    assert collect_predictions(
        spark, model, [(code, 4.0, 7.0, None) for code in test_codes]
    ) == pytest.approx(
        {
            code: predict_with_numpy((codes == code) + PRIOR_ROWS / len(codes))
            for code in test_codes
        }
    )


def test_collinear_feature_gets_zero_coefficient(spark):
    rows = [(None, x / 10, 0.3 * x, 5 + 0.2 * x) for x in range(30)]
    model = SegmentedLinearModel.fit(
        create_small_df(spark, rows, POINTS_SCHEMA), "y", MAX_MAGNITUDES, "code"
    )
    assert model.pooled == pytest.approx((5, 2, 0))


def test_model_fit_on_empty_input_predicts_zero(spark):
    model = SegmentedLinearModel.fit(
        create_small_df(spark, [], POINTS_SCHEMA), "y", MAX_MAGNITUDES, "code", [1]
    )
    assert collect_predictions(spark, model, [(1, 4.0, 7.0, None)]) == {1: 0}


def test_fit_supports_high_cardinality_segment_key(spark):
    df = spark.range(200_000).selectExpr(
        "id AS code", "id % 7 * 1D AS x", "id % 11 * 1D AS z"
    )
    df = df.withColumn("y", expr("3 + 2 * x - z"))
    model = SegmentedLinearModel.fit(df, "y", MAX_MAGNITUDES, "code", [1])
    assert model.by_segment.count() == 200_000
    assert (
        model.predict(df, "fitted").filter("abs(fitted - y) < 1e-6").count() == 200_000
    )
