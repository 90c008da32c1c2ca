"""Regression models fitted from sufficient statistics, so fitting is mostly Spark aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    nanvl,
    try_divide,
)

from kerbside.functions.predicates import is_finite
from kerbside.operators.joins import join_lookup
from kerbside.sources.scratch import CheckpointWorkspace

# Weight of the pooled prior: each segment is fitted as if it also had this many average rows.
PRIOR_ROWS = 0.2
# A feature is treated as collinear if the preceding features leave less than this fraction of its
# sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-10


class NotConvergedError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit before converging."""


@dataclass(frozen=True)
class SegmentedLinearModel:
    """One linear model per segment, with a pooled fallback for null and unseen segments.

    Coefficients are ordered as the intercept followed by ``features``. ``by_segment`` is a
    DataFrame of segment keys and their coefficients, so it scales to any number of segments.
    """

    segment: str
    features: tuple[str, ...]
    pooled: tuple[float, ...]
    by_segment: DataFrame

    def predict(
        self, df: DataFrame, output_col: str, intercept: str = "_intercept"
    ) -> DataFrame:
        """Add each row's prediction and the intercept of the model that produced it."""
        coef_pairs = zip(self.by_segment.columns[1:], self.pooled, strict=True)
        bias, *slopes = (
            coalesce(coef_col, lit(pooled)) for coef_col, pooled in coef_pairs
        )
        terms = (slope * col(x) for slope, x in zip(slopes, self.features, strict=True))
        return (
            join_lookup(df, self.by_segment, self.segment)
            .withColumns({output_col: sum(terms, start=bias), intercept: bias})
            .drop(*self.by_segment.columns[1:])
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        scales: Mapping[str, float],
        segment: str,
        outlier_scales: Sequence[float] = (),
    ) -> SegmentedLinearModel:
        """Fit by weighted least squares, with one reweighting pass per ``outlier_scales`` entry.

        ``scales`` maps each feature and the label to its typical magnitude. Larger rows are scaled
        down to that magnitude, which preserves their linear relationship but limits their leverage.
        Each reweighting pass downweights rows by their residual relative to that outlier scale.

        All finite rows are used, and small segments are shrunk towards the pooled model. Identical
        rows are pre-aggregated into counts. Every model is solved in Spark, and only the pooled one
        is collected to the driver.
        """
        features = [name for name in scales if name != label]
        for name in scales:
            df = df.filter(is_finite(name))
        excess = greatest(
            lit(1.0), *(F.abs(name) / limit for name, limit in scales.items())
        )
        with CheckpointWorkspace(df.sparkSession) as workspace:
            agg_df = workspace.store(
                df.groupBy(segment, *scales).agg(count("*").alias("_rows"))
            )
            sums_df = workspace.store(
                _sum_cross_products(agg_df, [*features, label], segment, excess)
            )
            for scale in outlier_scales:
                fitted_df = cls._of_sums(sums_df, features).predict(agg_df, "_fitted")
                residual = nanvl((col(label) - col("_fitted")) / scale, lit(math.inf))
                divisor = excess * hypot(residual, 1.0)
                reweighted_df = _sum_cross_products(
                    fitted_df, [*features, label], segment, divisor
                )
                sums_df = workspace.store(reweighted_df, replacing=sums_df)
            return cls._of_sums(workspace.keep(sums_df), features)

    @classmethod
    def _of_sums(
        cls, sums_df: DataFrame, features: Sequence[str]
    ) -> SegmentedLinearModel:
        segment, _, *products = sums_df.columns
        num_coefs = len(features) + 1
        means = (
            expr(f"coalesce(sum({name}) / sum(_rows), 0) AS {name}")
            for name in products
        )
        pooled = _solve_normal_equations(sums_df.agg(*means), num_coefs).first()
        shrunk_df = sums_df.withColumns(
            {p: col(p) + PRIOR_ROWS * pooled[p] for p in products}
        )
        by_segment = _solve_normal_equations(shrunk_df, num_coefs).drop(
            "_rows", *products
        )
        return cls(segment, tuple(features), tuple(pooled[-num_coefs:]), by_segment)


def _sum_cross_products(
    agg_df: DataFrame, columns: Sequence[str], segment: str, divisor: Column
) -> DataFrame:
    """Sum ``_rows`` and each product of terms a and b (as ``_a_b``) per segment. Term 0 is 1."""
    terms = [lit(1.0), *map(col, columns)]
    scaled_terms = [
        (term / col("_divisor")).alias(f"_{i}") for i, term in enumerate(terms)
    ]
    pairs = combinations_with_replacement(range(len(terms)), 2)
    products = (expr(f"sum(_rows * _{a} * _{b}) AS _{a}_{b}") for a, b in pairs)
    return (
        agg_df.withColumn("_divisor", divisor)
        .select(segment, "_rows", *scaled_terms)
        .groupBy(segment)
        .agg(F.sum("_rows").alias("_rows"), *products)
    )


def _solve_normal_equations(sums_df: DataFrame, num_coefs: int) -> DataFrame:
    """Solve each row's normal equations by Gauss-Jordan elimination and append the coefficients.

    A Gram matrix needs no pivoting. Collinear features get a coefficient of 0.
    """
    indices = [(a, b) for a in range(num_coefs) for b in range(num_coefs + 1)]
    matrix_df = sums_df.selectExpr(
        "*", *(f"_{min(a, b)}_{max(a, b)} AS _m{a}_{b}" for a, b in indices)
    )
    for k in range(num_coefs):
        inverse = (
            f"if(_m{k}_{k} > {COLLINEARITY_TOLERANCE} * _{k}_{k}, 1 / _m{k}_{k}, 0)"
        )
        entries = (
            f"{'' if a == k else f'_m{a}_{b} - _m{a}_{k} *'} _m{k}_{b} * {inverse} AS _m{a}_{b}"
            for a, b in indices
            if b > k
        )
        matrix_df = matrix_df.selectExpr(*sums_df.columns, *entries)
    return matrix_df


@dataclass(frozen=True)
class GroupEffectsModel:
    """An additive model with a global mean and one effect per grouping.

    Each effect is the group's mean residual after the preceding effects, shrunk toward 0 for small
    groups. Unseen groups have no effect, so they fall back to the coarser prediction.
    """

    mean: float
    effects: tuple[DataFrame, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        groupings: Mapping[tuple[str, ...], float],
        default: float,
        outlier_scale: float | None = None,
    ) -> GroupEffectsModel:
        """Fit ``groupings``, ordered coarse to fine and mapped to their prior weights in rows.

        The input is scanned once and aggregated by all grouping columns. The mean falls back to
        ``default`` for empty input. With ``outlier_scale``, the aggregates are also bucketed by
        label value, and a second fit downweights those whose residuals exceed that scale.
        """
        group_cols = list(dict.fromkeys(name for keys in groupings for name in keys))
        bucket = (
            [floor(col(label) / outlier_scale).alias("_size")] if outlier_scale else []
        )
        aggs = count("*").alias("_rows"), F.sum(label).alias("_sum")
        with CheckpointWorkspace(df.sparkSession) as workspace:
            agg_df = workspace.store(df.groupBy(*group_cols, *bucket).agg(*aggs))
            model, fitted_df = cls._fit_cells(agg_df, groupings, default, workspace)
            if outlier_scale:
                residual = (col("_sum") / col("_rows") - col("_fitted")) / outlier_scale
                weighted = {
                    name: col(name) / (1 + residual**2) for name in ("_rows", "_sum")
                }
                agg_df = workspace.store(fitted_df.withColumns(weighted))
                model, _ = cls._fit_cells(agg_df, groupings, default, workspace)
            return cls(model.mean, tuple(map(workspace.keep, model.effects)))

    @classmethod
    def _fit_cells(
        cls,
        agg_df: DataFrame,
        groupings: Mapping[tuple[str, ...], float],
        default: float,
        workspace: CheckpointWorkspace,
    ) -> tuple[GroupEffectsModel, DataFrame]:
        mean = agg_df.agg(try_divide(F.sum("_sum"), F.sum("_rows"))).first()[0]
        model = cls(default if mean is None else mean, ())
        fitted_df = agg_df.withColumn("_fitted", lit(model.mean))
        for keys, prior_rows in groupings.items():
            residual_sum = F.sum(col("_sum") - col("_rows") * col("_fitted"))
            effect = residual_sum / (F.sum("_rows") + prior_rows)
            effects_df = workspace.store(
                fitted_df.groupBy(*keys).agg(effect.alias("_effect"))
            )
            fitted_df = _add_effect(
                fitted_df.join(effects_df, list(keys), "left"), "_fitted"
            )
            model = cls(model.mean, (*model.effects, effects_df))
        return model, fitted_df

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        df = df.withColumn(output_col, lit(self.mean))
        for effects_df in self.effects:
            df = _add_effect(
                join_lookup(df, effects_df, effects_df.columns[:-1]), output_col
            )
        return df


def _add_effect(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, col(column) + coalesce("_effect", lit(0.0))).drop(
        "_effect"
    )
