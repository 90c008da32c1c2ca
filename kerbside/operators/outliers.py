"""Compute outlier-robust z-scores relative to each row's peer group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, get, greatest, lit, percentile_approx

from kerbside.operators.joins import join_lookup
from kerbside.sources.scratch import checkpoint

# Interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Weight of the global prior, in rows. Medians vary between groups far more than spreads do, so a
# few rows are enough to trust a group's median but not its spread.
PRIOR_ROWS_FOR_MEDIAN = 0.05
PRIOR_ROWS_FOR_SPREAD = 3


def compute_robust_z_scores(
    df: DataFrame, peer_keys: Mapping[str, Sequence[str]], min_spread: float
) -> DataFrame:
    """Replace each column in ``peer_keys`` with its robust z-score within its peer group.

    The score is the deviation from the group median divided by a standard deviation estimated from
    the IQR and floored at ``min_spread``. Median and spread are shrunk towards the global values,
    more strongly for smaller groups. The group size is added as ``<column>_peers``. Rows with a
    null key have no peers and are scored against the global statistics.

    The input is scanned once per scored column plus twice more, so checkpoint it first.
    """
    global_quartiles = df.agg(
        *(_quartiles(column).alias(column) for column in peer_keys)
    ).first()
    scored_df = df
    for column, keys in peer_keys.items():
        q1, median, q3 = (get("_quartiles", i) for i in range(3))
        group_stats_df = (
            df.groupBy(*keys)
            .agg(_quartiles(column).alias("_quartiles"), count(column).alias("_rows"))
            .select(*keys, "_rows", median.alias("_median"), (q3 - q1).alias("_range"))
        )
        q1, median, q3 = global_quartiles[column] or [0.0] * 3
        centre = _shrink_to_prior("_median", median, PRIOR_ROWS_FOR_MEDIAN)
        spread = _shrink_to_prior("_range", q3 - q1, PRIOR_ROWS_FOR_SPREAD) / NORMAL_IQR
        z_score = (col(column) - centre) / greatest(spread, lit(min_spread))
        scored_df = (
            join_lookup(scored_df, checkpoint(group_stats_df), keys)
            .fillna(0, ["_rows", "_median", "_range"])
            .withColumn(column, z_score)
            .select(*scored_df.columns, col("_rows").alias(f"{column}_peers"))
        )
    return scored_df


def _shrink_to_prior(stat_col: str, prior: float, prior_rows: float) -> Column:
    return (col("_rows") * col(stat_col) + prior_rows * prior) / (
        col("_rows") + prior_rows
    )


def _quartiles(column: str) -> Column:
    return percentile_approx(column, [0.25, 0.5, 0.75], accuracy=100)
