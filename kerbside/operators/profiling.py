"""Profile tables for missing values, numeric distributions and distribution drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    first,
    inline,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import sum_as_long
from kerbside.functions.predicates import any_nan, is_finite
from kerbside.operators.ordered import exact_quantiles, value_counts
from kerbside.sources.frames import create_small_df, union_all
from kerbside.sources.scratch import checkpoint


def compute_missing_rates(
    df: DataFrame, group_cols: Sequence[str], max_rate: float
) -> DataFrame:
    """Count nulls and NaNs per group and non-grouping column, and check against ``max_rate``.

    All columns are counted in a single pass, and only the aggregated counts are unpivoted.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(any_nan(df, [name])).alias("nan_count"),
        )
        for name in df.columns
        if name not in group_cols
    ]
    missing_count = col("null_count") + col("nan_count")
    return (
        df.groupBy(*group_cols)
        .agg(array(*column_stats).alias("columns"))
        .select(*group_cols, inline("columns"))
        .withColumn("missing_rate", try_divide(missing_count, "row_count"))
        .withColumn("passed", coalesce(col("missing_rate") <= max_rate, lit(True)))
    )


def compute_missing_patterns(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the row count and share for each set of columns that are null or NaN together.

    Columns that are always missing together suggest a common cause, such as one supplier's feed.
    """
    flags = {
        f"_no_{i}": isnull(name) | any_nan(df, [name]) for i, name in enumerate(columns)
    }
    counts_df = (
        df.groupBy(*(is_missing.alias(flag) for flag, is_missing in flags.items()))
        .agg(count("*").alias("row_count"), *aggs)
        .withColumn(
            "share", col("row_count") / F.sum("row_count").over(Window.partitionBy())
        )
    )
    names = array(*(when(col(flag), name) for flag, name in zip(flags, columns)))
    return counts_df.select(
        array_compact(names).alias("missing"), *counts_df.drop(*flags).columns
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, range, mean, stddev, and exact distinct count and median for each column.

    Only finite values are profiled; the rest are reported in ``skipped_count``. The input is
    scanned once to build a histogram per column, from which all statistics are derived.
    """
    keys = ["column_name"]
    value = col("value")
    weight = col("rows")
    doubles_df = df.select(*(col(name).cast("double") for name in columns))
    finite_df = doubles_df.unpivot(
        [], list(columns), "column_name", "value"
    ).withColumn("value", when(is_finite(value), value))
    counts_df = checkpoint(value_counts(finite_df, keys, "value"))

    n = sum_as_long(weight, where=value.isNotNull())
    means = counts_df.groupBy(*keys).agg(
        try_divide(F.sum(value * weight), n).alias("mean_value")
    )
    medians = exact_quantiles(counts_df, keys, "value", {"median_value": 50}).drop(
        "value_count"
    )
    # Only one row per column, so broadcast it to avoid shuffling the histograms for the join.
    centres_df = broadcast(means.join(medians, keys))
    # Placeholder bins keep every column in the result even when the input is empty.
    empty_bins_df = create_small_df(df.sparkSession, zip(columns), "column_name string")
    sum_of_squares = F.sum((value - col("mean_value")) ** 2 * weight)
    return (
        union_all([counts_df, empty_bins_df])
        .join(centres_df, keys, "left")
        .groupBy(*keys)
        .agg(
            n.alias("value_count"),
            sum_as_long(weight, where=value.isNull()).alias("skipped_count"),
            count(value).alias("distinct_count"),
            sum_as_long(weight, where=value == 0).alias("zero_count"),
            sum_as_long(weight, where=value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            first("mean_value").alias("mean_value"),
            first("median_value").alias("median_value"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("stddev_value"),
        )
    )


def compute_distribution_drift(
    df: DataFrame, period_col: str, features: Mapping[str, Column], previous: str
) -> DataFrame:
    """Compute each feature's distribution drift from the previous period, on a scale of 0 to 1.

    Each feature assigns rows to integer bins, with null as its own bin. ``drift`` is the total
    variation distance: half the sum of absolute differences between the two periods' bin shares.
    The column named by ``previous`` holds the baseline period. The first period is omitted.
    """
    binned_df = df.select(
        period_col, *(expr.cast("bigint").alias(n) for n, expr in features.items())
    )
    counts_df = value_counts(
        binned_df.unpivot(period_col, list(features), "feature", "bin"),
        [period_col, "feature"],
        "bin",
    )
    feature_window = Window.partitionBy("feature").orderBy(period_col)
    share = col("rows") / F.sum("rows").over(feature_window.rangeBetween(0, 0))
    # Each bin share is used twice: added in its own period's comparison, subtracted in the next.
    is_later = col("is_later")
    bin_changes_df = (
        counts_df.withColumns(
            {"share": share, "number": dense_rank().over(feature_window)}
        )
        .withColumn("is_later", explode(lit([True, False])))
        .groupBy(
            "feature", (col("number") - is_later.cast("int")).alias("comparison"), "bin"
        )
        .agg(
            F.abs(F.sum(when(is_later, 1).otherwise(-1) * col("share"))).alias(
                "change"
            ),
            F.max(when(is_later, col(period_col))).alias(period_col),
            F.max(when(~is_later, col(period_col))).alias(previous),
        )
    )
    return (
        bin_changes_df.groupBy("feature", "comparison")
        .agg(
            F.max(period_col).alias(period_col),
            F.max(previous).alias(previous),
            least(F.sum("change") / 2, lit(1.0)).alias("drift"),
        )
        .dropna(subset=[period_col, previous])
        .select(period_col, "feature", previous, "drift")
    )
