"""Exact quantiles and rankings that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    log2,
    rint,
    row_number,
    signum,
    when,
)

from kerbside.functions.numbers import integer_divide
from kerbside.functions.predicates import any_of
from kerbside.operators.joins import join_null_safe
from kerbside.sources.scratch import CheckpointWorkspace

BUCKETS_PER_DOUBLING = 64
# A bucket with more distinct values than this is split recursively into PARTS_PER_CUT sub-buckets.
MAX_SORTED_VALUES = 1_000_000
PARTS_PER_CUT = 4096


def value_counts(
    rows: DataFrame, by: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one row per group and value, with its count in ``rows`` and any extra aggregates."""
    return rows.groupBy(*by, value_col).agg(count("*").alias("rows"), *aggs)


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact quantiles per group from ``value_counts`` output, which should be materialized.

    Percentile ``p`` of ``n`` values is the value at rank ``ceil(p * n / 100)``. Nulls are ignored,
    and an all-null group produces no row. The result has the ``by`` columns, ``value_count`` and a
    column for each entry of ``percentiles``.

    Spark's built-in ``percentile`` holds all of a group's values in one task's memory. Here no task
    sorts more than ``MAX_SORTED_VALUES`` values of a group: a larger histogram is first filtered to
    the buckets that contain the target ranks.
    """
    histogram = counts.filter(isnotnull(value_col)).select(*by, value_col, "rows")
    ranks = {
        name: integer_divide(col("value_count") * percentile + 99, 100)
        for name, percentile in percentiles.items()
    }
    if counts.count() > MAX_SORTED_VALUES:
        histogram = _filter_to_quantile_buckets(
            histogram, by, value_col, list(ranks.values())
        )
        offset = col("_before")
        window = Window.partitionBy(*by, "_before").orderBy(value_col)
    else:
        offset = lit(0)
        window = Window.partitionBy(*by).orderBy(value_col)
        # Compute the total with the same window ordering as the ranks, so both share one sort.
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        histogram = histogram.withColumn("value_count", F.sum("rows").over(full_window))
    ranked = histogram.withColumn("_last_rank", offset + F.sum("rows").over(window))
    return ranked.groupBy(*by).agg(
        F.max("value_count").alias("value_count"),
        *(
            F.min(when(col("_last_rank") >= rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        ),
    )


def _filter_to_quantile_buckets(
    histogram: DataFrame, by: Sequence[str], value_col: str, ranks: Sequence[Column]
) -> DataFrame:
    """Filter the histogram to the buckets that contain the target ranks.

    Values are grouped into narrow log-scale buckets, whose cumulative counts locate each rank. An
    oversized bucket that contains a rank is split until it is small enough. The result includes the
    group's ``value_count`` and the number of rows preceding each bucket (``_before``).
    """
    bucketed = histogram.withColumn("_band", _log_bucket(value_col))
    offset = col("_before")
    low = col("_low")
    high = col("_high")
    contains_rank = any_of(
        rank.between(offset + 1, offset + col("_size")) for rank in ranks
    )
    is_oversized = col("_values") > MAX_SORTED_VALUES

    def aggregate_buckets(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*by, *keys).agg(
            F.sum("rows").alias("_size"),
            count("*").alias("_values"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )

    def get_bucket_values(buckets: DataFrame) -> DataFrame:
        return join_null_safe(bucketed, buckets, [*by, "_band"]).filter(
            col(value_col).between(low, high)
        )

    def count_preceding(*keys: str) -> Column:
        window = Window.partitionBy(*by, *keys).orderBy("_low")
        return F.sum("_size").over(window) - col("_size")

    total = F.sum("_size").over(Window.partitionBy(*by))
    buckets = aggregate_buckets(bucketed, "_band").withColumns(
        {"_before": count_preceding(), "value_count": total}
    )
    with CheckpointWorkspace(histogram.sparkSession) as workspace:
        buckets = workspace.store(buckets.filter(contains_rank))
        while not buckets.filter(is_oversized).isEmpty():
            sub_bucket_id = floor((col(value_col) - low) / (high - low) * PARTS_PER_CUT)
            values = get_bucket_values(buckets.filter(is_oversized)).withColumn(
                "_part", sub_bucket_id
            )
            sub_buckets = aggregate_buckets(
                values, "_band", "_before", "value_count", "_part"
            )
            sub_buckets = sub_buckets.withColumn(
                "_before", offset + count_preceding("_before")
            ).drop("_part")
            all_buckets = buckets.filter(~is_oversized).unionByName(
                sub_buckets.filter(contains_rank)
            )
            buckets = workspace.store(all_buckets, replacing=buckets)
        return get_bucket_values(workspace.keep(buckets))


def _log_bucket(value_col: str) -> Column:
    """Return a fine-grained log-scale bucket ID that is non-decreasing in the value."""
    min_exponent = -1075
    magnitude = rint((log2(F.abs(value_col)) - min_exponent) * BUCKETS_PER_DOUBLING)
    return when(col(value_col) == 0, 0.0).otherwise(signum(value_col) * magnitude)


def rank_rows(df: DataFrame, *order_by: Column, limit: int | None = None) -> DataFrame:
    """Prepend a 1-based row number as ``position``, optionally keeping only the top ``limit`` rows.

    With a limit, each task keeps only its local top rows, so the input can be of any size. Without
    one, the input must be inherently small, such as one row per entry of a lookup table.
    """
    if limit is not None:
        df = df.orderBy(*order_by).limit(limit)
    return df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
