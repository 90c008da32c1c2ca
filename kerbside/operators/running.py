"""Compute running totals over series of any length without moving a whole series to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, isnull, lit, spark_partition_id

from kerbside.sources.scratch import CheckpointWorkspace


def compute_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, Callable[[str], Column]],
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Replace each column in ``aggs`` with its running sum, minimum or maximum.

    ``order_cols`` must uniquely order the rows of a series. A window over ``group_cols`` would give
    the same result but sort the largest series on a single core. Instead, the input is
    range-partitioned and checkpointed. Only the per-partition totals are accumulated sequentially,
    and each partition receives the total of its predecessors as an extra carry-in row.
    """
    ranges_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df = workspace.store(ranges_df)
    carry_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        ranges_df.groupBy(*group_cols, "_range")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(carry_window) for name, agg_fn in aggs.items()}
        )
        .withColumn("_is_carried", lit(True))
    )
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(desc_nulls_last("_is_carried"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranges_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
        )
        .filter(isnull("_is_carried"))
        .select(*df.columns)
    )
