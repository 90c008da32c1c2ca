"""Table diffs, deduplication, upserts and slowly changing dimension (SCD Type 2) history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from kerbside.operators.joins import join_null_safe

ACTION_COLUMN = "action"


def null_safe_equal(
    left: Sequence[Column | str], right: Sequence[Column | str]
) -> Column:
    """Compare two lists of columns pairwise, treating null as equal to null and NaN to NaN."""
    all_equal = lit(True)
    for left_col, right_col in zip(left, right, strict=True):
        all_equal &= equal_null(left_col, right_col)
    return all_equal


def diff_counts(
    before_df: DataFrame, after_df: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Return the before, after, added and removed row counts for each group.

    Full rows are compared and duplicates count: a row that appears three times before and once
    after counts as two removals. Both sides are aggregated together to avoid joining on nullable
    columns.
    """
    is_after = col("_is_after")
    combined_df = before_df.withColumn("_is_after", lit(False)).unionByName(
        after_df.withColumn("_is_after", lit(True))
    )
    delta = col("_after") - col("_before")
    return (
        combined_df.groupBy(*before_df.columns)
        .agg(count_if(~is_after).alias("_before"), count_if(is_after).alias("_after"))
        .groupBy(*group_by)
        .agg(
            F.sum("_before").alias("rows_before"),
            F.sum("_after").alias("rows_after"),
            F.sum(greatest(delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-delta, lit(0))).alias("rows_removed"),
        )
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    Unlike ``row_number`` over a window, this uses partial aggregation before the shuffle, so it
    handles skewed keys well. The remaining columns break ties.
    """
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    deduplicated_df = df.groupBy(*keys).agg(F.max(struct(*value_cols)).alias("_best"))
    return deduplicated_df.select(*keys, "_best.*").select(*df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``. Both must have one row per key; null keys match.

    Source rows take precedence and nothing is deleted. ``target_df`` has the source columns plus
    ``action``, which is set to ``inserted``, ``updated`` or ``unchanged`` for keys in the source
    and preserved for all other keys.
    """
    value_cols = [name for name in source_df.columns if name not in keys]
    updates_df = source_df.select(*keys, struct(*value_cols).alias("_new"))
    new_row = col("_new")
    action = (
        when(new_row.isNull(), col(ACTION_COLUMN))
        .when(isnull("_is_stored"), "inserted")
        .when(
            null_safe_equal(value_cols, [new_row[name] for name in value_cols]),
            "unchanged",
        )
        .otherwise("updated")
    )
    merged_df = join_null_safe(
        target_df.withColumn("_is_stored", lit(True)), updates_df, keys, "full"
    )
    return merged_df.select(
        *keys,
        *(
            when(new_row.isNull(), col(name)).otherwise(new_row[name]).alias(name)
            for name in value_cols
        ),
        action.alias(ACTION_COLUMN),
    )


def build_scd2_history(
    snapshots_df: DataFrame, times_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions with validity periods from full snapshots of a dimension.

    ``times_df`` has a single column of distinct snapshot times, with null sorting earliest.
    ``snapshots_df`` has the same column and one row per key in each snapshot. A version ends at the
    first snapshot that changes a tracked column or omits the key. ``valid_to`` is exclusive, and
    null while the version is current.
    """
    (time_col,) = times_df.columns
    timeline_df = times_df.withColumn(
        "_next", lead(time_col).over(Window.orderBy(time_col))
    )
    key_window = Window.partitionBy(key).orderBy(time_col)
    is_same_version = (
        lag("_next").over(key_window) == col(time_col)
    ) & null_safe_equal(
        tracked_cols, [lag(name).over(key_window) for name in tracked_cols]
    )
    return (
        join_null_safe(snapshots_df, timeline_df, [time_col])
        .withColumn("_starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("_starts").over(key_window).cast("int"))
        .groupBy(key, "version", *tracked_cols)
        .agg(
            F.min(struct(time_col))[time_col].alias("valid_from"),
            F.max(struct(time_col, "_next"))["_next"].alias("valid_to"),
        )
    )
