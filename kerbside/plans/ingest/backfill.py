"""Clean, validate and publish each monthly file independently, so a bad month blocks no others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from kerbside.operators.cleaning import (
    NULL_DROPPED,
    split_populations,
    count_record_copies,
)
from kerbside.sources.files import safe_join_path
from kerbside.sources.frames import collect_distinct_values
from kerbside.sources.scratch import checkpoint, staged
from kerbside.sources.tables import Table
from kerbside.trips import (
    MONTHLY_RULES,
    NEGATIVE,
    SOURCE_MONTH,
    TRIP_QUALITY_GATE,
    VALID,
)

VERDICTS = "verdicts"


def backfill(raw_df: DataFrame, root: str) -> None:
    """Publish the three populations of each month that passes the quality gate.

    All months are validated in one pass and every verdict is recorded. Verdicts are written last
    and act as the commit marker: a restart skips published months and overwrites any partial
    output that an interrupted attempt left for the others.
    """
    spark = raw_df.sparkSession
    verdicts_table = _get_monthly_table(spark, root, VERDICTS)
    published_months = (
        _get_passing_months(verdicts_table.read()) if verdicts_table.exists() else []
    )
    pending_df = raw_df.filter(~col(SOURCE_MONTH).isin(published_months))

    with staged(count_record_copies(pending_df, MONTHLY_RULES)) as record_counts_df:
        verdicts_df = checkpoint(
            TRIP_QUALITY_GATE.verdicts(record_counts_df, by=[SOURCE_MONTH])
        )
        passes_gate = col(SOURCE_MONTH).isin(_get_passing_months(verdicts_df))
        populations = split_populations(
            pending_df.filter(passes_gate),
            record_counts_df.filter(passes_gate),
            MONTHLY_RULES,
        )
        for name, population_df in populations.items():
            table = _get_monthly_table(spark, root, name)
            table.overwrite_partitions(table.arranged(population_df))
    verdicts_table.overwrite_partitions(verdicts_df)


def get_backfill_status(spark: SparkSession, root: str) -> DataFrame:
    """Return each validated month's row counts, first failed check and published trip count."""
    published_counts_df = (
        _get_monthly_table(spark, root, VALID).read().groupBy(SOURCE_MONTH).count()
    )
    return (
        _get_monthly_table(spark, root, VERDICTS)
        .read()
        .join(published_counts_df, SOURCE_MONTH, "left")
        .select(
            SOURCE_MONTH,
            "input_rows",
            VALID,
            NULL_DROPPED,
            NEGATIVE,
            "first_failure",
            coalesce("count", lit(0)).alias("published_rows"),
        )
    )


def _get_monthly_table(spark: SparkSession, root: str, name: str) -> Table:
    return Table(spark, safe_join_path(root, name), partition_by=[SOURCE_MONTH])


def _get_passing_months(verdicts_df: DataFrame) -> list[str]:
    return collect_distinct_values(
        verdicts_df.filter(isnull("first_failure")), SOURCE_MONTH
    )
