"""Build the sample input tier, which is small enough to run the jobs end to end in seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.sampling import sample_approx_rows
from kerbside.sources.tables import Table
from kerbside.sources.text import write_csv
from kerbside.sources.tiers import InputTier

# Default source month, approximate row count and random seed for the sample.
SAMPLE_MONTH = "2026-01"
SAMPLE_ROWS = 5_000
SAMPLE_SEED = 42


def build_sample_tier(
    spark: SparkSession,
    full_tier: InputTier,
    sample_tier: InputTier,
    month: str = SAMPLE_MONTH,
    rows: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
) -> tuple[DataFrame, int]:
    """Overwrite ``sample_tier`` with about ``rows`` trips from one month and the full zone lookup.

    Raw rows are sampled to preserve the source's data quality issues. They are repartitioned into
    one file only after sampling, which keeps the scan parallel. Returns the sample as read back
    from storage, and its row count.
    """
    if {full_tier.trips_path, full_tier.zones_path} & {
        sample_tier.trips_path,
        sample_tier.zones_path,
    }:
        raise ValueError("the sample would replace the tier that it is drawn from")
    sampled_df = sample_approx_rows(full_tier.read_month(spark, month), rows, seed)
    stored_df = (
        Table(spark, sample_tier.trips_path).overwrite(sampled_df.repartition(1)).read()
    )
    write_csv(full_tier.read_zones(spark), sample_tier.zones_path)
    return stored_df, stored_df.count()
