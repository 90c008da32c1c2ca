"""Inspect an input tier's schemas before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.schemas import describe_schemas
from kerbside.sources.tiers import InputTier


def inspect_tier(spark: SparkSession, tier: InputTier) -> DataFrame:
    """Return the raw trip and zone lookup schemas, reading only a Parquet footer and CSV header."""
    return describe_schemas(
        spark,
        {
            "trips": tier.scan_trips(spark).schema,
            "zones": tier.read_zones(spark).schema,
        },
    )
