"""Entry points that run each sampling and estimation job on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.estimates import samples, sketches
from kerbside.sources.frames import read_table
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import Table
from kerbside.trips import read_trips, read_valid_trips


def stable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the raw rows, independent of file layout."""
    return samples.sample_whole_trips(read_trips(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 1,000 raw rows per defect type, including no defect."""
    return samples.sample_by_defect_type(read_trips(spark, data_dir))


def sampled_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip counts and fare totals by pickup hour from a 10% sample."""
    return samples.estimate_hourly_fares(read_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare and distance percentiles for each pickup borough."""
    zones_df = read_table(spark, data_dir, "zones")
    return sketches.borough_percentiles(read_valid_trips(spark, data_dir), zones_df)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches, then estimate distinct trips and routes from the sketches alone."""
    sketch_table = Table(spark, new_scratch_path(spark, "sketches"))
    sketch_table.overwrite(sketches.build_monthly_sketches(read_trips(spark, data_dir)))
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of the raw rows."""
    return sketches.find_heavy_routes(read_trips(spark, data_dir))
