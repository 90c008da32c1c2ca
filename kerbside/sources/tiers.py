"""Sample and full-size input tiers, each containing monthly trip files and the zone lookup."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.tables import Table
from kerbside.sources.text import read_csv
from kerbside.trips import SOURCE_MONTH

# Tier names, their directories under the data root, and the layout within each tier.
SAMPLE = "sample"
MAIN = "input_main"
TIER_FOLDERS = {SAMPLE: "input_sample", MAIN: "input_main"}
TRIPS_FOLDER = "trips"
ZONES_FILE = "taxi_zone_lookup.csv"

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def parse_month(text: str) -> str:
    """Validate that ``text`` is a ``YYYY-MM`` month and return it unchanged."""
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"{text!r} is not a month of the form YYYY-MM")
    return text


@dataclass(frozen=True)
class InputTier:
    """Paths to one tier's trip and zone data.

    Trips can be unpartitioned files with the month in the file name, as downloaded, or
    ``source_month=YYYY-MM`` partitions, as written by ``land_month``.
    """

    source: str
    trips_path: str
    zones_path: str

    @classmethod
    def under(cls, data_root: str, source: str = SAMPLE) -> InputTier:
        """Return the tier at its default location under a data root."""
        tier_dir = safe_join_path(data_root, TIER_FOLDERS[source])
        return cls(
            source,
            safe_join_path(tier_dir, TRIPS_FOLDER),
            safe_join_path(tier_dir, ZONES_FILE),
        )

    def scan_trips(self, spark: SparkSession) -> DataFrame:
        """Read all monthly files as one DataFrame, without adding derived columns.

        A committed load is fully visible even if publishing is in progress or was interrupted.
        """
        landing_table = Table(spark, self.trips_path, [SOURCE_MONTH])
        return (
            landing_table.read()
            if landing_table.is_changing()
            else spark.read.parquet(self.trips_path)
        )

    def read_trips(self, spark: SparkSession) -> DataFrame:
        """Read all monthly files, deriving ``source_month`` from the file name if it is missing."""
        return _with_source_month(self.scan_trips(spark))

    def read_month(self, spark: SparkSession, month: str) -> DataFrame:
        """Read one month's raw rows, pruning other months' files, partitions or row groups."""
        suffix = f"{parse_month(month)}.parquet"
        file_names = FileSystemClient(spark).names(self.trips_path)
        month_paths = [
            f"{self.trips_path}/{name}" for name in file_names if name.endswith(suffix)
        ]
        trips_df = (
            _with_source_month(spark.read.parquet(*month_paths))
            if month_paths
            else self.read_trips(spark)
        )
        return trips_df.filter(col(SOURCE_MONTH) == month)

    def read_zones(self, spark: SparkSession) -> DataFrame:
        """Read the zone lookup CSV as string columns named by its header."""
        return read_csv(spark, self.zones_path, multi_line=True)


def _with_source_month(trips_df: DataFrame) -> DataFrame:
    if SOURCE_MONTH in trips_df.columns:
        return trips_df
    month = regexp_extract("_metadata.file_name", rf"({MONTH_PATTERN})\.parquet$", 1)
    return trips_df.withColumn(
        SOURCE_MONTH, when(month == "", "unknown").otherwise(month)
    )
