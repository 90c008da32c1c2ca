"""Write-once run snapshots, stored under ``<root>/<job>/<source>/<run_id>/<dataset>``."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import create_small_df
from kerbside.sources.tables import Table

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


class RunExistsError(Exception):
    """Raised when the run ID is already in use. Nothing is modified."""


def new_run_id() -> str:
    """Generate a run ID from the current time, in UTC so that IDs stay ordered across DST changes."""
    return dt.datetime.now(dt.UTC).strftime(RUN_ID_FORMAT)


class Run:
    """A single run attempt. Its datasets should only be consumed once ``is_complete`` is true.

    Writing to a run started by another attempt fails unless ``resume`` is set. A resumed run keeps
    any fully written datasets, so it must be given the same input.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        source: str,
        run_id: str,
        resume: bool = False,
    ) -> None:
        self.spark = spark
        self.source = source
        self.run_id = run_id
        self.path = safe_join_path(job_dir, source, run_id)
        self._is_ours = resume
        self._files = FileSystemClient(spark)
        self._complete_file = f"{self.path}/_COMPLETE.json"

    def is_complete(self) -> bool:
        return self._files.exists(self._complete_file)

    def check_writable(self) -> None:
        """Raise ``RunExistsError`` if the run isn't writable, to fail fast before expensive work."""
        if self.is_complete():
            raise RunExistsError(f"{self.path} is complete and is never rewritten")
        if not self._is_ours and self._files.exists(self.path):
            raise RunExistsError(
                f"{self.path} was started before; resume it or take a new run id"
            )

    def write(
        self, dataset: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a dataset, unless a previous attempt at this run already wrote it in full."""
        self._claim()
        table = Table(self.spark, safe_join_path(self.path, dataset), partition_by)
        if not table.exists():
            table.overwrite(df)

    def finish(self, summary: Mapping | None = None) -> None:
        """Mark the run complete, storing a small summary in the completion marker."""
        self._claim()
        self._files.create(self._complete_file, json.dumps(summary or {}, indent=2))

    def summary(self) -> dict:
        return json.loads(self._files.read_text(self._complete_file))

    def datasets(self) -> list[str]:
        """Return the names of the fully written datasets."""
        return [
            name for name in self._files.names(self.path) if self._table(name).exists()
        ]

    def read(self, dataset: str) -> DataFrame:
        return self._table(dataset).read()

    def _claim(self) -> None:
        self.check_writable()
        if not self._is_ours:
            self._files.create(f"{self.path}/_STARTED")
            self._is_ours = True

    def _table(self, dataset: str) -> Table:
        return Table(self.spark, safe_join_path(self.path, dataset))


class RunStore:
    """Access to all runs of a job. The directory layout is the only source of truth."""

    def __init__(self, spark: SparkSession, root: str, job: str) -> None:
        self.spark = spark
        self.path = safe_join_path(root, job)
        self._files = FileSystemClient(spark)

    def run(self, source: str, run_id: str | None = None, resume: bool = False) -> Run:
        """Return the run with this ID, or a new one with a timestamp ID. Nothing is written yet."""
        return Run(self.spark, self.path, source, run_id or new_run_id(), resume)

    def complete_runs(self, source: str) -> list[Run]:
        """Return the source's completed runs, oldest first."""
        runs = (
            self.run(source, name)
            for name in self._files.names(safe_join_path(self.path, source))
        )
        return [run for run in runs if run.is_complete()]

    def latest(self, source: str) -> Run | None:
        runs = self.complete_runs(source)
        return runs[-1] if runs else None

    def history(self) -> DataFrame:
        """Return one row per completed run and dataset, with the ``row_count`` read from storage.

        All datasets are counted in a single scan that reads no data columns.
        """
        dataset_rows, dataset_paths = [], []
        for source in self._files.names(self.path):
            runs = self.complete_runs(source)
            for run in runs:
                for dataset in run.datasets():
                    dataset_rows.append((source, run.run_id, dataset, run is runs[-1]))
                    dataset_paths.append(safe_join_path(run.path, dataset))
        join_keys = ["source", "run_id", "dataset"]
        datasets_df = create_small_df(
            self.spark,
            dataset_rows,
            "source string, run_id string, dataset string, is_latest boolean",
        )
        reader = self.spark.read.schema("unread int").option(
            "recursiveFileLookup", True
        )
        # Capture source, run ID and dataset: the last three non-partition directories in the path.
        path_pattern = r"([^/=]+)/([^/=]+)/([^/=]+)/(?:[^/]+=[^/]*/)*[^/]+$"
        counts_df = (
            reader.parquet(*dataset_paths)
            .groupBy(col("_metadata.file_path").alias("file"))
            .count()
            .groupBy(
                *(
                    regexp_extract("file", path_pattern, i).alias(key)
                    for i, key in enumerate(join_keys, 1)
                )
            )
            .agg(F.sum("count").alias("row_count"))
        )
        return datasets_df.join(counts_df, join_keys, "left").select(
            *join_keys, coalesce("row_count", lit(0)).alias("row_count"), "is_latest"
        )
