"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept there outlives the executor that wrote it. A job removes its own intermediate rows
and leaves only what the DataFrame that it returns still reads, so the folder may have an expiry
rule. No table depends on it. A session without the setting works below its warehouse folder. On a
cluster that must then be shared, which Spark's default ``spark-warehouse`` is not.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import FileSystemClient, safe_join_path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return safe_join_path(_get_scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and return it with its lineage truncated.

    Writing Parquet gives downstream plans accurate size statistics. ``DataFrame.checkpoint``
    instead propagates the original plan's estimate, which grows without bound in a loop. The files
    are not deleted: use this for data a result reads, and ``CheckpointWorkspace`` for earlier steps.
    """
    return _read_checkpoint(rows, new_scratch_path(rows.sparkSession, "step"))


class CheckpointWorkspace:
    """Context manager for temporary checkpoints, which are deleted on release or on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> CheckpointWorkspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(df for df, _ in self._own_folders))

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Checkpoint a DataFrame, then release the previous checkpoint passed as ``replacing``."""
        checkpoint_path = new_scratch_path(self._spark, "step")
        try:
            checkpoint_df = _read_checkpoint(rows, checkpoint_path)
        except BaseException:
            FileSystemClient(self._spark).discard(checkpoint_path)
            raise
        self._own_folders.append((checkpoint_df, checkpoint_path))
        self.release(replacing)
        return checkpoint_df

    def release(self, *checkpoint_dfs: DataFrame | None) -> None:
        """Delete checkpoints returned by ``store``. Any other DataFrame is ignored."""
        for checkpoint_df in checkpoint_dfs:
            for checkpoint_path in self._forget(checkpoint_df):
                FileSystemClient(self._spark).discard(checkpoint_path)

    def keep(self, checkpoint_df: DataFrame) -> DataFrame:
        """Exclude a checkpoint from cleanup so that a result can still read it after exit."""
        self._forget(checkpoint_df)
        return checkpoint_df

    def _forget(self, checkpoint_df: DataFrame | None) -> list[str]:
        paths = [path for df, path in self._own_folders if df is checkpoint_df]
        self._own_folders = [
            entry for entry in self._own_folders if entry[0] is not checkpoint_df
        ]
        return paths


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint that is deleted on exit, even if an exception is raised.

    Use this for input-sized data that several actions read. Trips stored as Parquet take a quarter
    of the space they take in Spark's cache, and survive executor loss.
    """
    with CheckpointWorkspace(rows.sparkSession) as workspace:
        yield workspace.store(rows)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        FileSystemClient(spark).discard(temp_dir)


def _read_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or safe_join_path(spark.conf.get("spark.sql.warehouse.dir"), "kerbside-scratch")
    )
