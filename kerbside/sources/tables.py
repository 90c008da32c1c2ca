"""A job-owned Parquet table that supports full and partition-level overwrites."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources.files import FileSystemClient, safe_join_path
from kerbside.sources.frames import union_all


class ReconciliationError(Exception):
    """Raised when data read back from storage doesn't match its source."""


class Table:
    """A plain Parquet table, readable by ``spark.read.parquet``, with its schema in ``_schema.json``.

    The schema file preserves partition column types and makes empty tables readable. It is written
    after the data, so it also serves as the success marker for ``overwrite``. Concurrent writers
    are not supported.

    Updates are staged in ``<path>.updates``. Superseded data is archived there under ``replaced``,
    unless this instance wrote it. The archive is never read, so it can be expired. Set
    ``arranges=False`` to skip the rebalance shuffle if updates are already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        arranges: bool = True,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self._arranges = arranges
        self._files = FileSystemClient(spark)
        self._schema_file = f"{self.path}/_schema.json"
        self._updates = f"{self.path}.updates"
        self._pending = safe_join_path(self._updates, "pending")
        self._applied = safe_join_path(self._updates, "applied")
        self._own_files: dict[str, list[str]] = {}

    def exists(self) -> bool:
        return self._files.exists(self._schema_file)

    def is_changing(self) -> bool:
        """Return whether an update is committed but not yet fully published."""
        return bool(self._files.names(self._pending))

    def declare(self, schema: StructType) -> Table:
        """Create an empty table with the given schema if it doesn't exist."""
        if not self.exists():
            self._files.create(self._schema_file, schema.json())
        return self

    def read(self) -> DataFrame:
        """Read the current rows. Files are listed only once, so read again after a write.

        A committed update is fully visible even if publishing is in progress or was interrupted.
        """
        return (
            self._read_folders(lambda _: True)
            if self.is_changing()
            else self._read([self.path])
        )

    def read_partitions(self, dates: Iterable[dt.date]) -> DataFrame:
        """Read the given dates of the first partition column, without listing other partitions' files."""
        partition_names = {f"{self.partition_by[0]}={date}" for date in dates}
        return self._read_folders(partition_names.__contains__)

    def overwrite(self, rows: DataFrame) -> Table:
        """Overwrite the table, superseding any pending update. ``rows`` must not read from it."""
        self._check_is_a_table()
        for name in self._files.names(self._pending):
            self._files.move(
                safe_join_path(self._pending, name), safe_join_path(self._applied, name)
            )
        return self._write(rows, "static")

    def overwrite_partitions(self, rows: DataFrame) -> Table:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark stages the output and swaps the partitions in once all tasks succeed. If the driver
        fails during the swap, the write must be retried; ``replace`` needs no retry.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self.recover()
        return self._write(rows, "dynamic")

    def replace(self, rows: DataFrame, name: str | None = None) -> Table:
        """Atomically replace the top-level partitions in ``rows``, or all rows if unpartitioned.

        Data is staged, committed with a marker file, and only then published by renaming
        directories. ``rows`` can therefore read from the table, and a failure at any point leaves
        the change either fully applied or not applied at all.
        """
        self.recover()
        if not self.partition_by:
            self._check_is_a_table()
        staging_id = uuid.uuid4().hex
        staging_table = self._stage(staging_id)
        commit_marker = safe_join_path(self._pending, name or staging_id)
        try:
            staging_table.overwrite(rows)
        except BaseException:
            self._files.discard(staging_table.path)
            raise
        if self.partition_by:
            self.declare(rows.schema)
        self._files.create(commit_marker, staging_id)
        trash_dir = safe_join_path(self._updates, f"superseded-{staging_id}")
        for published_dir in self._publish(staging_id, trash_dir):
            self._own_files[published_dir] = self._files.names(published_dir)
        if name:
            self._files.move(commit_marker, safe_join_path(self._applied, name))
        else:
            self._files.discard(commit_marker)
        self._files.discard(staging_table.path)
        self._files.discard(trash_dir)
        return self

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        name: str | None = None,
        dates: Iterable[dt.date] | None = None,
    ) -> Table:
        """Apply ``transform`` to the existing rows and write the result back with ``replace``.

        ``name`` is an idempotency key: an update that was already applied is skipped, so replaying
        a micro-batch is safe. If ``dates`` is given, ``transform`` receives only those partitions.
        """
        self.recover()
        if name and self._files.exists(safe_join_path(self._applied, name)):
            return self
        existing_df = self.read() if dates is None else self.read_partitions(dates)
        updated_df = transform(existing_df)
        return self.replace(
            self.arranged(updated_df) if self._arranges else updated_df, name
        )

    def recover(self) -> None:
        """Finish publishing any committed update whose writer was interrupted."""
        for name in self._files.names(self._pending):
            self._publish(self._files.read_text(safe_join_path(self._pending, name)))
            self._files.move(
                safe_join_path(self._pending, name), safe_join_path(self._applied, name)
            )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid one small file per task in each partition.

        Adaptive query execution splits large partitions across tasks and coalesces small ones.
        """
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _stage(self, staging_id: str) -> Table:
        return Table(
            self.spark,
            safe_join_path(self._updates, "staged", staging_id),
            self.partition_by,
        )

    def _folders(self) -> dict[str, str]:
        """Return the replaceable directories by name: top-level partitions, or else the table root."""
        if self.partition_by:
            return {
                name: f"{self.path}/{name}" for name in self._files.names(self.path)
            }
        return {"all": self.path} if self._files.exists(self.path) else {}

    def _publish(self, staging_id: str, trash_dir: str | None = None) -> list[str]:
        """Move any remaining staged directories into the table and return their new paths."""
        staged_dirs = self._stage(staging_id)._folders()
        existing_dirs = self._folders()
        archive_dir = safe_join_path(self._updates, "replaced", staging_id)
        target_dirs = []
        for name, staged_dir in staged_dirs.items():
            target_dirs.append(
                target_dir := f"{self.path}/{name}" if self.partition_by else self.path
            )
            if name in existing_dirs:
                can_delete = trash_dir and self._own_files.get(
                    target_dir
                ) == self._files.names(target_dir)
                self._files.move(
                    target_dir, f"{trash_dir if can_delete else archive_dir}/{name}"
                )
            self._files.move(staged_dir, target_dir)
        return target_dirs

    def _read_folders(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        commit_markers = (
            safe_join_path(self._pending, name)
            for name in self._files.names(self._pending)
        )
        dfs, seen = [], set()
        for table in [
            *(self._stage(self._files.read_text(marker)) for marker in commit_markers),
            self,
        ]:
            paths = {
                name: path
                for name, path in table._folders().items()
                if partition_filter(name) and name not in seen
            }
            if paths:
                dfs.append(table._read(list(paths.values())))
                seen |= paths.keys()
        return union_all(dfs) if dfs else self._read([])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._files.read_text(self._schema_file))
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _check_is_a_table(self) -> None:
        partition_patterns = (f"{column}=*" for column in self.partition_by)
        self._files.check_holds_only(self.path, "part-*.parquet", *partition_patterns)

    def _write(self, rows: DataFrame, partitions: str) -> Table:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", partitions
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)
        return self.declare(rows.schema)
