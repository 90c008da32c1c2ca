"""Marker files and directory listings, using the same Hadoop FileSystem API as Spark."""

from __future__ import annotations

import re
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class ForeignFilesError(Exception):
    """Raised when a path to be overwritten contains unexpected files. Nothing is modified."""


def safe_join_path(base_dir: str, *segments: str) -> str:
    """Join path segments onto a base directory, rejecting any that could allow path traversal."""
    for segment in segments:
        if not _SAFE_NAME_PATTERN.fullmatch(segment):
            raise ValueError(f"{segment!r} is not a plain folder name")
    return "/".join([str(base_dir).rstrip("/"), *segments])


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding markers and hidden files. Empty if the path is missing."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def check_holds_only(self, path: str, *patterns: str) -> None:
        """Raise ``ForeignFilesError`` unless every visible entry matches a glob pattern.

        Spark's overwrite mode deletes everything at the target, so a mistyped path would cause
        data loss.
        """
        for name in self.names(path):
            if not any(fnmatchcase(name, pattern) for pattern in patterns):
                raise ForeignFilesError(
                    f"{path} holds {name}, which is not this job's to replace"
                )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        parent_dir, file_name = path.rsplit("/", 1)
        temp_path = f"{parent_dir}/.{file_name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        fs, hadoop_path = self._resolve(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._hadoop_path(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def discard(self, temp_path: str) -> None:
        """Recursively delete a temporary path. Only use this on paths the caller just created."""
        fs, hadoop_path = self._resolve(temp_path)
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
