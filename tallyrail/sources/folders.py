"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _path_class(context: SparkContext):
    return _java_class(context, "org.apache.hadoop.fs.Path")


@dataclass(frozen=True)
class Folder:
    """A path or URI with the basic file system operations that the jobs need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parts(self) -> list[str]:
        """The path components."""
        return self.path.rstrip("/").split("/")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.parts[-1]

    @property
    def qualified(self) -> str:
        """The fully qualified URI, for use where a relative path would resolve incorrectly."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this directory that match the pattern, sorted by path."""
        file_system, path = (self / pattern).hadoop()
        if (statuses := file_system.globStatus(path)) is None:
            return []
        # Fetch all paths as one string to avoid a JVM round trip per path.
        context = self.spark.sparkContext
        paths = _java_class(context, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            _java_class(context, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [
            Folder(self.spark, entry)
            for entry in sorted(joined_paths.split("\0"))
            if entry
        ]

    def move_to(self, target: Folder) -> None:
        """Move this file or directory with a single rename. Raise if the target exists."""
        file_system, source = self.hadoop()
        destination = _path_class(self.spark.sparkContext)(target.path)
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make(self) -> None:
        """Create this directory if it does not exist."""
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def date_files_in_order(self, mtime_ms: int) -> int:
        """Set increasing mtimes on the Parquet files from ``mtime_ms``; return the next value."""
        for file in self.glob("*.parquet"):
            file_system, path = file.hadoop()
            file_system.setTimes(path, mtime_ms, -1)
            mtime_ms += 1
        return mtime_ms

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = _path_class(self.spark.sparkContext)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A randomly named temporary directory. The library never deletes any other directory.

    It is deleted when the ``with`` block exits, or at application exit if used without one.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.folder = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = self.folder.hadoop()
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
