"""Directory operations via the Hadoop FileSystem API, using Spark's URI schemes and credentials."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage that may not exist yet. For use on the driver only."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def create_temporary(self, scope: ExitStack | None = None) -> Folder:
        """Create a new directory, deleted when ``scope`` closes (default: on application exit)."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        if scope is None:
            self._fs.deleteOnExit(self._path)
        else:
            scope.callback(self._fs.delete, self._path, True)
        return self

    def file_names(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def folder_names(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._fs.create(self._path.suffix(f"/{name}"), False).close()

    def move_to(self, target: Folder) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _entries(self) -> Sequence:
        return self._fs.listStatus(self._path) if self.exists() else []
