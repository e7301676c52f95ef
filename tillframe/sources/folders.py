"""File utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper that resolves all paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self._root = os.fspath(root)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str, pattern: str = "*") -> list[str]:
        statuses = self._files.globStatus(self._path(f"{folder}/{pattern}")) or []
        return [status.getPath().getName() for status in statuses]

    def data_files(self, folder: str) -> dict[str, int]:
        """Return Parquet file sizes in ``folder`` and its partitions, keyed by relative path."""
        sizes = {}
        for depth, pattern in enumerate(("part-*", "*=*/part-*"), 1):
            for status in (
                self._files.globStatus(self._path(f"{folder}/{pattern}")) or []
            ):
                sizes["/".join(status.getPath().toString().split("/")[-depth:])] = (
                    status.getLen()
                )
        return sizes

    def read(self, path: str) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, path: str, new_path: str) -> None:
        """Rename a file or folder if it exists. Never overwrites the destination."""
        source = self._path(path)
        destination = self._path(new_path)
        if self._files.exists(source):
            self._files.mkdirs(destination.getParent())
            if self._files.exists(destination) or not self._files.rename(
                source, destination
            ):
                raise OSError(f"cannot move {source} to {destination}")

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")
