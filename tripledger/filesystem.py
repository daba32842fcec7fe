"""Lightweight metadata operations on any filesystem Spark can read (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripledger.errors import Conflict


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._fs = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(root_path).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded root URI, matching how Spark reports file paths."""
        return self._hadoop_path(self.root).toUri().toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def make(self, name: str) -> str:
        """Create a subdirectory if it is missing, and return its path."""
        self._fs.mkdirs(self._locate(name))
        return self.path(name)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted recursively on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        path = self.make(name)
        try:
            yield path
        finally:
            self._fs.delete(self._locate(name), True)

    def count_numbered(self, name_fn: Callable[[int], str]) -> int:
        """Count entries numbered consecutively from 0, using exponential search to avoid a directory listing."""
        bound = 1
        while self.exists(name_fn(bound - 1)):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda index: not self.exists(name_fn(index)),
        )

    def size_bytes(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to `name`. Raise `Conflict` if `name` exists or the rename fails."""
        target = self._locate(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._locate(staging_name), target
        ):
            raise Conflict(f"{self.path(name)} was written by someone else")

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically by staging and renaming it."""
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)
