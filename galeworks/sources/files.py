"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it does not exist, including missing parents."""
        self._system.mkdirs(self._new_path(self / subfolder))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists as a file or folder."""
        return self._system.exists(self._new_path(self / name))

    def holds_file(self, name: str) -> bool:
        """Return whether ``name`` exists as a regular file."""
        return self._system.isFile(self._new_path(self / name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.holds(subfolder):
            return []
        statuses = self._system.listStatus(self._new_path(self / subfolder))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._system.getContentSummary(self._new_path(self / name)).getLength()

    def date_in_order(self, subfolder: str) -> None:
        """Set increasing modification times in file name order, since streams order files by them."""
        names = self.names(subfolder)
        for mtime_ms, name in enumerate(
            names, time.time_ns() // 1_000_000 - len(names)
        ):
            self._system.setTimes(
                self._new_path(self / f"{subfolder}/{name}"), mtime_ms, -1
            )

    def reveal(self, staging_path: str, name: str) -> None:
        """Commit staged output by atomically renaming it to ``name``; fail if ``name`` exists."""
        if self.holds(name):
            raise FileExistsError(f"another writer has made {self / name}")
        if not self._system.rename(
            self._new_path(self / staging_path), self._new_path(self / name)
        ):
            raise OSError(f"could not rename {self / staging_path} to {name}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._new_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def put_json(self, name: str, value: Any) -> None:
        """Create a small JSON file non-atomically. Use only for paths that have no readers yet."""
        stream = self._system.create(self._new_path(self / name), False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Create a small JSON file atomically."""
        staging_path = posixpath.join(posixpath.dirname(name), staging_name())
        self.put_json(staging_path, value)
        self.reveal(staging_path, name)

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the value saved under ``name``, computing and saving it first if it is missing."""
        if self.holds(name):
            return self.read_json(name)
        value = compute()
        self.write_json(name, value)
        return value


def staging_name() -> str:
    """Return a unique staging name that Spark's readers ignore."""
    return f"_staging-{uuid.uuid4().hex}"
