"""Path utilities for directory listings and small marker files on any Hadoop-compatible file system."""

import json
from bisect import bisect
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def unique_child(self, prefix: str) -> "StoragePath":
        """Return a child path that is unique across runs and attempts."""
        return self / f"{prefix}{uuid4().hex}"

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    def hadoop(self) -> tuple[Any, Any]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def size(self) -> tuple[int, int]:
        """Return this directory's file count and total size in bytes."""
        file_system, path = self.hadoop()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def partitions(self, column: str) -> dict[str, "StoragePath"]:
        """Return the ``column=value`` subdirectories, keyed by partition value."""
        prefix = f"{column}="
        names = [name for name in self.children() if name.startswith(prefix)]
        return {unquote(name.removeprefix(prefix)): self / name for name in names}

    def publish_as(self, target: "StoragePath") -> None:
        """Publish a completed file or directory by renaming it to ``target``, which must not exist."""
        file_system, path = self.hadoop()
        _, destination = target.hadoop()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise FileExistsError(
                f"cannot publish {target.uri}: another run got there first"
            )

    def read_json(self) -> Any:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        temp_file = StoragePath(self.spark, self.uri.rsplit("/", 1)[0]).unique_child(
            "_draft-"
        )
        file_system, path = temp_file.hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        temp_file.publish_as(self)


@dataclass(frozen=True)
class VersionLog:
    """An append-only log of numbered JSON files, where the highest version is current."""

    folder: StoragePath

    def _entry(self, version: int) -> StoragePath:
        return self.folder / f"{version:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and entry, or ``(0, {})``.

        Versions are contiguous, so a binary search avoids listing the directory.
        """
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        version = (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda v: not self._entry(v).exists(),
            )
            - 1
        )
        return (version, self._entry(version).read_json()) if version else (0, {})

    def add(self, entry: dict, after: int | None = None) -> int:
        """Append an entry. If ``after`` is given, fail if another writer has appended since that version."""
        version = (self.latest()[0] if after is None else after) + 1
        self._entry(version).write_json(entry)
        return version
