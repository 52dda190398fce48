"""Transactional tables on plain Parquet.

Overwriting a Parquet directory deletes the old data before the new data is committed. Instead, every write
goes to a new directory, and a small journal entry then lists the directories that make up the table. The
entry also stores job state, such as a watermark, so data and state are committed atomically. Writes never
delete files; ``sources.retention`` vacuums those that a table no longer references.
"""

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.paths import VersionLog, StoragePath
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_WRITE_ID_COLUMN = "write_id"
_UNPARTITIONED = ""

# Directories written by this process, which are the only ones it may delete.
_scratch_roots: dict[str, StoragePath] = {}


class Table:
    """A single-writer table with optimistic concurrency control: a conflicting commit fails.

    ``partition_by`` is a non-null column whose values, as strings, identify partitions.
    ``cluster_by`` sorts rows within files so that filters on those columns skip row groups.
    ``rebalance`` shuffles each write so that small partitions get one file and skewed ones are split across tasks;
    disable it when writes touch only one or two partitions.
    """

    def __init__(
        self,
        folder: StoragePath,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.folder = folder
        self._journal = VersionLog(folder / "_journal")
        self.version, self._head = self._journal.latest()
        self.partition_by = partition_by or self._head.get("partition_by")
        self._cluster_by = cluster_by
        self._rebalance = rebalance

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def state(self) -> dict:
        """The job state stored with the table's commits."""
        return self._head.get("state", {})

    @property
    def folders(self) -> dict[str, list[str]]:
        """The active directories of each partition, relative to the table root."""
        return self._head.get("folders", {})

    @property
    def last_write(self) -> str | None:
        """The ID of the latest write, which changes whenever data is written."""
        return self._head.get("last_write")

    def record(self, state: dict) -> None:
        """Commit a state update without changing any data."""
        self._commit(self._head["schema"], self.folders, self.last_write, state)

    def create_if_absent(self, schema: StructType) -> "Table":
        if not self.exists:
            self._commit(schema.jsonValue(), {}, None)
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        selected_partitions = self.folders if partitions is None else partitions
        return self._scan(
            [
                folder
                for value in selected_partitions
                for folder in self.folders.get(value, [])
            ]
        )

    @property
    def last_written_partitions(self) -> dict[str, str]:
        """The active directories added by the latest write, keyed by partition value."""
        latest_folders = {value: folders[-1] for value, folders in self.folders.items()}
        return {
            value: folder
            for value, folder in latest_folders.items()
            if folder.startswith(self._head["last_write"])
        }

    def read_last_write(self) -> DataFrame:
        return self._scan(list(self.last_written_partitions.values()))

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        state: dict | None = None,
    ) -> None:
        """Drop the ``replacing`` partitions, append ``rows`` and update the state in a single commit."""
        target = self.folder.unique_child(f"{_WRITE_ID_COLUMN}=w")
        folders = {
            value: paths
            for value, paths in self.folders.items()
            if value not in replacing
        }
        for value, path in self._write_files(rows, target).items():
            folders[value] = [*folders.get(value, []), path]
            _scratch_roots[(self.folder / path).uri] = self.folder / path
        self._commit(rows.schema.jsonValue(), folders, target.name, state)

    def replace(self, rows: DataFrame, state: dict | None = None) -> DataFrame:
        """Overwrite the table and return its new contents. Readers see the old data until the commit."""
        self.write(rows, self.folders, state)
        return self.read()

    def compact(
        self,
        most_folders: int = 50,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact partitions with more than ``most_folders`` directories, applying ``transform`` if given."""
        if fragmented := [
            value
            for value, folders in self.folders.items()
            if len(folders) > most_folders
        ]:
            df = self.read(fragmented)
            self.write(transform(df) if transform else df, replacing=fragmented)

    def expire(self, before: str) -> None:
        """Drop partitions whose value sorts before ``before``. This is a metadata-only operation."""
        retained = {
            value: paths for value, paths in self.folders.items() if value >= before
        }
        if retained != self.folders:
            self._commit(self._head["schema"], retained, self.last_write)

    def _folders_on_disk(self) -> list[str]:
        writes = self.folder.partitions(_WRITE_ID_COLUMN).values()
        if not self.partition_by:
            return [write.name for write in writes]
        return [
            f"{write.name}/{path.name}"
            for write in writes
            for path in write.partitions(self.partition_by).values()
        ]

    def read_all_files(self) -> DataFrame:
        """Read every data file in storage, including unreferenced ones, for auditing."""
        return self._scan(self._folders_on_disk())

    def superseded(self) -> list[str]:
        """List the URIs of unreferenced directories left by overwritten, expired or uncommitted writes."""
        active_folders = {
            folder for folders in self.folders.values() for folder in folders
        }
        return [
            (self.folder / folder).uri
            for folder in self._folders_on_disk()
            if folder not in active_folders
        ]

    def remove_if_own(self, uri: str) -> tuple[int, int] | None:
        """Delete a superseded directory if this process wrote it, and return its file count and size in bytes."""
        if self._journal.latest()[0] != self.version:
            raise FileExistsError(f"{self.folder.uri} has changed since it was opened")
        relative_path = uri.removeprefix((self.folder / "").uri)
        is_active = any(relative_path in folders for folders in self.folders.values())
        if uri not in _scratch_roots or relative_path == uri or is_active:
            return None
        size, (file_system, path) = (
            _scratch_roots[uri].size(),
            _scratch_roots[uri].hadoop(),
        )
        file_system.delete(path, True)
        del _scratch_roots[uri]
        return size

    def _write_files(self, rows: DataFrame, target: StoragePath) -> dict[str, str]:
        partition_col = self.partition_by
        if not partition_col:
            clustered = (
                rows.sortWithinPartitions(*self._cluster_by)
                if self._cluster_by
                else rows
            )
            clustered.write.parquet(target.uri)
            return {_UNPARTITIONED: target.name}
        rebalanced = rows.hint("rebalance", partition_col) if self._rebalance else rows
        rebalanced.sortWithinPartitions(
            partition_col, *self._cluster_by
        ).write.partitionBy(partition_col).parquet(target.uri)
        return {
            value: f"{target.name}/{path.name}"
            for value, path in target.partitions(partition_col).items()
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.folder.uri}")
        spark = self.folder.spark
        schema = StructType.fromJson(self._head["schema"])
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        # Read all files with the latest schema, so columns added later are null in older rows.
        reader = spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(
            *((self.folder / folder).uri for folder in folders)
        ).select(*schema.names)

    def _commit(
        self,
        schema: dict,
        folders: dict,
        last_write: str | None,
        state: dict | None = None,
    ) -> None:
        head = {
            "schema": schema,
            "partition_by": self.partition_by,
            "folders": folders,
            "last_write": last_write,
            "state": self.state | (state or {}),
        }
        self.version = self._journal.add(head, after=self.version)
        self._head = head


class Warehouse:
    """The root directory for job tables, file deliveries and run reports.

    Without a ``root``, a new scratch directory is used, so the job starts with no existing state.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            StoragePath(spark, root) if root else new_scratch_path(spark, "warehouse")
        )

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> Table:
        """Open the named table at its latest version. The table does not have to exist yet."""
        return Table(self.root / name, partition_by, cluster_by, rebalance)

    def deliver(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to write files for external consumers to a new directory, and return its path."""
        folder = self.root / "files" / name
        target = folder.unique_child("run-")
        write_fn(target.uri)
        VersionLog(folder / "_journal").add({"folder": target.name})
        return target.uri

    def delivered(self, name: str) -> str | None:
        """Return the path of the latest completed delivery, or None."""
        folder = self.root / "files" / name
        _, entry = VersionLog(folder / "_journal").latest()
        return (folder / entry["folder"]).uri if entry else None

    def report(self, name: str, metrics: dict) -> None:
        """Log a run's metrics and save them as JSON under ``reports/<name>``."""
        log.info("%s: %s", name, metrics)
        VersionLog(self.root / "reports" / name).add(metrics)

    def last_report(self, name: str) -> dict:
        return VersionLog(self.root / "reports" / name).latest()[1]
