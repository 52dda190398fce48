"""Data retention: expire old date partitions, then vacuum unreferenced files."""

from datetime import date, timedelta

from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.warehouse import Table

RETENTION_DAYS = 90
GRACE_PERIOD = timedelta(days=1)


def apply_retention(
    table: Table,
    today: date,
    retention_days: int | None = RETENTION_DAYS,
    grace: timedelta = GRACE_PERIOD,
) -> dict:
    """Expire a table's old date partitions and delete directories that have been unreferenced for at least ``grace``.

    If ``retention_days`` is None, nothing expires and the table need not be date-partitioned. The grace period of an
    expired or superseded directory starts with the run that first detects it, and that date is committed before any
    deletion. In-flight queries therefore have time to finish, the next run completes an interrupted one, and reruns
    are idempotent.

    Only directories written by this process are deleted, never paths that were merely discovered. Those from earlier
    runs are reported in ``left_for_operator``, with their total size in ``bytes_left``, for storage-level cleanup.
    """
    initial_partitions = set(table.folders)
    if retention_days is not None:
        table.expire(before=(today - timedelta(days=retention_days)).isoformat())
    previous_tombstones = table.state.get("withdrawn", {})
    tombstones = {
        folder: previous_tombstones.get(folder, today.isoformat())
        for folder in table.superseded()
    }
    if tombstones != previous_tombstones:
        table.record({"withdrawn": tombstones})

    eligible_folders = [
        folder
        for folder, since in tombstones.items()
        if today - date.fromisoformat(since) >= grace
    ]
    deleted_sizes = {
        folder: size
        for folder in eligible_folders
        if (size := table.remove_if_own(folder))
    }
    skipped_folders = [
        folder for folder in eligible_folders if folder not in deleted_sizes
    ]
    return {
        "dropped": sorted(initial_partitions - set(table.folders)),
        "files_freed": sum(num_files for num_files, _ in deleted_sizes.values()),
        "bytes_freed": sum(num_bytes for _, num_bytes in deleted_sizes.values()),
        "left_for_operator": skipped_folders,
        "bytes_left": sum(
            StoragePath(table.folder.spark, folder).size()[1]
            for folder in skipped_folders
        ),
    }
