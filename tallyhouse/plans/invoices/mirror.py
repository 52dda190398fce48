"""A month-partitioned mirror of the live store's invoices.

Incremental merges are cheap and frequent, but detect changes by ``modified_time``, so they miss hard deletes and late
commits outside the lookback window. Reconciliation catches both and, unlike a merge, marks the mirror in sync for reports.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.clock import utc
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import month_label, in_time_range
from tallyhouse.operators.merge import get_high_watermark, upsert
from tallyhouse.operators.reconcile import Reconciliation
from tallyhouse.plans.invoices.current import (
    MIRROR_TABLE,
    STALE_MIRROR_STATE,
    get_latest_versions,
    get_mirror_sync_state,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

CUTOFFS = (utc("2026-06-01"), utc("2026-06-24"))
LOOKBACK = timedelta(days=1)
_REPORT_COLUMNS = [
    "invoice_id",
    "version_no",
    "account_id",
    "partition_month",
    "invoice_date",
    "modified_time",
    "status",
    "total_amount",
    "is_deleted",
]


def _to_mirror_rows(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            "partition_month": month_label("invoice_date"),
            "is_deleted": is_true("is_deleted"),
        }
    )


class InvoiceMirror:
    """Stores the latest version of each invoice with all its columns. Soft-deleted invoices are retained and flagged.

    The ``versions`` arguments are the ``invoice_versions`` rows visible in the live store at the time of the call.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            MIRROR_TABLE, partition_by="partition_month", cluster_by=["account_id"]
        )

    def watermark(self) -> datetime | None:
        """Return the latest ``modified_time``. It is read from the stored rows, so an incomplete merge cannot advance it."""
        return (
            get_high_watermark(self.table.read(), "modified_time")
            if self.table.folders
            else None
        )

    def rebuild(
        self, versions: DataFrame, sync_state: dict = STALE_MIRROR_STATE
    ) -> None:
        """Overwrite the whole mirror in one commit."""
        self.table.replace(get_latest_versions(_to_mirror_rows(versions)), sync_state)

    def merge(self, versions: DataFrame, lookback: timedelta = LOOKBACK) -> None:
        """Upsert the versions modified since the watermark minus ``lookback``, or all versions if the mirror is empty.

        Only new versions are staged by month and merged, so the lookback overlap causes no partition rewrites.
        An invoice whose date changed moves to its new month's partition. A mirror missing a source column is rebuilt.
        """
        source = _to_mirror_rows(versions)
        target = self.table.create_if_absent(source.schema).read()
        if set(source.columns) - set(target.columns):
            self.rebuild(versions)
            return
        watermark = self.watermark()
        recent = source.filter(
            in_time_range("modified_time", watermark and watermark - lookback, None)
        )
        is_already_merged = (recent.invoice_id == target.invoice_id) & (
            recent.version_no <= target.version_no
        )
        staging_table = self.warehouse.table(
            "mirror_invoices_delta", partition_by="partition_month"
        )
        delta = staging_table.replace(
            recent.join(target, is_already_merged, "left_anti")
        )
        upsert(self.table, delta, ["invoice_id"], "version_no", STALE_MIRROR_STATE)

    def reconcile(
        self, versions: DataFrame, sync_state: dict = STALE_MIRROR_STATE
    ) -> DataFrame:
        """Rewrite the partitions that differ from the source, report the repairs per month, then record ``sync_state``.

        Returns every invoice with its ``action``.
        """
        diff = Reconciliation.of(
            self.table, _to_mirror_rows(versions), ["invoice_id"], "version_no"
        )
        diff.settle(
            lambda months: self.warehouse.report(
                "mirror_reconcile", {"months": months}
            ),
            STALE_MIRROR_STATE,
            sync_state,
        )
        return diff.actions().withColumnRenamed("old_partition_month", "old_month")


def rebuild_mirror(spark: SparkSession, source_dir: str, warehouse_dir: str) -> None:
    """Fully refresh the mirror in one commit, equivalent to merging all changes. Later merges resume from this state."""
    sync_state = get_mirror_sync_state(spark, source_dir)
    versions = read_raw(spark, source_dir, "invoice_versions")
    InvoiceMirror(Warehouse(spark, warehouse_dir)).rebuild(versions, sync_state)


def mirror_reconcile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the invoice mirror with the live store and mark it as in sync so reports can read it."""
    sync_state = get_mirror_sync_state(spark, source_dir)
    versions = read_raw(spark, source_dir, "invoice_versions")
    return InvoiceMirror(Warehouse(spark, warehouse_dir)).reconcile(
        versions, sync_state
    )


def invoice_mirror_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
    lookback_days: int = LOOKBACK.days,
    reconcile: bool = True,
) -> DataFrame:
    """Merge the changes up to each cutoff, then the remainder, into the invoice mirror and return its main columns.

    The final ``reconcile`` step scans the whole source. If it is skipped, reports keep reading the version history.
    """
    sync_state = get_mirror_sync_state(spark, source_dir)
    versions = read_raw(spark, source_dir, "invoice_versions")
    mirror = InvoiceMirror(Warehouse(spark, warehouse_dir))
    for cutoff in [*sorted(cutoffs), None]:
        mirror.merge(
            versions.filter(in_time_range("modified_time", None, cutoff)),
            timedelta(days=lookback_days),
        )
    if reconcile:
        mirror.reconcile(versions, sync_state)
    return mirror.table.read().select(*_REPORT_COLUMNS)
