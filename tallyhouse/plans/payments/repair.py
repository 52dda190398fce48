"""Reconcile the payment orders mirror to apply changes missed by the incremental sync.

An update that arrives after the lookback window stays behind the watermark permanently, so the mirror would show a
succeeded payment as still processing, or omit it entirely. The sync also does not detect hard deletes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import utc
from tallyhouse.functions.logic import decode, is_true
from tallyhouse.operators.reconcile import Reconciliation
from tallyhouse.plans.payments.orders import (
    STATUS_NAMES,
    UNKNOWN,
    currency,
    with_id_range,
)
from tallyhouse.plans.payments.sync import (
    FIRST_WATERMARK,
    LOOKBACK,
    SYNC_RUNS,
    sync_orders_mirror,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse


def _select_order_details(orders: DataFrame, name: str) -> DataFrame:
    status = decode("status", STATUS_NAMES, UNKNOWN).alias("status_name")
    return orders.select(
        "id",
        F.struct("account_id", "amount", currency().alias("currency"), status).alias(
            name
        ),
    )


def _coalesce_new_old(name: str) -> Column:
    return F.coalesce(f"new.{name}", f"old.{name}").alias(name)


def reconcile_orders(
    warehouse: Warehouse, mirror: Table, source: DataFrame
) -> DataFrame:
    """Make the mirror exactly match the latest record of each order in ``source``, and return the repaired orders.

    Only ID ranges with mismatched digests are rewritten, and the watermark is unchanged. ``was_missed`` is true for
    repairs that the next sync would not have applied; the rest were simply not synced yet.
    """
    reconciliation = Reconciliation.of(
        mirror, with_id_range(source), ["id"], "updated_at"
    )
    before = _select_order_details(mirror.read(reconciliation.differing), "old")
    reconciliation.settle(
        lambda id_ranges: warehouse.report(
            "payment_orders_reconcile", {"id_ranges": id_ranges}
        )
    )
    after = _select_order_details(mirror.read(reconciliation.differing), "new")

    watermark = (
        utc(mirror.state["watermark"])
        if "watermark" in mirror.state
        else FIRST_WATERMARK
    )
    repairs = (
        reconciliation.changes().join(before, "id", "left").join(after, "id", "left")
    )
    return repairs.select(
        "id",
        "action",
        *map(_coalesce_new_old, ("account_id", "amount", "currency")),
        F.col("old.status_name").alias("old_status_name"),
        "new.status_name",
        "old_updated_at",
        "updated_at",
        (~is_true(F.col("updated_at") >= watermark - LOOKBACK)).alias("was_missed"),
    )


def payment_orders_reconcile(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = SYNC_RUNS,
) -> DataFrame:
    """Reconcile the payment orders mirror with the source database and return the repaired orders.

    The mirror is first synced at each timestamp in ``runs``; pass an empty sequence to skip syncing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_raw(spark, source_dir, "payment_orders")
    return reconcile_orders(
        warehouse,
        sync_orders_mirror(warehouse, orders, runs),
        orders.drop("visible_at"),
    )
