"""Incremental sync from the payments database and the web billing provider."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import from_micros, utc
from tallyhouse.functions.logic import decode, is_true
from tallyhouse.functions.money import from_minor_units
from tallyhouse.functions.times import month_label, in_time_range
from tallyhouse.operators.merge import get_high_watermark, upsert
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.payments.orders import (
    ENTITY_NAMES,
    STATUS_NAMES,
    UNKNOWN,
    currency,
    with_id_range,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table, Warehouse

FIRST_WATERMARK = utc("2024-04-10")
LOOKBACK = timedelta(days=2)
SYNC_RUNS = tuple(utc(f"2026-{month:02d}-01T01:00") for month in (4, 5, 6, 7))

CHARGES_FLOOR = utc("2025-01-01")
CHARGE_CUTOFFS = (utc("2026-06-01"),)


def sync_orders(
    target: Table, source: DataFrame, lookback: timedelta = LOOKBACK
) -> None:
    """Upsert the orders updated since the target's watermark minus ``lookback``.

    The lookback catches transactions that committed out of order. The time filter is pushed down to the
    source, which is read exactly once, so this also works with a live table from ``spark.read.jdbc``.
    """
    orders = with_id_range(source)
    state = target.create_if_absent(orders.schema).state
    stored_watermarks = [utc(state["watermark"])] if "watermark" in state else []
    updates = stage(
        orders.filter(
            F.col("updated_at")
            >= max(stored_watermarks, default=FIRST_WATERMARK) - lookback
        )
    )
    if batch_watermark := get_high_watermark(updates, "updated_at"):
        upsert(
            target,
            updates,
            ["id_range", "id"],
            "updated_at",
            {"watermark": max([batch_watermark, *stored_watermarks]).isoformat()},
        )


def sync_orders_mirror(
    warehouse: Warehouse, orders: DataFrame, runs: Sequence[datetime]
) -> Table:
    """Sync the order records visible at each timestamp in ``runs`` and return the mirror table."""
    target = warehouse.table("src_payment_orders", partition_by="id_range")
    for run_time in sorted(runs):
        sync_orders(
            target, orders.filter(F.col("visible_at") < run_time).drop("visible_at")
        )
    return target


def payment_orders_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = SYNC_RUNS,
) -> DataFrame:
    """Sync the payment orders visible at each timestamp in ``runs`` and return the mirror with enums decoded.

    The table stores raw codes, so no reload is needed when the service adds a new one.
    """
    target = sync_orders_mirror(
        Warehouse(spark, warehouse_dir),
        read_raw(spark, source_dir, "payment_orders"),
        runs,
    )
    return target.read().select(
        "id",
        "account_id",
        decode("status", STATUS_NAMES, UNKNOWN).alias("status_name"),
        decode("entity_type", ENTITY_NAMES, UNKNOWN).alias("entity_name"),
        "entity_id",
        "amount",
        currency().alias("currency"),
        "fee_amount",
        "client_fee_amount",
        "created_at",
        "updated_at",
    )


def ingest_charges(target: Table, raw_charges: DataFrame) -> None:
    """Upsert records pulled since each transaction type's watermark, as the provider lists each type separately."""
    charges = raw_charges.withColumn("created_month", month_label("created"))
    watermarks = target.create_if_absent(charges.schema).state.get("watermarks", {})
    if watermarks:
        type_watermark = decode(
            "txn_type",
            {txn_type: utc(timestamp) for txn_type, timestamp in watermarks.items()},
        )
        charges = charges.filter(~is_true(F.col("pulled_at") < type_watermark))
    batch_watermarks = (
        charges.groupBy("txn_type").agg(F.unix_micros(F.max("pulled_at"))).collect()
    )
    new_watermarks = watermarks | {
        txn_type: from_micros(micros).isoformat()
        for txn_type, micros in batch_watermarks
    }
    upsert(
        target,
        charges,
        ["txn_id"],
        version="pulled_at",
        state={"watermarks": new_watermarks},
    )


def _normalise_transactions(latest_records: DataFrame, floor: datetime) -> DataFrame:
    return latest_records.filter(F.col("created") >= floor).select(
        "txn_id",
        "txn_type",
        "customer_id",
        from_minor_units("amount").alias("amount"),
        F.upper("currency").alias("currency"),
        "status",
        "charge_id",
        "created",
    )


def read_web_transactions(
    spark: SparkSession, source_dir: str, floor: datetime = CHARGES_FLOOR
) -> DataFrame:
    """Return the same result as ``web_charges_ingest`` without writing a table, for read-only jobs."""
    raw_charges = read_raw(spark, source_dir, "web_charges")
    return _normalise_transactions(
        first_per_key(raw_charges, ["txn_id"], [F.desc("pulled_at")]), floor
    )


def web_charges_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CHARGE_CUTOFFS,
    floor: datetime = CHARGES_FLOOR,
) -> DataFrame:
    """Ingest the records pulled up to each cutoff, then the rest, and return the latest record per transaction.

    Transactions created before ``floor`` are excluded from the result, and amounts are in major currency units.
    """
    raw_charges = read_raw(spark, source_dir, "web_charges")
    target = Warehouse(spark, warehouse_dir).table(
        "src_web_transactions", partition_by="created_month"
    )
    for cutoff in [*sorted(cutoffs), None]:
        ingest_charges(
            target, raw_charges.filter(in_time_range("pulled_at", None, cutoff))
        )
    return _normalise_transactions(target.read(), floor)
