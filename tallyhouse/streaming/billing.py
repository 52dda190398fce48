"""Maintain the current state of payment orders from an out-of-order change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.merge import upsert
from tallyhouse.plans.payments.orders import with_id_range
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import StreamReplay
from tallyhouse.streaming.sinks import build_table_writer

ORDERS_TABLE = "stream_payment_orders"


def stream_payment_orders(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts each order's latest state and ignores stale, late-arriving updates."""
    orders = warehouse.table(ORDERS_TABLE, partition_by="id_range")
    merge_keys = ["id_range", "id"]

    def upsert_batch(batch: DataFrame, state: dict) -> None:
        upsert(orders, batch, merge_keys, "updated_at", state)

    return build_table_writer(with_id_range(changes), orders, upsert_batch)


def stream_payment_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay payment order changes as a stream, upsert them into the orders table, and return the current orders."""
    changes = read_raw(spark, source_dir, "payment_orders")
    warehouse = Warehouse(spark, warehouse_dir)
    replay = StreamReplay(changes, "visible_at", warehouse, ORDERS_TABLE)
    replay.run(lambda: stream_payment_orders(replay.stream(), warehouse))
    amount_cols = ["amount", "currency_code", "fee_amount", "client_fee_amount"]
    return (
        warehouse.table(ORDERS_TABLE)
        .read()
        .select("id", "account_id", "status", "entity_type", *amount_cols, "updated_at")
    )
