"""Readers and enum code mappings for card payment orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.raw import read_raw

SUCCEEDED, FAILED = 3, 4
INVOICE, PAYMENT_REQUEST = 1, 2

# Enum values defined by the payment service.
STATUS_NAMES = {
    1: "NotStarted",
    2: "IsProcessing",
    SUCCEEDED: "Succeeded",
    FAILED: "Failed",
}
ENTITY_NAMES = {INVOICE: "Invoice", PAYMENT_REQUEST: "PaymentRequest"}
CURRENCIES = {0: "USD", 1: "EUR", 2: "GBP", 3: "CAD", 4: "AUD"}
UNKNOWN = "Unknown"

IDS_PER_RANGE = 1 << 20
ID_RANGES = 4096


def with_id_range(orders: DataFrame) -> DataFrame:
    """Add the ``id_range`` partition column. IDs increase over time, so recent changes touch few partitions."""
    return orders.withColumn(
        "id_range", F.expr(f"pmod(id DIV {IDS_PER_RANGE}, {ID_RANGES})")
    )


def currency() -> Column:
    return decode("currency_code", CURRENCIES, UNKNOWN)


def read_latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest record for each order, including late-arriving updates, with ``currency`` decoded."""
    orders = read_raw(spark, source_dir, "payment_orders")
    return first_per_key(orders, ["id"], [F.desc("updated_at")]).withColumn(
        "currency", currency()
    )


def read_succeeded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the orders whose latest status is ``SUCCEEDED``."""
    return read_latest_orders(spark, source_dir).filter(F.col("status") == SUCCEEDED)
