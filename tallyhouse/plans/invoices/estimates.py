"""Reports on estimates in the live store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.money import total
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import with_currency
from tallyhouse.plans.invoices.reports import compute_headline_metrics
from tallyhouse.sources.raw import read_raw

OPEN_STATUSES = ["Draft", "Sent", "Approved"]
CLOSED_STATUSES = ["Canceled", "Done"]


def read_live_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest version of each estimate, excluding deleted estimates."""
    versions = read_raw(spark, source_dir, "estimate_versions")
    return first_per_key(versions, ["estimate_id"], [F.desc("version_no")]).filter(
        ~is_true("is_deleted")
    )


def estimate_headline_stats(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 90,
) -> DataFrame:
    """Summarize each account's recent estimates across all statuses: count, raw value, clients and main currency."""
    accounts = Export.open(spark, source_dir, warehouse_dir).accounts()
    metrics = compute_headline_metrics(
        accounts,
        read_live_estimates(spark, source_dir),
        as_of - timedelta(days=days),
        as_of,
    )
    return metrics.withColumnsRenamed(
        {"documents": "estimates", "amount": "total_value"}
    )


def estimate_status_balances(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count and sum estimates by account, currency and bucket (total, open and each known status)."""
    status = F.col("status")
    status_totals = (
        read_live_estimates(spark, source_dir)
        .groupBy("account_id", "currency_code", "status")
        .agg(
            F.count("*").alias("estimates"), total("total_amount").alias("total_amount")
        )
    )
    is_known = status.isin(OPEN_STATUSES + CLOSED_STATUSES)
    buckets = F.array(
        F.lit("total"),
        F.when(status.isin(OPEN_STATUSES), "open"),
        F.when(is_known, F.lower(status)),
    )
    return (
        with_currency(status_totals, Export.open(spark, source_dir, warehouse_dir))
        .withColumn("bucket", F.explode(F.array_compact(buckets)))
        .groupBy("account_id", "bucket", "currency")
        .agg(
            F.sum("estimates").alias("estimates"),
            total("total_amount").alias("total_amount"),
        )
    )
