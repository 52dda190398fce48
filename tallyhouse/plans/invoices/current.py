"""Current state of invoices in the live store, and column expressions shared by invoice reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode, is_true
from tallyhouse.functions.times import DAY, elapsed, add_days
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.session import configure_session
from tallyhouse.sources.raw import read_raw, fingerprint_source
from tallyhouse.sources.warehouse import Warehouse

MIRROR_TABLE = "mirror_invoices"
STALE_MIRROR_STATE = {"caught_up_with": None}
PAID_STATUSES = ["Paid", "PaidByCard"]
UNPAID_STATUS = "NotPaid"
DEFAULT_CURRENCY = "USD"
MAX_PLAUSIBLE_DELAY_DAYS = 365

# Fallback send method by mail status, for invoices saved before the method was recorded.
METHOD_BY_MAIL_STATUS = {"Sent": "Email", "Opened": "Email", "MarkedAsSent": "Manual"}


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each invoice, including deleted invoices."""
    return first_per_key(versions, ["invoice_id"], [F.desc("version_no")])


def get_mirror_sync_state(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Return the table state that marks the mirror as in sync with the live store's current files."""
    return {"caught_up_with": fingerprint_source(spark, source_dir, "invoice_versions")}


def read_live_invoices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the latest version of each invoice, excluding deleted invoices.

    Uses the warehouse mirror if it is marked as in sync with the live store; otherwise deduplicates the version history.
    """
    if (
        warehouse_dir
        and (
            mirror := Warehouse(configure_session(spark), warehouse_dir).table(
                MIRROR_TABLE
            )
        ).exists
    ):
        if mirror.state.items() >= get_mirror_sync_state(spark, source_dir).items():
            return mirror.read().filter(~F.col("is_deleted")).drop("partition_month")
    return get_latest_versions(read_raw(spark, source_dir, "invoice_versions")).filter(
        ~is_true("is_deleted")
    )


def with_currency(df: DataFrame, export: Export) -> DataFrame:
    """Add ``currency`` from the row's ``currency_code``, falling back to the account's currency, then the default."""
    accounts = export.accounts().select(
        "account_id", F.col("currency_code").alias("currency")
    )
    # Most accounts use the default currency, so excluding them shrinks the join without changing the result.
    joined = join_dimension(
        df, accounts.filter(F.col("currency") != DEFAULT_CURRENCY), "account_id"
    )
    return joined.withColumn(
        "currency", F.coalesce("currency_code", "currency", F.lit(DEFAULT_CURRENCY))
    )


def is_paid() -> Column:
    return F.col("status").isin(PAID_STATUSES)


def is_unpaid() -> Column:
    return F.col("status") == UNPAID_STATUS


def is_overdue(as_of: datetime) -> Column:
    """Return whether an invoice is unpaid and past due. An invoice with no date or payment terms is never overdue."""
    return is_unpaid() & is_true(add_days("invoice_date", "due_days") < as_of)


def sent_method() -> Column:
    """Return how the invoice was sent, or null if there is no record of it being sent."""
    return F.coalesce("sent_method", decode("mail_status", METHOD_BY_MAIL_STATUS))


def payment_delay() -> Column:
    """Return the days from invoice date to payment, or null if the invoice is not paid or the delay is implausible."""
    delay_days = elapsed(
        "invoice_date", F.coalesce("paid_date", "marked_paid_date"), DAY
    )
    return F.when(
        is_paid() & delay_days.between(0, MAX_PLAUSIBLE_DELAY_DAYS), delay_days
    )
