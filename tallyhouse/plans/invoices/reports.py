"""Invoice reports on billed, collected and outstanding amounts per account."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions.logic import first_matching_label, share_of_group
from tallyhouse.functions.money import TOTAL_TYPE, array_sum, total
from tallyhouse.functions.times import month_start, in_time_range
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_non_null, collect_ordered_list
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import (
    is_overdue,
    is_paid,
    is_unpaid,
    read_live_invoices,
    sent_method,
    with_currency,
)
from tallyhouse.plans.payments.orders import PAYMENT_REQUEST, read_succeeded_orders

HISTORY_START = utc("2025-01-01")
STATEMENT_START = utc("2025-07-15")
STATEMENT_END = utc("2026-06-20")


def _read_invoices_with_currency(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return with_currency(
        read_live_invoices(spark, source_dir, warehouse_dir),
        Export.open(spark, source_dir, warehouse_dir),
    )


def invoice_balances(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return billed, paid and due amounts per account and currency, excluding refunds and disputes."""
    collected = F.when(is_paid(), F.col("total_amount")).otherwise(
        array_sum("received_payments")
    )
    return (
        _read_invoices_with_currency(spark, source_dir, warehouse_dir)
        .filter(is_paid() | is_unpaid())
        .withColumn("collected", collected)
        .groupBy("account_id", "currency")
        .agg(
            total("total_amount").alias("total_amount"),
            total("collected").alias("total_paid"),
            (total("total_amount") - total("collected"))
            .cast(TOTAL_TYPE)
            .alias("total_due"),
            F.count_if(is_paid()).alias("paid_count"),
            F.count_if(is_unpaid()).alias("unpaid_count"),
            F.count_if(is_overdue(as_of)).alias("overdue_count"),
        )
    )


def profit_and_loss(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = STATEMENT_START,
    end: datetime = STATEMENT_END,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate each account's invoices in a date range into paid, overdue and open, by month and in total."""
    overdue = is_overdue(as_of)
    buckets = {"paid": is_paid(), "overdue": overdue, "open": is_unpaid() & ~overdue}
    aggregates = {}
    for name, condition in buckets.items():
        aggregates |= {
            f"{name}_count": F.count_if(condition),
            f"{name}_amount": total("total_amount", condition),
        }
    monthly_totals = (
        _read_invoices_with_currency(spark, source_dir, warehouse_dir)
        .filter((is_paid() | is_unpaid()) & in_time_range("invoice_date", start, end))
        .groupBy("account_id", "currency", month_start("invoice_date").alias("month"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    start_date = F.lit(start.date())
    end_date = F.lit(end.date())
    periods = stack_rows(
        [
            {
                "level": "month",
                "period_start": F.greatest("month", start_date),
                "period_end": F.least(F.add_months("month", 1), end_date),
            },
            {"level": "total", "period_start": start_date, "period_end": end_date},
        ]
    )
    return (
        monthly_totals.select("*", periods)
        .groupBy("account_id", "currency", "level", "period_start", "period_end")
        .agg(
            *(
                F.sum(name).cast(monthly_totals.schema[name].dataType).alias(name)
                for name in aggregates
            )
        )
    )


def compute_monthly_income(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Aggregate paid invoices and paid payment requests by account, currency and payment month."""
    invoices = (
        _read_invoices_with_currency(spark, source_dir, warehouse_dir)
        .filter(is_paid())
        .select(
            "account_id",
            "currency",
            month_start(
                F.coalesce("paid_date", "marked_paid_date", "invoice_date")
            ).alias("month"),
            F.col("total_amount").alias("amount"),
        )
    )
    # Exclude card payments for invoices, which are already counted above.
    payment_requests = (
        read_succeeded_orders(spark, source_dir)
        .filter(F.col("entity_type") == PAYMENT_REQUEST)
        .select(
            "account_id", "currency", month_start("updated_at").alias("month"), "amount"
        )
    )
    return (
        invoices.unionByName(payment_requests)
        .filter(F.isnotnull("month"))
        .groupBy("account_id", "currency", "month")
        .agg(F.count("*").alias("entries"), total("amount").alias("amount"))
    )


def paid_totals_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up income per account and currency by month, quarter, year and in total."""
    date_parts = {
        "year_no": F.year("month"),
        "quarter_no": F.quarter("month"),
        "month_no": F.month("month"),
    }
    keys = ["account_id", "currency", *date_parts]
    level = first_matching_label(
        {name: F.isnotnull(f"{name}_no") for name in ("month", "quarter", "year")},
        "total",
    )
    return (
        compute_monthly_income(spark, source_dir, warehouse_dir)
        .withColumns(date_parts)
        .groupingSets([keys[:depth] for depth in range(2, len(keys) + 1)], *keys)
        .agg(F.sum("entries").alias("entries"), total("amount").alias("amount"))
        .select(
            "account_id",
            "currency",
            level.alias("level"),
            *date_parts,
            "entries",
            "amount",
        )
    )


def paid_stats_by_year(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each account's income nested by currency, year (descending) and month for the statistics screen."""
    month_stats = F.struct(F.month("month").alias("month_no"), "entries", "amount")
    return (
        compute_monthly_income(spark, source_dir, warehouse_dir)
        .groupBy("account_id", "currency", F.year("month").alias("year_no"))
        .agg(
            total("amount").alias("amount"),
            collect_ordered_list(month_stats, "month").alias("months"),
        )
        .groupBy("account_id", "currency")
        .agg(
            total("amount").alias("amount"),
            collect_ordered_list(
                F.struct("year_no", "amount", "months"), -F.col("year_no")
            ).alias("years"),
        )
    )


def compute_headline_metrics(
    accounts: DataFrame, documents: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return every account's count, total amount, client count and main currency for documents created in a period."""
    # Aggregate in one pass: per-currency rows supply the totals, and per-client rows are only counted.
    grouping_sets = [["account_id", "currency_code"], ["account_id", "client_id"]]
    is_currency_row = F.grouping("currency_code") == 0
    metrics = (
        documents.filter(in_time_range("created_time", start, end))
        .groupingSets(grouping_sets, "account_id", "currency_code", "client_id")
        .agg(
            F.when(is_currency_row, F.count("*")).alias("documents"),
            F.sum("total_amount").alias("amount"),
        )
        .groupBy("account_id")
        .agg(
            F.sum("documents").alias("documents"),
            total("amount", F.isnotnull("documents")).alias("amount"),
            F.count_if(F.col("client_id") != "").alias("client_count"),
            first_non_null("currency_code", -F.col("documents")).alias("currency_code"),
        )
    )
    return accounts.select("account_id").join(metrics, "account_id", "left").fillna(0)


def headline_stats(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 90,
) -> DataFrame:
    """Return every account's recent invoice count, billed amount, client count and main currency.

    Amounts are summed across currencies without conversion; the main currency indicates how to interpret the total.
    """
    accounts = Export.open(spark, source_dir, warehouse_dir).accounts()
    metrics = compute_headline_metrics(
        accounts,
        read_live_invoices(spark, source_dir, warehouse_dir),
        as_of - timedelta(days=days),
        as_of,
    )
    return metrics.withColumnsRenamed(
        {"documents": "invoices", "amount": "total_billed"}
    )


def _count_by_sent_method(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count invoices by account, month and sent method, adding the account's platform user ID where known."""
    account_counts = (
        read_live_invoices(spark, source_dir, warehouse_dir)
        .filter(in_time_range("invoice_date", start, end))
        .groupBy(
            "account_id",
            month_start("invoice_date").alias("month_start"),
            sent_method().alias("method"),
        )
        .count()
    )
    identifiers = Export.open(spark, source_dir, warehouse_dir).identifiers()
    account_users = identifiers.select(
        "account_id", F.col("user_id").alias("platform_user_id")
    )
    return join_dimension(account_counts, account_users, "account_id")


def sent_method_by_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the share of each month's invoices by sent method: email, manual or none recorded."""
    return (
        _count_by_sent_method(spark, source_dir, warehouse_dir, start, end)
        .fillna({"method": "None"})
        .groupBy("month_start", "method")
        .agg(
            F.sum("count").alias("invoices"),
            F.count_distinct("platform_user_id").alias("persons"),
        )
        .withColumn("month_share", share_of_group("invoices", "month_start"))
        .select("month_start", "method", "invoices", "month_share", "persons")
    )


def sent_invoices_per_person(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Count sent invoices per user and month, across all of the user's accounts and platforms."""
    return (
        _count_by_sent_method(spark, source_dir, warehouse_dir, start, end)
        .dropna(subset=["method", "platform_user_id"])
        .groupBy("platform_user_id", "month_start")
        .agg(
            F.sum("count").alias("sent"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
