"""Reports on card payments and web subscription revenue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions.ids import normalize_guid
from tallyhouse.functions.logic import first_matching_label, share_where
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.times import month_start
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.invoices.current import read_live_invoices
from tallyhouse.plans.payments.orders import (
    FAILED,
    INVOICE,
    SUCCEEDED,
    read_latest_orders,
    read_succeeded_orders,
)
from tallyhouse.plans.payments.sync import read_web_transactions
from tallyhouse.plans.subscriptions.mart import load_resolved_subscriptions

REPORT_START = utc("2025-07-01")


def payment_monthly_report(
    spark: SparkSession, source_dir: str, start: datetime = REPORT_START
) -> DataFrame:
    """Report card volume, success rate and how often the client pays the fee, per month and currency."""
    is_paid = F.col("status") == SUCCEEDED
    client_fee_count = F.count_if(is_paid & (F.col("client_fee_amount") > 0))
    client_fee_percent = F.try_divide(
        (client_fee_count * 100).cast("decimal(20,0)"), F.count_if(is_paid)
    )
    return (
        read_latest_orders(spark, source_dir)
        .filter(
            F.col("status").isin(SUCCEEDED, FAILED) & (F.col("updated_at") >= start)
        )
        .groupBy(month_start("updated_at").alias("month_start"), "currency")
        .agg(
            F.count_if(is_paid).alias("paid_orders"),
            F.count_if(~is_paid).alias("failed_orders"),
            share_where(is_paid).alias("success_rate"),
            total("amount", is_paid).alias("volume"),
            client_fee_percent.cast("decimal(4,1)").alias("fee_on_client_pct"),
        )
    )


def payments_per_person(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the card payments each user collected across their accounts. Unknown users are grouped under null."""
    account_totals = (
        read_succeeded_orders(spark, source_dir)
        .groupBy("account_id", "currency")
        .agg(F.count("*").alias("orders"), total("amount").alias("paid"))
    )
    account_users = (
        Export.open(spark, source_dir, warehouse_dir)
        .identifiers()
        .select("account_id", "user_id")
    )
    return (
        account_totals.join(account_users, "account_id", "left")
        .groupBy(F.col("user_id").alias("platform_user_id"), "currency")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("accounts"),
            total("paid").alias("paid"),
        )
    )


def invoice_payment_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile card payments with invoices, joining on account ID and normalized invoice ID."""
    join_keys = ["account_id", "invoice_key"]
    payments = (
        read_succeeded_orders(spark, source_dir)
        .filter((F.col("entity_type") == INVOICE) & F.isnotnull("entity_id"))
        .groupBy("account_id", normalize_guid("entity_id").alias("invoice_key"))
        .agg(F.count("*").alias("orders"), total("amount").alias("paid"))
    )
    invoices = read_live_invoices(spark, source_dir, warehouse_dir).withColumn(
        "invoice_key", normalize_guid("invoice_id")
    )
    outcome = first_matching_label(
        {
            "no_invoice": F.isnull("invoice_id"),
            "no_payment": F.isnull("orders"),
            "paid_twice": F.col("orders") > 1,
            "matched": F.col("paid") == F.col("total_amount"),
        },
        "amount_differs",
    )
    return (
        first_per_key(invoices, join_keys, ["invoice_id"])
        .join(payments, join_keys, "full")
        .filter(F.isnotnull("orders") | (F.col("status") == "PaidByCard"))
        .select(
            *join_keys,
            "invoice_id",
            "total_amount",
            F.zeroifnull("orders").alias("orders"),
            F.zeroifnull("paid").cast(TOTAL_TYPE).alias("paid"),
            outcome.alias("outcome"),
        )
    )


def web_net_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute web subscription revenue net of refunds per account. Unknown customers are grouped under null."""
    is_charge = F.col("txn_type") == "charge"
    customer_totals = (
        read_web_transactions(spark, source_dir)
        .filter(
            (F.col("status") == "succeeded")
            & F.col("txn_type").isin("charge", "refund")
        )
        .groupBy("customer_id", "currency")
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(~is_charge).alias("refunds"),
            total(F.when(is_charge, F.col("amount")).otherwise(-F.col("amount"))).alias(
                "net_amount"
            ),
            F.min(F.when(is_charge, F.col("created"))).alias("first_charge_at"),
        )
    )
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    customer_accounts = (
        load_resolved_subscriptions(spark, source_dir, as_of, identities)
        .groupBy(F.col("subscriber_id").alias("customer_id"))
        .agg(F.min("account_id").alias("account_id"))
    )
    return (
        customer_totals.join(customer_accounts, "customer_id", "left")
        .groupBy("account_id", "currency")
        .agg(
            F.sum("charges").alias("charges"),
            F.sum("refunds").alias("refunds"),
            total("net_amount").alias("net_amount"),
            F.min("first_charge_at").alias("first_charge_at"),
        )
    )
