"""Per-account measures. Null means "no data", which consumers must be able to distinguish from zero."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, share_where
from tallyhouse.functions.text import normalised
from tallyhouse.functions.times import DAY, elapsed, in_time_range
from tallyhouse.operators.picks import collect_ordered_list, top_per_key

VOLUME_WINDOW = timedelta(days=30)
REPEAT_WINDOW_MONTHS = 12
ACTIVITY_WINDOW = timedelta(days=90)
TIME_TO_LIVE = timedelta(hours=24)
TOP_ITEM_NAMES = 50

# Identifies company clients by name. The pattern is unanchored, so it also matches inside words.
COMPANY_PATTERN = "(?i)LLC|Inc|Corp|Property Management|LLP|Ltd"

INVOICE_MEASURES = [
    "invoice_count_30d",
    "avg_invoice_amount",
    "invoice_amount_cv",
    "avg_line_items",
    "repeat_customer_ratio",
    "avg_days_between_repeats",
    "estimate_count",
    "estimate_to_invoice_rate",
]
CLIENT_MEASURES = ["b2b_clients_present", "distinct_addresses", "multi_address_work"]


def _in_repeat_window(column: str, as_of: datetime) -> Column:
    return in_time_range(
        column,
        F.lit(as_of) - F.make_ym_interval(months=F.lit(REPEAT_WINDOW_MONTHS)),
        as_of,
    )


def compute_invoice_volume(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the count, mean amount, coefficient of variation and mean line item count of recent invoices.

    Returns a row per account with any invoice. ``recently_active`` flags those that created one in the activity window.
    """
    is_recent = in_time_range("invoice_date", as_of - VOLUME_WINDOW, as_of)
    amount = F.when(is_recent, F.col("total_amount"))
    # Force exactly zero for equal amounts, since merging partial variances introduces floating-point error.
    stddev = F.when(F.min(amount) == F.max(amount), 0.0).otherwise(F.stddev_pop(amount))
    return invoices.groupBy("account_id").agg(
        F.count_if(is_recent).alias("invoice_count_30d"),
        F.avg(amount).alias("avg_invoice_amount"),
        F.when(F.avg(amount) > 0, stddev / F.avg(amount)).alias("invoice_amount_cv"),
        F.avg(F.when(is_recent, F.col("line_item_count"))).alias("avg_line_items"),
        is_true(F.max("created_time") >= as_of - ACTIVITY_WINDOW).alias(
            "recently_active"
        ),
    )


def compute_repeat_business(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account's share of clients billed more than once, and the mean days between their invoices."""
    client_stats = (
        invoices.filter(
            F.isnotnull("client_id") & _in_repeat_window("invoice_date", as_of)
        )
        .groupBy("account_id", "client_id")
        .agg(
            (F.count("*") - 1).alias("repeats"),
            elapsed(F.min("invoice_date"), F.max("invoice_date"), DAY).alias("span"),
        )
    )
    # Gaps between consecutive invoices sum to the total span, so the mean can be computed without a sort.
    return client_stats.groupBy("account_id").agg(
        share_where(F.col("repeats") > 0).alias("repeat_customer_ratio"),
        F.avg(F.try_divide("span", "repeats")).alias("avg_days_between_repeats"),
    )


def compute_invoicing_stats(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Compute volume and repeat business measures for every account with an invoice."""
    invoices = invoices.filter(F.isnotnull("account_id"))
    return compute_invoice_volume(invoices, as_of).join(
        compute_repeat_business(invoices, as_of), "account_id", "left"
    )


def to_invoicing_inputs(live_invoices: DataFrame) -> DataFrame:
    """Project live invoices to the ``compute_invoicing_stats`` input schema. The live store has no line items."""
    return live_invoices.select(
        "account_id",
        "client_id",
        "invoice_date",
        "created_time",
        F.col("total_amount").cast("double"),
        F.lit(None).cast("int").alias("line_item_count"),
    )


def compute_estimate_conversion(estimates: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account's recent estimate count and estimate-to-invoice conversion rate."""
    is_recent = _in_repeat_window("estimate_date", as_of)
    return (
        estimates.filter(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            F.nullifzero(F.count_if(is_recent)).alias("estimate_count"),
            share_where(F.when(is_recent, F.col("converted"))).alias(
                "estimate_to_invoice_rate"
            ),
        )
    )


def compute_invoice_measures(
    invoices: DataFrame, estimates: DataFrame, as_of: datetime, how: str = "full"
) -> DataFrame:
    """Compute ``INVOICE_MEASURES`` per account. ``how="left"`` excludes accounts that have only estimates."""
    joined = compute_invoicing_stats(invoices, as_of).join(
        compute_estimate_conversion(estimates, as_of), "account_id", how
    )
    return joined.fillna({"invoice_count_30d": 0, "recently_active": False})


def compute_client_measures(clients: DataFrame) -> DataFrame:
    """Flag accounts with B2B clients and count each account's distinct client addresses."""
    addresses = (
        clients.select("account_id", F.inline("info"))
        .groupBy("account_id", normalised("address").alias("address"))
        .agg(
            F.bool_or(is_true(F.col("name").rlike(COMPANY_PATTERN))).alias(
                "has_company"
            )
        )
    )
    return addresses.groupBy("account_id").agg(
        F.bool_or("has_company").alias("b2b_clients_present"),
        F.count("address").alias("distinct_addresses"),
        (F.count("address") >= 2).alias("multi_address_work"),
    )


def top_names_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Collect the top ``name`` and ``count`` rows per key into a ranked ``top_item_names`` array."""
    top_names = top_per_key(counts, keys, [F.desc("count"), "name"], TOP_ITEM_NAMES)
    return top_names.groupBy(*keys).agg(
        collect_ordered_list(F.struct("name", "count"), "rank").alias("top_item_names")
    )


def top_item_names(invoices: DataFrame) -> DataFrame:
    """Return each account's most frequent item names, breaking ties by name for deterministic output."""
    item_names = invoices.select("account_id", F.explode("item_names").alias("name"))
    return top_names_from_counts(
        item_names.groupBy("account_id", "name").count(), ["account_id"]
    )


def build_account_metrics(
    accounts: DataFrame,
    measures: DataFrame,
    clients: DataFrame,
    invoices: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one feature row per non-technical, recently active account.

    ``measures`` is the output of ``compute_invoice_measures``.
    """
    return (
        accounts.filter(~F.col("is_technical"))
        .join(measures.filter("recently_active"), "account_id")
        .join(compute_client_measures(clients), "account_id", "left")
        .join(top_item_names(invoices), "account_id", "left")
        .select(
            "account_id",
            "business_name",
            "created_time",
            *INVOICE_MEASURES,
            *CLIENT_MEASURES,
            "top_item_names",
            F.lit(as_of + TIME_TO_LIVE).alias("expires_at"),
        )
    )
