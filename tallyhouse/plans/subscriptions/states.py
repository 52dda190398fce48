"""Aggregate billing events into one row per subscription.

Each event is mapped to a row of facts, which are aggregated with min, max or sum. These aggregations are
associative and commutative, so the daily rebuild, the historical backfill and the streaming job share them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.billing import duration_days
from tallyhouse.functions.logic import first_matching_label, is_true
from tallyhouse.functions.times import add_days
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.subscriptions.catalogue import catalogue
from tallyhouse.plans.subscriptions.events import (
    EXPIRED,
    PAID,
    PRODUCT_CHANGED,
    REFUNDED,
    RENEWAL_TOGGLED,
    TRIAL,
    billing_events,
    has_event_name,
)
from tallyhouse.sources.warehouse import Warehouse

SUBSCRIPTION_KEY = ["app_name", "subscriber_id", "original_transaction_id"]
DEFAULT_TRIAL_DAYS = 7

FACT_AGGREGATIONS = {
    "last_event_at": F.max,
    "started_at": F.min,
    "trial_started_at": F.min,
    "last_paid_at": F.max,
    "expired_at": F.max,
    "refunded_at": F.max,
    "paid_count": F.sum,
    "sub_length_days": F.max,
    "paid_product": F.max,
    "trial_product": F.max,
    "renewal": F.max,
    "country": F.max,
    "device": F.max,
}


def filter_lifecycle_events(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the events that affect subscription state, limited to those before ``as_of`` if given."""
    lifecycle_events = events.filter(
        has_event_name(PAID, TRIAL, EXPIRED, REFUNDED, RENEWAL_TOGGLED, PRODUCT_CHANGED)
    )
    return (
        lifecycle_events.filter(F.col("event_time") < as_of)
        if as_of
        else lifecycle_events
    )


def has_subscription_key() -> Column:
    """Check whether an event has non-null subscriber and original transaction IDs."""
    return F.isnotnull("subscriber_id") & F.isnotnull("original_transaction_id")


def extract_event_facts(events: DataFrame) -> DataFrame:
    """Map each event to a row of facts. Mutable attributes are timestamped so that ``max`` selects the latest."""

    def event_time_for(*event_names: str) -> Column:
        return F.when(has_event_name(*event_names), F.col("event_time"))

    def timestamped_value(column: str, condition: Column | bool = True) -> Column:
        return F.when(
            F.isnotnull(column) & condition,
            F.struct("event_time", F.col(column).alias("value")),
        )

    return events.filter(has_subscription_key()).select(
        *SUBSCRIPTION_KEY,
        F.col("event_time").alias("last_event_at"),
        event_time_for(PAID, TRIAL).alias("started_at"),
        event_time_for(TRIAL).alias("trial_started_at"),
        event_time_for(PAID).alias("last_paid_at"),
        event_time_for(EXPIRED).alias("expired_at"),
        event_time_for(REFUNDED).alias("refunded_at"),
        has_event_name(PAID).cast("bigint").alias("paid_count"),
        duration_days("subscription_duration").alias("sub_length_days"),
        timestamped_value("product_id", has_event_name(PAID)).alias("paid_product"),
        timestamped_value("product_id", has_event_name(TRIAL)).alias("trial_product"),
        timestamped_value("renew_enabled", has_event_name(RENEWAL_TOGGLED)).alias(
            "renewal"
        ),
        timestamped_value("store_country").alias("country"),
        timestamped_value("firebase_id").alias("device"),
    )


def combine_facts(facts: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate facts by subscription key and any ``extra_keys``."""
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in FACT_AGGREGATIONS.items()
    ]
    # This is a sort-based aggregation, which is much faster with a high-cardinality leading key.
    return facts.groupBy(
        "subscriber_id", "original_transaction_id", "app_name", *extra_keys
    ).agg(*agg_exprs)


def with_derived_attributes(facts: DataFrame) -> DataFrame:
    """Add the time-independent attributes derived from aggregated facts."""
    return facts.withColumns(
        {
            "product_id": F.coalesce("paid_product.value", "trial_product.value"),
            "is_trial": F.isnotnull("trial_started_at") & (F.col("paid_count") == 0),
            "auto_renew": F.col("renewal.value") == 1,
            "store_country": F.col("country.value"),
            "firebase_id": F.col("device.value"),
        }
    )


def expiry(trial_days: Column) -> Column:
    """Return the expiry time. Stores often omit the expiry event, so fall back to the end of the last period."""
    trial_length = F.when(trial_days > 0, trial_days).otherwise(DEFAULT_TRIAL_DAYS)
    trial_end = add_days("trial_started_at", trial_length)
    period_end = F.when(
        F.col("paid_count") > 0, add_days("last_paid_at", "sub_length_days")
    )
    return F.coalesce("refunded_at", "expired_at", period_end.otherwise(trial_end))


def with_status(subscriptions: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``status`` and ``is_active``, evaluated at ``as_of``. Requires an ``expires_at`` column."""
    status = first_matching_label(
        {
            "refunded": F.isnotnull("refunded_at"),
            "expired": F.isnotnull("expired_at")
            | ~is_true(F.col("expires_at") >= as_of),
            "trial": F.col("is_trial"),
        },
        "active",
    )
    return subscriptions.withColumns(
        {"status": status, "is_active": status.isin("trial", "active")}
    )


def get_states_as_of(
    events: DataFrame, as_of: datetime, products: DataFrame | None = None
) -> DataFrame:
    """Return a snapshot of every subscription at ``as_of``, including all fact columns.

    Trial lengths come from ``products``, which defaults to the catalogue at that point in time.
    """
    events = filter_lifecycle_events(events, as_of)
    products = catalogue(events) if products is None else products
    trial_lengths = products.select("app_name", "product_id", "trial_days")
    subscriptions = join_dimension(
        with_derived_attributes(combine_facts(extract_event_facts(events))),
        trial_lengths,
        ["app_name", "product_id"],
    )
    return with_status(
        subscriptions.withColumn("expires_at", expiry(F.col("trial_days"))), as_of
    )


def subscription_states(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each subscription's expiry and status, and report how many events were dropped for missing keys."""
    events = billing_events(spark, source_dir)
    counts = filter_lifecycle_events(events, as_of).agg(
        F.count("*").alias("events"),
        F.count_if(~has_subscription_key()).alias("dropped_without_key"),
    )
    Warehouse(spark, warehouse_dir).report(
        "subscription_states", counts.first().asDict()
    )
    return get_states_as_of(events, as_of).select(
        *SUBSCRIPTION_KEY,
        "product_id",
        "sub_length_days",
        "started_at",
        "trial_started_at",
        "paid_count",
        "is_trial",
        "auto_renew",
        "expires_at",
        "status",
        "is_active",
    )
