"""Parse the billing feeds of all stores into a single typed event schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import get_parameter
from tallyhouse.sources.raw import read_raw

PAID = "subscription_paid"
TRIAL = "trial_started"
EXPIRED = "subscription_expired"
REFUNDED = "subscription_cancelled"
RENEWAL_TOGGLED = "renew_state_changed"
PRODUCT_CHANGED = "renew_product_changed"
PAYMENT_FAILED = "billing_retry"


def has_event_name(*names: str) -> Column:
    """Return whether ``event_name`` is one of ``names``."""
    return F.col("event_name").isin(*names)


def parse_billing_events(raw_events: DataFrame) -> DataFrame:
    """Derive ``app_name`` (``web`` for all web feeds) and extract event parameters. Supports streaming DataFrames."""
    return raw_events.select(
        F.when(F.col("feed").startswith("web_"), "web")
        .otherwise(F.col("feed"))
        .alias("app_name"),
        F.col("account_id").alias("subscriber_id"),
        "event_time",
        "event_name",
        F.upper("firebase_id").alias("firebase_id"),
        get_parameter("original_transaction_id").alias("original_transaction_id"),
        get_parameter("product_id").alias("product_id"),
        get_parameter("subscription_duration").alias("subscription_duration"),
        get_parameter("trial_duration").alias("trial_duration"),
        get_parameter("store_country").alias("store_country"),
        get_parameter("offer_metadata.trial_price").alias("trial_price_cents"),
        get_parameter("is_in_intro_offer_period", "int_value").alias("in_intro_period"),
        get_parameter("renew_enabled", "int_value").alias("renew_enabled"),
        get_parameter("user_price", "numeric_value").alias("user_price"),
    )


def billing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and parse all billing events. They have no ID, so they are not deduplicated."""
    return parse_billing_events(read_raw(spark, source_dir, "billing_events"))
