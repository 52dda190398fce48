"""Reports on the subscription base."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.billing import UNIT_DAYS, duration_days
from tallyhouse.functions.logic import (
    first_matching_label,
    is_true,
    share_where,
    sum_where,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.times import DAY, month_start, month_starts, in_time_range
from tallyhouse.operators.joins import join_dimension, asof_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import EventResolver, Identities
from tallyhouse.plans.subscriptions.catalogue import catalogue
from tallyhouse.plans.subscriptions.events import (
    PAID,
    REFUNDED,
    billing_events,
    has_event_name,
)
from tallyhouse.plans.subscriptions.mart import (
    load_resolved_subscriptions,
    build_subscriber_directory,
)
from tallyhouse.plans.subscriptions.primary import (
    select_account_plans,
    stage_plan_candidates,
)
from tallyhouse.plans.subscriptions.states import SUBSCRIPTION_KEY, get_states_as_of
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

# Server-generated product events, which do not indicate user activity.
SERVER_EVENTS = [
    "Subscription paid",
    "Subscription expired",
    "Subscription restored",
    "Subscription cancelled",
    "Trial started",
    "Renew state changed",
    "Renew product changed",
    "Billing retry",
    "Account created",
    "Account platform linked",
    "Push sent",
    "Payment received",
    "Payout received",
    "Payment account status",
    "fit.cohort_assigned",
    "fit_trial_started",
]


def subscription_monthly_trend(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF, months: int = 12
) -> DataFrame:
    """Count active subscriptions at the start of each month and summarise that month's new subscriptions."""
    subscriptions = stage(
        get_states_as_of(billing_events(spark, source_dir), as_of)
        .filter(F.isnotnull("started_at"))
        .select(
            F.to_date("started_at").alias("start_date"),
            F.to_date(F.coalesce("expired_at", "expires_at")).alias("end_date"),
            F.isnotnull("trial_started_at").alias("had_trial"),
            "sub_length_days",
        )
    )
    last_month = month_start(F.lit(as_of))
    month_spine = F.explode(
        month_starts(F.add_months(last_month, -months), last_month)
    ).alias("month_start")
    active_counts = (
        subscriptions.groupBy("start_date", "end_date")
        .count()
        .select("*", month_spine)
        .filter(
            "start_date <= month_start AND (end_date IS NULL OR end_date > month_start)"
        )
        .groupBy("month_start")
        .agg(F.sum("count").alias("active_subs"))
    )
    cohorts = subscriptions.withColumn("month_start", month_start("start_date"))
    cohort_metrics = cohorts.groupBy("month_start").agg(
        F.count("*").alias("new_subs"),
        share_where(F.col("had_trial")).alias("trial_share"),
    )
    median_lengths = exact_quantiles(
        cohorts, ["month_start"], "sub_length_days", {"median": 0.5}, between="lower"
    )
    median_lengths = median_lengths.select(
        "month_start", F.col("median").cast("int").alias("median_length_days")
    )
    trend = spark.range(1, numPartitions=1).select(month_spine)
    for metrics in (active_counts, cohort_metrics, median_lengths):
        trend = trend.join(metrics, "month_start", "left")
    return trend.fillna(0, ["active_subs", "new_subs"])


def recurring_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report monthly recurring revenue (MRR) at list prices and paying user counts by app and plan."""
    prices = catalogue(billing_events(spark, source_dir)).select(
        "app_name", "product_id", "sub_price"
    )
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    active_subscriptions = load_resolved_subscriptions(
        spark, source_dir, as_of, identities
    ).filter("is_active")
    is_paying = F.col("status") == "active"
    is_priced = F.isnotnull("sub_price") & is_true(F.col("sub_length_days") > 0)
    monthly_price = F.try_divide(
        F.col("sub_price").cast("double") * UNIT_DAYS["m"], "sub_length_days"
    )
    return (
        join_dimension(active_subscriptions, prices, ["app_name", "product_id"])
        .groupBy("app_name", "product_type")
        .agg(
            F.count_if(is_paying).alias("subscriptions"),
            F.count_if(~is_paying).alias("trials"),
            F.count_distinct(F.when(is_paying, F.col("platform_user_id"))).alias(
                "paying_users"
            ),
            F.count_if(is_paying & ~is_priced).alias("unpriced"),
            sum_where(is_paying & is_priced, monthly_price).alias("mrr"),
        )
    )


def paying_base_by_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count each plan's active base at three easily confused grains: subscriptions, users and accounts."""
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    subscriptions = stage_plan_candidates(
        load_resolved_subscriptions(spark, source_dir, as_of, identities)
    )
    subscription_counts = (
        subscriptions.filter("is_active")
        .groupBy("product_type")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_distinct("platform_user_id").alias("persons"),
        )
    )
    accounts_by_plan = (
        select_account_plans(subscriptions, identities)
        .filter("is_active")
        .groupBy("product_type")
    )
    return subscription_counts.join(
        accounts_by_plan.agg(F.count("*").alias("accounts")), "product_type", "left"
    ).fillna(0)


def subscriber_lifetime_value(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each user's lifetime value and paid days across all stores, net of refunds.

    A refund reverses the subscription's latest payment at or before the refund time. Duplicate refunds count once.
    """
    events = billing_events(spark, source_dir).filter(
        has_event_name(PAID, REFUNDED) & (F.col("event_time") < as_of)
    )
    event_columns = ["event_name", "event_time", "user_price", "subscription_duration"]
    events = stage(
        events.select(
            F.struct(*SUBSCRIPTION_KEY).alias("subscription"), *event_columns
        ).distinct()
    )
    payments = events.filter(has_event_name(PAID))
    refunds = events.filter(has_event_name(REFUNDED))
    refunded_payments = asof_join(
        refunds,
        {"paid_at": payments},
        ["subscription"],
        "event_time",
        "at_or_before",
        DAY,
    )
    refunded_payments = refunded_payments.select(
        "subscription",
        F.col("paid_at").alias("event_time"),
        F.lit(True).alias("is_refunded"),
    )
    not_refunded = F.isnull("is_refunded")
    subscriber_totals = (
        payments.join(
            refunded_payments.distinct(), ["subscription", "event_time"], "left"
        )
        .groupBy("subscription.subscriber_id")
        .agg(
            F.count("*").alias("payments"),
            sum_where(not_refunded, duration_days("subscription_duration")).alias(
                "paid_days"
            ),
            total("user_price", not_refunded).alias("lifetime_value"),
            total("user_price", ~not_refunded).alias("refunded_value"),
            F.min("event_time").alias("first_paid_at"),
        )
    )
    subscriber_directory = build_subscriber_directory(
        Identities.of(Export.open(spark, source_dir, warehouse_dir))
    )
    return (
        subscriber_totals.join(subscriber_directory, "subscriber_id", "left")
        .groupBy("platform_user_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("paid_days").alias("paid_days"),
            total("lifetime_value").alias("lifetime_value"),
            total("refunded_value").alias("refunded_value"),
            F.min("first_paid_at").alias("first_paid_at"),
        )
    )


def dormant_payers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Find subscribers who keep paying without using the app.

    Not every platform is tracked, so missing events do not imply inactivity. A subscriber is classified as
    dormant only if their renewals appear in the product events.
    """
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    active_subscriptions = load_resolved_subscriptions(
        spark, source_dir, as_of, identities
    ).filter("is_active")
    payers = active_subscriptions.select("platform_user_id").dropna().distinct()
    counts_by_actor = (
        read_raw(spark, source_dir, "product_events")
        .filter(in_time_range("event_time", as_of - timedelta(days=days), as_of))
        .select("insert_id", "user_id", "account_id", "event_type")
        .distinct()
        .groupBy("user_id", "account_id")
        .agg(
            F.count_if(F.col("event_type") == "Subscription paid").alias("paid"),
            F.count_if(~F.col("event_type").isin(SERVER_EVENTS)).alias("activity"),
        )
    )
    counts_by_user = (
        EventResolver.of(identities)
        .resolve(counts_by_actor)
        .groupBy("platform_user_id")
        .agg(
            F.sum("paid").alias("paid_events"),
            F.sum("activity").alias("activity_events"),
        )
    )
    activity_status = first_matching_label(
        {
            "unseen": F.isnull("paid_events"),
            "active": F.col("activity_events") > 0,
            "dormant": F.col("paid_events") > 0,
        },
        "server_only",
    )
    return (
        payers.join(counts_by_user, "platform_user_id", "left")
        .withColumn("verdict", activity_status)
        .fillna(0)
    )
