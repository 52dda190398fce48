"""Usage reports by resolved person rather than by raw ID.

Events are pre-aggregated by their raw IDs, so identity resolution only runs on the aggregates.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, MONTH_FIRST_DAY, MONTH_LAST_DAY, start_of_day
from tallyhouse.functions.json_text import json_property
from tallyhouse.functions.logic import safe_divide
from tallyhouse.functions.times import month_start, week_start, in_time_range
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import EventResolver, Identities
from tallyhouse.plans.subscriptions.events import billing_events
from tallyhouse.plans.subscriptions.mart import build_subscriber_directory
from tallyhouse.plans.subscriptions.periods import backfill_periods
from tallyhouse.plans.usage.events import (
    MAIL_SERVER,
    SEND_INVOICE,
    deduplicate_events,
    get_latest_events,
    read_recent_events,
)
from tallyhouse.sources.raw import read_raw

_ACTOR_KEY = ["user_id", "account_id"]


def count_events_per_person(
    events: DataFrame, resolver: EventResolver, *group_cols: str
) -> DataFrame:
    """Count ``events`` and ``sends`` by person and ``group_cols``. Unresolved events get a null person ID."""
    is_send = (F.col("event_type") == SEND_INVOICE).alias("is_send")
    actor_counts = (
        deduplicate_events(events, *_ACTOR_KEY, *group_cols, is_send)
        .groupBy(*_ACTOR_KEY, *group_cols)
        .agg(F.count("*").alias("events"), F.count_if("is_send").alias("sends"))
    )
    grouped_by_person = resolver.resolve(actor_counts).groupBy(
        "platform_user_id", *group_cols
    )
    return grouped_by_person.agg(
        F.sum("events").alias("events"), F.sum("sends").alias("sends")
    )


def send_channel_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count invoice sends, senders and first-time sends per day and channel (email or device share sheet)."""
    sends = read_raw(spark, source_dir, "product_events").filter(
        F.col("event_type") == SEND_INVOICE
    )
    is_email = json_property("event_properties", "application") == MAIL_SERVER
    actor_counts = (
        deduplicate_events(
            sends,
            *_ACTOR_KEY,
            "event_time",
            F.when(is_email, "email").otherwise("share").alias("channel"),
        )
        .groupBy(*_ACTOR_KEY, F.to_date("event_time").alias("event_day"), "channel")
        .agg(
            F.count("*").alias("sends"),
            F.min(F.struct("event_time", "insert_id")).alias("first"),
        )
    )
    person_counts = (
        EventResolver.open(spark, source_dir, warehouse_dir)
        .resolve(actor_counts)
        .groupBy("platform_user_id", "event_day", "channel")
        .agg(F.sum("sends").alias("sends"), F.min("first").alias("first"))
    )
    # This window has at most two rows per person per day, regardless of send volume.
    is_first = F.col("first") == F.min("first").over(
        Window.partitionBy("platform_user_id")
    )
    return (
        person_counts.withColumn("is_first", is_first & F.isnotnull("platform_user_id"))
        .groupBy("event_day", "channel")
        .agg(
            F.sum("sends").alias("sends"),
            F.count("platform_user_id").alias("senders"),
            F.count_if("is_first").alias("first_sends"),
        )
    )


def monthly_active_senders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count monthly active people and senders, with approximate p50 and p90 of the heavy-tailed sends per sender."""
    events = read_raw(spark, source_dir, "product_events").withColumn(
        "month_start", month_start("event_time")
    )
    person_counts = count_events_per_person(
        events, EventResolver.open(spark, source_dir, warehouse_dir), "month_start"
    )
    nonzero_sends = F.nullifzero("sends")
    send_percentiles = F.percentile_approx(nonzero_sends, [0.5, 0.9], accuracy=10_000)
    return (
        person_counts.filter(F.isnotnull("platform_user_id"))
        .groupBy("month_start")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("active_persons"),
            F.count(nonzero_sends).alias("senders"),
            safe_divide(F.count(nonzero_sends), F.count("*")).alias("sender_share"),
            send_percentiles[0].alias("sends_p50"),
            send_percentiles[1].alias("sends_p90"),
        )
    )


def weekly_event_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count events and distinct people per week and event type, for the basic segmentation chart."""
    events = read_raw(spark, source_dir, "product_events").withColumn(
        "week_start", week_start("event_time")
    )
    return (
        count_events_per_person(
            events,
            EventResolver.open(spark, source_dir, warehouse_dir),
            "week_start",
            "event_type",
        )
        .groupBy("week_start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.count("platform_user_id").alias("persons"),
        )
    )


def latest_events_per_master(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    lookback_days: int = 90,
    limit: int = 50,
) -> DataFrame:
    """Return each master user's latest events across all devices and accounts, for support lookups."""
    resolver = EventResolver.open(spark, source_dir, warehouse_dir)
    resolved = resolver.resolve(
        read_recent_events(spark, source_dir, as_of, lookback_days)
    )
    return get_latest_events(resolved, "master_user_id", limit, "account_id_full")


def get_daily_plans(periods: DataFrame, last_day: date) -> DataFrame:
    """Return each person's highest-tier active plan per day, which allows an equi-join with events."""
    period_days = F.sequence(
        "valid_from", F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day))
    )
    active_plans = periods.filter("is_active").withColumn(
        "event_day", F.explode(period_days)
    )
    highest_tier_plans = first_per_key(
        active_plans, ["platform_user_id", "event_day"], [F.desc("tier_priority")]
    )
    return highest_tier_plans.select("platform_user_id", "event_day", "product_type")


def usage_by_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = MONTH_FIRST_DAY,
    last_day: date = MONTH_LAST_DAY,
) -> DataFrame:
    """Aggregate daily usage by plan, attributing each event to the person's active plan on that day."""
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    periods = backfill_periods(
        billing_events(spark, source_dir),
        build_subscriber_directory(identities),
        first_day,
        last_day,
    )
    events = (
        read_raw(spark, source_dir, "product_events")
        .filter(
            in_time_range(
                "event_time",
                start_of_day(first_day),
                start_of_day(last_day + timedelta(days=1)),
            )
        )
        .withColumn("event_day", F.to_date("event_time"))
    )
    plan = F.when(F.isnull("platform_user_id"), "unresolved").otherwise(
        F.coalesce("product_type", F.lit("free"))
    )
    return (
        count_events_per_person(events, EventResolver.of(identities), "event_day")
        .join(
            get_daily_plans(periods, last_day),
            ["platform_user_id", "event_day"],
            "left",
        )
        .groupBy("event_day", plan.alias("plan"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("sends").alias("sends"),
            F.count("platform_user_id").alias("persons"),
        )
    )
