"""Views of the raw product events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.json_text import json_number, json_property
from tallyhouse.functions.logic import is_true
from tallyhouse.operators.picks import first_non_null, top_per_key
from tallyhouse.sources.raw import read_raw

CREATE_INVOICE = "Create invoice"
SEND_INVOICE = "Send invoice"
SEND_ESTIMATE = "Send estimate"

# The value of a send event's "application" property when the service itself emails the document.
MAIL_SERVER = "mail_server"

# Fraction of in-app purchase revenue remaining after the store's commission.
NET_SHARE = 0.7


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select and deduplicate ``insert_id`` and ``columns``. Redeliveries are exact copies, so no ordering is needed."""
    return events.select("insert_id", *columns).distinct()


def filter_app_events(events: DataFrame) -> DataFrame:
    """Return client-side events from signed-in users, excluding server-generated events."""
    return events.filter(F.isnotnull("user_id") & F.isnotnull("device_id"))


def filter_document_sends(events: DataFrame) -> DataFrame:
    """Return invoice and estimate send events."""
    return events.filter(F.col("event_type").isin(SEND_INVOICE, SEND_ESTIMATE))


def all_events_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the temp view ``v_all_events``, a union of iOS app and backend events with net revenue.

    Duplicate events are collapsed into one row even if their IDs differ; ``copies`` holds the original row count.
    """
    app_events = (
        read_raw(spark, source_dir, "product_events")
        .filter((F.col("source_project") == "ios") & F.isnotnull("device_id"))
        .select(
            "event_time",
            F.col("event_type").alias("event_name"),
            F.col("user_id").alias("account_id"),
            F.lit("app").alias("source"),
            (NET_SHARE * json_number("event_properties", "value_usd")).alias("revenue"),
        )
    )
    backend_events = (
        read_raw(spark, source_dir, "billing_events")
        .filter(F.col("feed") == "ios")
        .withColumns(
            {"source": F.lit("backend"), "revenue": F.col("revenue").cast("double")}
        )
    )
    all_events = (
        app_events.unionByName(backend_events.select(*app_events.columns))
        .groupBy("event_time", "event_name", "account_id", "source")
        .agg(F.max("revenue").alias("revenue"), F.count("*").alias("copies"))
    )
    all_events.createOrReplaceTempView("v_all_events")
    return all_events


def read_recent_events(
    spark: SparkSession, source_dir: str, as_of: datetime, days: int
) -> DataFrame:
    """Read product events starting ``days`` days before ``as_of``, with no upper bound."""
    return read_raw(spark, source_dir, "product_events").filter(
        F.col("event_time") >= as_of - timedelta(days=days)
    )


def get_latest_events(
    events: DataFrame, key: str, limit: int, *extra_columns: str
) -> DataFrame:
    """Return the latest ``limit`` events per non-null ``key``, ranked by ``recency``, with the columns support needs."""
    event_columns = [
        "event_time",
        "event_type",
        "app_version",
        "country",
        "device_id",
        *extra_columns,
    ]
    deduplicated_events = deduplicate_events(
        events.filter(F.isnotnull(key)), key, *event_columns
    )
    latest_events = top_per_key(
        deduplicated_events,
        [key],
        [F.desc("event_time"), "insert_id"],
        limit,
        "recency",
    )
    return latest_events.select(key, "recency", "insert_id", *event_columns)


def latest_events_per_actor(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = AS_OF,
    days: int = 90,
    limit: int = 50,
) -> DataFrame:
    """Return the latest events per account (or per user if ``account_id`` is null) for support lookups."""
    events = read_recent_events(spark, source_dir, as_of, days)
    return get_latest_events(
        events.withColumn("actor", F.coalesce("account_id", "user_id")), "actor", limit
    )


def first_send_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the apps' ``is_first_time`` flag, used by activation charts, against each user's actual first send."""
    send_events = filter_document_sends(
        read_raw(spark, source_dir, "product_events")
    ).filter(F.isnotnull("user_id"))
    is_flagged = is_true(
        json_property("event_properties", "is_first_time") == "true"
    ).alias("flagged")
    return (
        deduplicate_events(
            send_events,
            "source_project",
            "event_type",
            "user_id",
            "event_time",
            is_flagged,
        )
        .groupBy("source_project", "event_type", "user_id")
        .agg(
            F.count_if("flagged").alias("flags"),
            first_non_null("flagged", "event_time", "insert_id").alias("first"),
        )
        .groupBy("source_project", "event_type")
        .agg(
            F.count("*").alias("users"),
            F.count_if("first").alias("firsts_flagged"),
            (F.sum("flags") - F.count_if("first")).alias("repeats_flagged"),
        )
    )
