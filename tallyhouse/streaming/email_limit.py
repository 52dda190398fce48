"""Apply a rolling per-account rate limit to outgoing emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_text import json_property
from tallyhouse.functions.logic import is_distinct_from
from tallyhouse.functions.times import week_start
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.rate_limit import apply_daily_limit
from tallyhouse.plans.usage.events import MAIL_SERVER, filter_document_sends
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import StreamReplay
from tallyhouse.streaming.sinks import build_table_writer

DECISIONS_TABLE = "stream_email_decisions"

# Emails allowed per 24 hours, for the web and for all other platforms.
WEB_LIMIT, APP_LIMIT = 20, 100


def filter_email_attempts(events: DataFrame) -> DataFrame:
    """Return the send attempts that go through the mail server. Failed sends do not count toward the limit."""
    sends = filter_document_sends(events).filter(F.isnotnull("account_id"))
    return sends.filter(
        json_property("event_properties", "application") == MAIL_SERVER
    ).select(
        F.col("account_id").alias("key"),
        F.col("insert_id").alias("id"),
        F.col("event_time").alias("time"),
        F.when(F.col("platform") == "Web", WEB_LIMIT)
        .otherwise(APP_LIMIT)
        .alias("allowance"),
        is_distinct_from(
            json_property("event_properties", "mail_status"), F.lit("error")
        ).alias("consumes"),
        week_start("event_time").alias("week"),
    )


def recompute_decisions(
    new_attempts: DataFrame, stored_decisions: DataFrame
) -> DataFrame:
    """Return the decisions that ``new_attempts`` add or change.

    A late attempt can change every later decision for its account, so each account is recomputed from the
    day of its earliest new attempt. Other accounts and earlier days are unaffected.
    """
    day = F.to_date("time")
    start_days = new_attempts.groupBy("key").agg(F.min(day).alias("since"))
    first_week = new_attempts.agg(week_start(F.date_sub(F.min(day), 1))).first()[0]
    affected = join_dimension(
        stored_decisions.filter(F.col("week") >= first_week), start_days, "key", "inner"
    )
    to_recompute = affected.filter(day >= F.col("since"))
    previous_day_sends = affected.filter(
        (day == F.date_sub("since", 1)) & F.col("allowed") & F.col("consumes")
    )

    attempts = stage(
        to_recompute.select(*new_attempts.columns).unionByName(new_attempts).distinct()
    )
    return (
        apply_daily_limit(attempts, previous_day_sends)
        .join(to_recompute, ["id", "used"], "left_anti")
        .select(*stored_decisions.columns)
    )


def stream_email_decisions(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert a rate limit decision for every attempt, with the same result as if all had arrived in order."""
    decisions_table = warehouse.table(
        DECISIONS_TABLE, partition_by="week", cluster_by=["key"]
    )

    def process_batch(batch: DataFrame, state: dict) -> None:
        decision_columns = {"used": F.lit(0).cast("bigint"), "allowed": F.lit(True)}
        stored_decisions = decisions_table.create_if_absent(
            batch.withColumns(decision_columns).schema
        ).read()
        upsert(
            decisions_table,
            stage(recompute_decisions(stage(batch, warehouse.spark), stored_decisions)),
            ["week", "id"],
            state=state,
        )

    return build_table_writer(
        filter_email_attempts(events), decisions_table, process_batch
    )


def read_email_decisions(warehouse: Warehouse) -> DataFrame:
    """Read the stored decisions, renaming columns to match the event schema."""
    decisions = warehouse.table(DECISIONS_TABLE).read()
    column_mapping = {
        "id": "insert_id",
        "key": "account_id",
        "time": "event_time",
        "allowance": "send_limit",
        "used": "sent_24h",
    }
    return decisions.withColumnsRenamed(column_mapping).select(
        *column_mapping.values(), "allowed"
    )


def stream_email_limit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the 24-hour email rate limit to the stream of sends and return the decision for each."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = StreamReplay(
        filter_document_sends(read_raw(spark, source_dir, "product_events")),
        "upload_time",
        warehouse,
        DECISIONS_TABLE,
    )
    replay.run(lambda: stream_email_decisions(replay.stream(), warehouse))
    return read_email_decisions(warehouse)
