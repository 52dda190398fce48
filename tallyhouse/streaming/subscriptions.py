"""Maintain the current status of each subscription from the billing stream.

Facts are stored as keyed state per subscription, with an event-time timeout that fires when its period ends. Each
micro-batch therefore processes only subscriptions that have new events or expire. The watermark is used only to drive
timeouts: facts reach the state through a branch with no watermark, so late events are never dropped.
"""

import json
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, StructType, TimestampType

from tallyhouse.clock import AS_OF, from_micros
from tallyhouse.functions.times import DAY, MILLISECOND
from tallyhouse.operators.reshape import create_literal_df, union_all
from tallyhouse.operators.revisions import RevisedTable
from tallyhouse.plans.subscriptions import states
from tallyhouse.plans.subscriptions.events import parse_billing_events
from tallyhouse.plans.subscriptions.states import (
    FACT_AGGREGATIONS,
    DEFAULT_TRIAL_DAYS,
    SUBSCRIPTION_KEY,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import StreamReplay
from tallyhouse.streaming.sinks import build_table_writer

SUBSCRIPTIONS_TABLE = "stream_subscriptions"

_FACT_REDUCERS = {
    name: {F.min: min, F.max: max, F.sum: add}[agg_func]
    for name, agg_func in FACT_AGGREGATIONS.items()
}
_CHANGE_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in SUBSCRIPTION_KEY),
        "facts string",
        "clock_ms bigint",
    ]
)
_CHANGE_COLUMNS = pd.Index([*SUBSCRIPTION_KEY, "facts", "clock_ms"])


def _merge_facts(known: dict, news: dict) -> dict:
    """Merge two fact dicts, keeping the latest value of timestamped facts. Unknown facts are omitted, not null."""

    def merge_fact(name: str) -> object:
        if isinstance(news[name], dict):
            return max(known[name], news[name], key=lambda fact: list(fact.values()))
        return _FACT_REDUCERS[name](known[name], news[name])

    return (
        known | news | {name: merge_fact(name) for name in known.keys() & news.keys()}
    )


def _get_expiry_ms(facts: dict) -> int | None:
    """Return the end of the paid period or trial in epoch milliseconds, or None if refunded, expired or unknown."""
    if facts["paid_count"]:
        start = facts["last_paid_at"]
        days = facts.get("sub_length_days")
    else:
        start = facts.get("trial_started_at")
        days = DEFAULT_TRIAL_DAYS
    has_no_expiry = (
        "refunded_at" in facts or "expired_at" in facts or start is None or days is None
    )
    return None if has_no_expiry else start // 1000 + days * (DAY // MILLISECOND)


def _track(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge any new facts into a subscription's state, set its timeout, and emit its facts with the watermark."""
    updates = (json.loads(text) for batch in batches for text in batch["facts"])
    facts = reduce(
        _merge_facts, updates, json.loads(*state.get) if state.exists else {}
    )
    watermark_ms = state.getCurrentWatermarkMs()
    state.update((json.dumps(facts),))
    if (expiry_ms := _get_expiry_ms(facts)) is not None and expiry_ms >= watermark_ms:
        state.setTimeoutTimestamp(max(expiry_ms, 1))
    # Use object dtype and a prebuilt column index to avoid pandas type inference for each subscription.
    yield pd.DataFrame(
        np.array([(*key, *state.get, watermark_ms)], dtype=object),
        columns=_CHANGE_COLUMNS,
        dtype=object,
    )


def _convert_timestamps(
    convert: Callable[[Column], Column], value: Column, kind: DataType
) -> Column:
    """Apply ``convert`` to each timestamp in ``value``, recursing into structs. ``kind`` is the column's data type."""
    if isinstance(kind, StructType):
        fields = [
            _convert_timestamps(convert, value[field.name], field.dataType).alias(
                field.name
            )
            for field in kind
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return convert(value) if isinstance(kind, TimestampType) else value


def track_subscription_changes(
    billing_df: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Turn a raw billing event stream into a stream of subscription states, emitted on each update or expiry.

    The watermark is the latest event time, in whole milliseconds. Any row advances it, so an idle feed can send
    heartbeats. Events after ``until`` are ignored. Without ``until``, events dated after the batch's processing time
    are applied but do not advance the watermark, so one bad timestamp cannot expire all other subscriptions.
    """
    facts_df = states.extract_event_facts(
        states.filter_lifecycle_events(parse_billing_events(billing_df), until)
    )
    fact_schema = facts_df.drop(*SUBSCRIPTION_KEY).schema
    encoded_facts = _convert_timestamps(
        F.unix_micros, F.struct(*fact_schema.names), fact_schema
    )
    updates_df = facts_df.select(
        *SUBSCRIPTION_KEY,
        F.to_json(encoded_facts, {"ignoreNullFields": "true"}).alias("facts"),
    )

    epoch, event_time = from_micros(0), F.col("tick")
    event_times_df = billing_df.select(F.col("event_time").alias("tick")).where(
        event_time.between(epoch, until or F.current_timestamp())
    )
    # These rows only advance the watermark. An always-false filter then drops them before the stateful operator.
    watermark_df = event_times_df.withWatermark("tick", "0 seconds").where(
        event_time < epoch
    )
    # Timeouts need only the column's watermark metadata. If it stayed a timestamp, pandas would localise it per key.
    watermark_df = watermark_df.select(
        F.lit(None).alias("tick", metadata=watermark_df.schema["tick"].metadata)
    )

    changes_df = (
        union_all([watermark_df, updates_df])
        .groupBy(*SUBSCRIPTION_KEY)
        .applyInPandasWithState(
            _track,
            _CHANGE_SCHEMA,
            "facts string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn(
            "facts",
            F.from_json("facts", facts_df.select(encoded_facts).schema[0].dataType),
        )
        .withColumn(
            "facts",
            _convert_timestamps(F.timestamp_micros, F.col("facts"), fact_schema),
        )
        .select(
            *SUBSCRIPTION_KEY, "facts.*", F.timestamp_millis("clock_ms").alias("clock")
        )
    )
    enriched_df = states.with_derived_attributes(changes_df).withColumn(
        "expires_at", states.expiry(F.lit(DEFAULT_TRIAL_DAYS))
    )
    return states.with_status(enriched_df, F.col("clock"))


class SubscriptionStore(RevisedTable):
    """Output table of subscriptions. Each micro-batch appends only the subscriptions it changed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            SUBSCRIPTIONS_TABLE,
            SUBSCRIPTION_KEY,
            cluster_by=["subscriber_id"],
        )


def stream_subscriptions(
    billing_df: DataFrame, warehouse: Warehouse, until: datetime | None = None
) -> DataStreamWriter:
    """Build a stream writer that upserts the output of ``track_subscription_changes`` into a ``SubscriptionStore``."""
    store = SubscriptionStore(warehouse)
    return build_table_writer(
        track_subscription_changes(billing_df, until), store.table, store.upsert
    )


def stream_subscription_state(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stream the billing events before ``as_of``, advance the watermark to ``as_of``, and return all subscriptions.

    Rerunning with a later ``as_of`` streams the events in between. An earlier ``as_of`` does not rewind the watermark.
    """
    billing_df = read_raw(spark, source_dir, "billing_events").where(
        F.col("event_time") < as_of
    )
    warehouse = Warehouse(spark, warehouse_dir)
    heartbeat_df = create_literal_df(spark, [{"event_time": as_of}])
    replay = StreamReplay(
        billing_df,
        F.coalesce("server_time", "event_time"),
        warehouse,
        SUBSCRIPTIONS_TABLE,
        heartbeat=heartbeat_df,
    )
    replay.run(lambda: stream_subscriptions(replay.stream(), warehouse, until=as_of))
    output_columns = [
        "product_id",
        "paid_count",
        "auto_renew",
        "expires_at",
        "status",
        "is_active",
    ]
    return (
        SubscriptionStore(warehouse).read().select(*SUBSCRIPTION_KEY, *output_columns)
    )
