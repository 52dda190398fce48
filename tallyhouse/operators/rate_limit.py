"""Batch replay of a sliding-window rate limit in which rejected attempts consume no quota.

Each decision depends on which earlier attempts were allowed, so a key's attempts must be evaluated in
order. Only a bounded number are allowed per day, which keeps the work per task small even for hot keys:
a high-volume day is first pruned, in parallel, to the few attempts that could be allowed.

Attempts have the columns ``key``, ``id``, ``time``, ``allowance`` and ``consumes``. An allowed attempt with
``consumes`` set counts against the key's allowance for 24 hours.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, HOUR, MICROSECOND, time_bucket
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.picks import top_per_key
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.sources.scratch import stage

ATTEMPTS_PER_KEY_AND_TASK = 1_000_000
_WINDOW_MICROS = DAY // MICROSECOND
_USAGE_COLUMNS = ["key", "id", "time"]


@dataclass
class _DaySpan:
    """An inclusive date range, with an upper bound (``load``) on the number of attempts per key in it."""

    first: date
    last: date
    load: int


def _split_into_spans(attempts_df: DataFrame, task_capacity: int) -> list[_DaySpan]:
    daily_counts_df = attempts_df.groupBy("key", F.to_date("time").alias("day")).count()
    spans = []
    for day, load in sorted(
        daily_counts_df.groupBy("day").agg(F.max("count")).collect()
    ):
        if spans and spans[-1].load + load <= task_capacity:
            spans[-1] = _DaySpan(spans[-1].first, day, spans[-1].load + load)
        else:
            spans.append(_DaySpan(day, day, load))
    return spans


def _filter_candidate_attempts(
    attempts_df: DataFrame, recent_usage_df: DataFrame
) -> DataFrame:
    """Prune a single day's attempts to those that could be allowed.

    Quota is released only when usage from the previous day expires. Between two expiries, only the first
    few attempts can be allowed; once one is rejected, so are all later ones with the same allowance.
    """
    expiries_df = recent_usage_df.groupBy("key").agg(
        F.collect_list(F.col("time") + DAY).alias("expiries")
    )
    expired_count = F.array_size(
        F.filter("expiries", lambda expiry: expiry <= F.col("time"))
    )
    bucketed_df = join_dimension(attempts_df, expiries_df, "key").withColumn(
        "stretch", expired_count
    )
    max_allowance = attempts_df.agg(F.max("allowance")).first()[0]
    candidates_df = top_per_key(
        bucketed_df, ["key", "stretch", "allowance"], ["time", "id"], max_allowance
    )
    return candidates_df.select(*attempts_df.columns)


def _filter_allowed_attempts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the allowed attempts from batches sorted by key and time. Rows with a null allowance are prior usage."""
    current_key, usage_window = None, deque()
    for batch in batches:
        allowed_mask = []
        for key, micros, allowance in zip(
            batch["key"], batch["micros"], batch["allowance"], strict=True
        ):
            if key != current_key:
                current_key, usage_window = key, deque()
            while usage_window and usage_window[0] <= micros - _WINDOW_MICROS:
                usage_window.popleft()
            allowed_mask.append(len(usage_window) < allowance)
            if allowed_mask[-1] or pd.isna(allowance):
                usage_window.append(micros)
        yield batch.loc[allowed_mask, ["key", "id", "micros"]]


def _accumulate_usage(
    attempts_df: DataFrame, usage_df: DataFrame, task_capacity: int
) -> DataFrame:
    """Append the allowed attempts to ``usage_df``, processing one date range at a time in order."""
    day = F.to_date("time")
    for span in _split_into_spans(attempts_df, task_capacity):
        recent_usage_df = usage_df.where(
            day.between(F.date_sub(F.lit(span.first), 1), span.last)
        )
        pending_df = attempts_df.where(day.between(span.first, span.last))
        if span.load > task_capacity:
            pending_df = _filter_candidate_attempts(pending_df, recent_usage_df)
        allowed_df = (
            pending_df.unionByName(recent_usage_df, allowMissingColumns=True)
            .select("key", "id", F.unix_micros("time").alias("micros"), "allowance")
            .repartition("key")
            .sortWithinPartitions("key", "micros", "id")
            .mapInPandas(
                _filter_allowed_attempts, "key string, id string, micros bigint"
            )
        )
        usage_df = usage_df.unionByName(
            stage(
                allowed_df.select(
                    "key", "id", F.timestamp_micros("micros").alias("time")
                )
            )
        )
    return usage_df


def apply_daily_limit(
    attempts_df: DataFrame,
    prior_usage_df: DataFrame,
    task_capacity: int = ATTEMPTS_PER_KEY_AND_TASK,
) -> DataFrame:
    """Add ``used`` (the key's usage in the preceding 24 hours) and an ``allowed`` flag to each attempt.

    ``prior_usage_df`` (``key, id, time``) holds finalized usage from days before each key's first attempt here.
    """
    usage_df = _accumulate_usage(
        attempts_df.where("consumes"),
        prior_usage_df.select(*_USAGE_COLUMNS),
        task_capacity,
    )
    usage_deltas = stack_rows(
        [
            {"time": F.col("time"), "id": F.col("id"), "change": 1},
            {
                "time": F.col("time") + DAY,
                "id": F.lit(None).cast("string"),
                "change": -1,
            },
        ]
    )
    # Nulls sort first, so on equal timestamps expiries precede attempts, and an attempt precedes its own usage.
    timeline_df = attempts_df.unionByName(
        usage_df.select("key", usage_deltas), allowMissingColumns=True
    )
    order = ["time", "id", "change"]
    slice_by = time_bucket("time", HOUR)
    running_df = with_running_aggregates(
        timeline_df, ["key"], order, slice_by, {"used": (F.sum, "change")}
    )
    result_df = running_df.where(F.isnull("change")).drop("change").fillna({"used": 0})
    return result_df.withColumn("allowed", F.col("used") < F.col("allowance"))
