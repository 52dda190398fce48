"""Latency percentiles for any period, computed from compact per-minute summaries.

Percentiles cannot be averaged, but KLL sketches (Karnin, Lang and Liberty, 2016) keep their accuracy when merged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.times import DAY, in_time_range
from tallyhouse.operators.merge import iter_pending_batches, filter_new_rows
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.operators.summaries import AggregateTable
from tallyhouse.plans.logs.requests import filter_timed_requests
from tallyhouse.session import configure_session
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

# A sketch is exact up to this many values. It retains at most three times as many, with a rank error of 0.15%.
SKETCH_SIZE = 2048
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
CUTOFFS = (utc("2026-06-29T15:10"),)

_KEYS = ["day", "minute", "container", "route"]
_MERGE_AGGREGATES = {
    "requests": F.sum,
    "max_ms": F.max,
    "sketch": partial(F.kll_merge_agg_double, k=SKETCH_SIZE),
}


class LatencyStore:
    """Stores the request count, maximum latency and latency sketch per container, route and minute.

    Sketches cannot detect duplicates, so processed log IDs are tracked in a second table. The latest batch's new
    requests are staged in a third until both tables have applied them, so an interrupted batch can be resumed.
    """

    def __init__(self, warehouse: Warehouse, name: str = "latency"):
        table = warehouse.table(
            f"{name}_summaries", partition_by="day", cluster_by=["minute"]
        )
        self.summaries = AggregateTable(table, _KEYS, _MERGE_AGGREGATES)
        self.counted = warehouse.table(
            f"{name}_counted_ids", partition_by="day", cluster_by=["ts"]
        )
        self.newest = warehouse.table(f"{name}_newest_requests")

    def add(self, logs: DataFrame, state: dict | None = None) -> None:
        """Merge a batch of logs into the summaries, deduplicating requests within and across batches.

        ``state`` is committed with the updated summaries.
        """
        self.finish()
        requests = (
            filter_timed_requests(logs)
            .drop("status_code")
            .withColumn("day", F.to_date("ts"))
        )
        self.counted.create_if_absent(
            requests.select("log_id", "ts", "day").schema
        ).compact()
        self.newest.replace(
            filter_new_rows(self.counted, requests, ["log_id"], "ts"), state
        )
        self.finish()

    def finish(self) -> None:
        """Apply the staged batch to the summary and processed-ID tables, skipping any that already has it."""
        applied_state = {"taken": self.newest.last_write}
        if self.summaries.table.state.get("taken") != self.newest.last_write:
            by_minute = (
                self.newest.read()
                .withColumn("minute", F.date_trunc("minute", "ts"))
                .groupBy(*_KEYS)
            )
            batch_summaries = by_minute.agg(
                F.count("*").alias("requests"),
                F.max("elapsed_ms").alias("max_ms"),
                F.kll_sketch_agg_double("elapsed_ms", SKETCH_SIZE).alias("sketch"),
            )
            self.summaries.fold(batch_summaries, self.newest.state | applied_state)
        if self.counted.state.get("taken") != self.newest.last_write:
            self.counted.write(
                self.newest.read().select("log_id", "ts", "day"), state=applied_state
            )

    def minutes(
        self,
        start: datetime | Column | None = None,
        end: datetime | Column | None = None,
    ) -> DataFrame:
        """Return summaries for minutes starting in ``[start, end)``, with partition pruning by day."""
        start_day = None if start is None else F.to_date(F.lit(start))
        end_day_exclusive = (
            None if end is None else F.date_add(F.to_date(F.lit(end)), 1)
        )
        return self.summaries.table.read().filter(
            in_time_range("day", start_day, end_day_exclusive)
            & in_time_range("minute", start, end)
        )

    def percentiles(
        self,
        summaries: DataFrame,
        *group_by: ColumnOrName,
        fractions: Mapping[str, float] = PERCENTILES,
    ) -> DataFrame:
        """Return exact ``requests`` and ``max_ms`` per group, plus approximate quantiles (always observed values)."""
        quantiles = F.kll_sketch_get_quantile_double(
            "sketch", F.lit([float(rank) for rank in fractions.values()])
        )
        merged = self.summaries.merged(summaries, *group_by).filter(
            F.col("requests") > 0
        )
        return merged.withColumns(
            {name: quantiles[index] for index, name in enumerate(fractions)}
        ).drop("sketch")


def latency_summary_rollup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Merge newly received logs into per-minute latency summaries, and return hourly, daily and overall percentiles.

    Logs are split into batches by arrival time at each cutoff, with a final batch for the remainder. A null ``route``
    marks the rollup across all of a container's routes.
    """
    logs = read_raw(spark, source_dir, "request_logs")
    store = LatencyStore(Warehouse(spark, warehouse_dir))
    store.finish()
    for batch, state in iter_pending_batches(
        logs, "received_at", cutoffs, store.summaries.table
    ):
        store.add(batch, state)
    if not store.summaries.table.exists:
        store.add(logs.limit(0))

    hourly = store.summaries.merged(
        store.minutes(),
        F.date_trunc("hour", "minute").alias("hour"),
        "container",
        "route",
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": F.date_trunc("day", "hour"),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = hourly.select(
        "*",
        stack_rows(
            {"grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ),
    )
    rollup_rows = periods.withColumn("route", F.explode(F.array("route", F.lit(None))))
    return store.percentiles(rollup_rows, "grain", "period_start", "container", "route")


def latency_between(
    spark: SparkSession,
    warehouse_dir: str,
    start: datetime = AS_OF - DAY,
    end: datetime = AS_OF,
    quantiles: Sequence[float] = tuple(PERCENTILES.values()),
) -> DataFrame:
    """Return latency quantiles per container and route over a range of whole minutes, using only stored summaries."""
    store = LatencyStore(Warehouse(configure_session(spark), warehouse_dir))
    fractions = {
        f"p{100 * quantile:g}_ms".replace(".", "_"): quantile for quantile in quantiles
    }
    return store.percentiles(
        store.minutes(start, end), "container", "route", fractions=fractions
    )
