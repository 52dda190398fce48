"""Compute request rate, error, latency and memory metrics over five-minute windows of the service logs.

Each job stores its deduplicated input in a table partitioned by day; the quantile job stores sketches instead. Each
micro-batch recomputes the windows affected by its new rows from that table and overwrites the stored results. There is
no watermark or streaming state: a row that arrives days late updates its window like any other, and the latest windows
are visible immediately.
"""

from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.logic import share_where
from tallyhouse.functions.times import MINUTE, SECOND
from tallyhouse.operators.merge import TimeSpans
from tallyhouse.operators.picks import latest, top_per_key
from tallyhouse.plans.logs.latency import LatencyStore
from tallyhouse.plans.logs.requests import (
    filter_api_requests,
    is_probe,
    filter_timed_requests,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.replay import StreamReplay
from tallyhouse.streaming.sinks import store_new_events, build_table_writer

RATES = "stream_request_rates"
LATENCIES = "stream_latencies"
TOP_ROUTES = "stream_top_routes"
MEMORY = "stream_memory"

WINDOW, SLIDE = 5 * MINUTE, MINUTE
MAIN_SERVICE = "invoices-api"

# Upper bounds of the latency histogram buckets, in milliseconds.
LATENCY_BUCKETS = [5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000]

_REPLAY_COLUMNS = [
    "log_id",
    "ts",
    "received_at",
    "container",
    "route",
    "status_code",
    "elapsed_ms",
    "memory_bytes",
]


def _filter_main_service_requests(logs: DataFrame) -> DataFrame:
    return filter_timed_requests(logs.filter(F.col("container") == MAIN_SERVICE))


def _with_window_start(df: DataFrame, time_col: str, slide: timedelta) -> DataFrame:
    window = F.window(
        time_col, f"{WINDOW // SECOND} seconds", f"{slide // SECOND} seconds"
    )
    return df.withColumn("window_start", window.start)


class _AffectedWindows:
    """The time windows that contain a micro-batch's new rows."""

    def __init__(self, new_rows: DataFrame, slide: timedelta):
        self._slide = slide
        self._starts = stage(
            _with_window_start(new_rows, "ts", slide).select("window_start").distinct()
        )
        self._covered = TimeSpans.of(self._starts, "window_start", WINDOW)

    def members(self, table: Table, time_col: str) -> DataFrame:
        """Return each stored row once per affected window that contains it."""
        stored_rows = self._covered.read(table, time_col)
        return _with_window_start(stored_rows, time_col, self._slide).join(
            self._starts, "window_start", "left_semi"
        )

    def commit(self, target: Table, updated: DataFrame, state: dict) -> None:
        updated = updated.withColumn("day", F.to_date("window_start"))
        days = self._covered.days
        unchanged = (
            target.create_if_absent(updated.schema)
            .read(days)
            .join(self._starts, "window_start", "left_anti")
        )
        target.write(updated.unionByName(unchanged), replacing=days, state=state)


def _stream_window_aggregates(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    slide: timedelta,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain ``table_name`` by applying ``aggregate`` to the deduplicated rows of each ``window_start``."""
    log = warehouse.table(
        f"{table_name}_log", partition_by="event_day", cluster_by=["ts"]
    )
    target = warehouse.table(table_name, partition_by="day")

    def process_batch(batch: DataFrame, state: dict) -> None:
        affected_windows = _AffectedWindows(
            store_new_events(log, batch, state, "log_id", "ts"), slide
        )
        affected_windows.commit(
            target, aggregate(affected_windows.members(log, "ts")), state
        )

    return build_table_writer(stream, target, process_batch, log)


def follow_request_rates(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Compute each service's non-probe requests per second and its server error ratio, every minute."""

    def aggregate(requests: DataFrame) -> DataFrame:
        return requests.groupBy("container", "window_start").agg(
            F.count("*").alias("requests"),
            (F.count_if(~is_probe()) / (WINDOW // SECOND)).alias("per_second"),
            share_where(F.col("status_code").between(500, 599)).alias("error_ratio"),
        )

    return _stream_window_aggregates(
        filter_api_requests(logs), warehouse, RATES, SLIDE, aggregate
    )


def follow_latencies(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Compute the main service's latency quantiles every minute by merging each window's per-minute sketches.

    A late row updates the stored sketch for its minute, so earlier requests are never re-aggregated.
    """
    store = LatencyStore(warehouse, LATENCIES)
    target = warehouse.table(LATENCIES, partition_by="day")

    def process_batch(batch: DataFrame, state: dict) -> None:
        store.finish()
        if store.summaries.table.state.get("batch") != state["batch"]:
            store.add(batch, state)
        affected_windows = _AffectedWindows(store.newest.read(), SLIDE)
        sketches = affected_windows.members(store.summaries.table, "minute")
        affected_windows.commit(
            target, store.percentiles(sketches, "window_start").drop("max_ms"), state
        )

    return build_table_writer(
        _filter_main_service_requests(logs),
        target,
        process_batch,
        store.summaries.table,
        store.counted,
        store.newest,
    )


def follow_memory(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Compute each service's latest and peak memory reading per window."""

    def aggregate(readings: DataFrame) -> DataFrame:
        return readings.groupBy("container", "window_start").agg(
            F.max("ts").alias("last_ts"),
            latest("memory_bytes", "ts", "log_id").alias("last_bytes"),
            F.max("memory_bytes").alias("peak_bytes"),
        )

    memory_readings = logs.filter(F.isnotnull("memory_bytes")).select(
        "log_id", "ts", "container", "memory_bytes"
    )
    return _stream_window_aggregates(
        memory_readings, warehouse, MEMORY, WINDOW, aggregate
    )


def histogram_percentile(
    percentile: int, request_count: Column, cumulative_counts: Column
) -> Column:
    """Estimate a percentile from cumulative ``LATENCY_BUCKETS`` counts by linear interpolation within its bucket."""
    target_rank = percentile * request_count / 100
    counts = [F.lit(0), *(cumulative_counts[i] for i in range(len(LATENCY_BUCKETS)))]
    estimates = [
        F.when(
            high_count >= target_rank,
            low + (high - low) * (target_rank - low_count) / (high_count - low_count),
        )
        for (low, high), (low_count, high_count) in zip(
            pairwise([0, *LATENCY_BUCKETS]), pairwise(counts), strict=True
        )
    ]
    return F.coalesce(*estimates, F.lit(float(LATENCY_BUCKETS[-1])))


def follow_top_routes(
    logs: DataFrame, warehouse: Warehouse, limit: int = 10
) -> DataStreamWriter:
    """Rank the main service's busiest routes per window. Late rows can move any route into a stored ranking."""

    def aggregate(requests: DataFrame) -> DataFrame:
        histogram = F.array(
            *(F.count_if(F.col("elapsed_ms") <= bound) for bound in LATENCY_BUCKETS)
        )
        route_stats = requests.groupBy("window_start", "route").agg(
            F.count("*").alias("requests"), histogram.alias("histogram")
        )
        return top_per_key(
            route_stats,
            ["window_start"],
            [F.desc("requests"), "route"],
            limit,
            "route_rank",
        ).select(
            "window_start",
            "route_rank",
            "route",
            "requests",
            (F.col("requests") / (WINDOW // SECOND)).alias("per_second"),
            histogram_percentile(95, F.col("requests"), F.col("histogram")).alias(
                "p95_ms"
            ),
        )

    return _stream_window_aggregates(
        _filter_main_service_requests(logs), warehouse, TOP_ROUTES, WINDOW, aggregate
    )


def _replay_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    writer_factory: Callable[..., DataStreamWriter],
    table_name: str,
) -> DataFrame:
    logs = read_raw(spark, source_dir, "request_logs").select(*_REPLAY_COLUMNS)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = StreamReplay(logs, "received_at", warehouse, table_name)
    replay.run(lambda: writer_factory(replay.stream(), warehouse))
    return warehouse.table(table_name).read().drop("day")


def stream_request_rates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream each service's request rate and server error ratio over a five-minute sliding window."""
    return _replay_logs(spark, source_dir, warehouse_dir, follow_request_rates, RATES)


def stream_latency_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the main service's p50, p95 and p99 latency over a five-minute sliding window."""
    return _replay_logs(spark, source_dir, warehouse_dir, follow_latencies, LATENCIES)


def stream_top_routes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the ten busiest routes and their p95 latency per five-minute tumbling window."""
    return _replay_logs(spark, source_dir, warehouse_dir, follow_top_routes, TOP_ROUTES)


def stream_memory_gauge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream each service's latest and peak memory reading per five-minute tumbling window."""
    return _replay_logs(spark, source_dir, warehouse_dir, follow_memory, MEMORY)
