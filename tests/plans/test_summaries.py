"""Tests that compare stored latency and price sketches with exact results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.clock import AS_OF, utc
from tallyhouse.plans.logs.latency import PERCENTILES, LatencyStore, latency_between
from tallyhouse.plans.subscriptions.top_prices import (
    PriceSketchStore,
    price_summaries_reconcile,
)
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table
from tests.support import make_df, collect_dicts, run_sql, collect_tuples, write_sources

DURATIONS_BY_PERIOD_SQL = """
WITH timed AS (
    SELECT ts, container, unnest([route, NULL]) AS route, elapsed_ms FROM distinct_logs
    WHERE status_code IS NOT NULL AND container LIKE '%-api' AND route NOT IN ('/health', '/', '')
        AND isfinite(elapsed_ms)
)
SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', ts) WHEN 'day' THEN date_trunc('day', ts) END AS start,
    container, route, list(elapsed_ms ORDER BY elapsed_ms) AS durations
FROM timed, (VALUES ('hour'), ('day'), ('all')) grains(grain) GROUP BY ALL
"""


def assert_close_in_rank(estimate, quantile, sorted_values):
    min_rank = np.searchsorted(sorted_values, estimate) + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    tolerance = 0.01 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def make_requests_df(spark, id_range):
    """Build request logs where request ``n`` has a latency of ``n ** 2`` ms and falls in minute ``n % 3``."""
    ts = (F.lit(AS_OF) + F.make_dt_interval(mins=F.col("id") % 3)).alias("ts")
    request_exprs = (
        "'auth-api' AS container",
        "'/a' AS route",
        "200 AS status_code",
        "double(id * id) AS elapsed_ms",
    )
    return spark.range(id_range.start, id_range.stop).select(
        F.expr("string(id) AS log_id"), ts, *map(F.expr, request_exprs)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_latency_rollup_has_exact_counts_and_bounded_rank_error(
    spark, data_dir, awkward_dir, tables
):
    source = str(data_dir / "sf0.1") if tables == "sample" else awkward_dir
    durations_by_group = {
        tuple(row.values())[:4]: row["durations"]
        for row in run_sql(source, DURATIONS_BY_PERIOD_SQL)
    }
    rows = collect_dicts(jobs.latency_summary_rollup(spark, source))
    assert len(rows) == len(durations_by_group) > 0
    for row in rows:
        durations = durations_by_group[
            row["grain"], row["period_start"], row["container"], row["route"]
        ]
        assert (row["requests"], row["max_ms"]) == (len(durations), durations[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for name, quantile in PERCENTILES.items():
            assert_close_in_rank(row[name], quantile, durations)


def test_minute_sketches_stay_small_and_support_range_queries_with_overlapping_batches(
    spark, warehouse
):
    store = LatencyStore(warehouse)
    for id_range in (range(400_000), range(300_000, 600_000), range(400_000)):
        store.add(make_requests_df(spark, id_range))
    sketch_stats = collect_tuples(
        store.minutes().select("requests", F.length("sketch"))
    )
    assert [request_count for request_count, _ in sketch_stats] == [
        200_000
    ] * 3 and max(size for _, size in sketch_stats) < 60_000

    quantiles = {"p1_3_ms": 0.013, "p99_9_ms": 0.999}
    time_range = AS_OF + timedelta(minutes=1), AS_OF + timedelta(minutes=3)
    [result] = collect_dicts(
        latency_between(
            spark, warehouse.root.uri, *time_range, list(quantiles.values())
        )
    )
    durations = np.array(
        [request_id**2 for request_id in range(600_000) if request_id % 3]
    )
    assert (result["requests"], result["max_ms"]) == (400_000, durations[-1])
    for name, quantile in quantiles.items():
        assert_close_in_rank(result[name], quantile, durations)
    assert store.percentiles(store.minutes(end=AS_OF)).isEmpty()


@pytest.mark.parametrize("stopped_at", range(3))
def test_failed_batch_is_counted_once_when_retried_after_another_batch(
    spark, warehouse, stopped_at
):
    def commit_or_fail(*args):
        if next(commit_counter) == stopped_at:
            raise OSError("stopped by the test")
        original_commit(*args)

    original_commit = Table._commit
    commit_counter = count()
    LatencyStore(warehouse).add(make_requests_df(spark, range(10)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_commit", commit_or_fail)
        LatencyStore(warehouse).add(make_requests_df(spark, range(5, 20)))
    for id_range in (range(15, 30), range(5, 20)):
        LatencyStore(warehouse).add(make_requests_df(spark, id_range))
    assert collect_tuples(LatencyStore(warehouse).minutes(), "requests") == [(10,)] * 3


def make_sale_event(price, day="2026-06-10", intro=None, arrived=None):
    params = {
        "product_id": {"string_value": "plus"},
        "user_price": {"numeric_value": price and Decimal(price)},
        "is_in_intro_offer_period": {"int_value": intro},
    }
    event = {
        "feed": "ios",
        "event_name": "subscription_paid",
        "event_time": utc(day),
        "server_time": arrived,
    }
    return event | {
        "event_params": [{"key": key, "value": value} for key, value in params.items()]
    }


def test_top_prices_match_hand_computed_values_after_two_runs(
    spark, tmp_path, warehouse
):
    events = [
        make_sale_event(price) for price in ("6", "5", "4", "3", "2", "1", "6", None)
    ]
    events += [
        make_sale_event("0.99", intro=1),
        make_sale_event("7", intro=2),
        make_sale_event("9999999999999999.99", "2026-07-01", 1, AS_OF),
    ]
    jobs.sku_top_prices(
        spark, write_sources(tmp_path / "a", billing_events=events), warehouse.root.uri
    )
    events += [
        make_sale_event("5", "2026-05-31T23:59:59", 0, AS_OF + timedelta(days=1))
    ] * 2
    prices_df = jobs.sku_top_prices(
        spark, write_sources(tmp_path / "b", billing_events=events), warehouse.root.uri
    )

    def get_ranking(period, kind):
        filtered_df = prices_df.filter(
            (F.col("period") == period) & (F.col("kind") == kind)
        )
        return [
            (str(price), *counts)
            for _, price, *counts in collect_tuples(
                filtered_df, "price_rank", "price", "uses", "events"
            )
        ]

    assert get_ranking("all", "regular") == [
        ("5.00", 3, 9),
        ("6.00", 2, 9),
        ("1.00", 1, 9),
        ("2.00", 1, 9),
        ("3.00", 1, 9),
    ]
    assert [price for price, _, _ in get_ranking("recent", "regular")] == [
        "6.00",
        "1.00",
        "2.00",
        "3.00",
        "4.00",
    ]
    assert get_ranking("all", "intro") == [
        ("0.99", 1, 2),
        ("9999999999999999.99", 1, 2),
    ]
    assert get_ranking("recent", "intro") == [("0.99", 1, 1)]


def test_high_cardinality_price_sketches_stay_small_with_bounded_count_error(
    spark, warehouse
):
    rng = np.random.default_rng(1)
    store = PriceSketchStore(warehouse)
    cents = rng.permutation(
        np.concatenate([np.arange(1000, 41_000), rng.zipf(1.5, 20_000) % 1000])
    ).tolist()
    sales = [
        (Decimal(amount) / 100, f"2026-06-0{index % 3 + 1}")
        for index, amount in enumerate(cents)
    ]
    for batch_id, batch in (
        ("first", sales[:30_000]),
        ("second", sales[30_000:]),
        ("first", sales[:30_000]),
    ):
        store.add(
            make_df(
                spark,
                SCHEMAS["billing_events"],
                [make_sale_event(str(price), day) for price, day in batch],
            ),
            batch_id,
        )
    assert max(collect_tuples(store.table.read().select(F.length("sketch.sketch")))) < (
        30_000,
    )

    exact_counts = Counter(price for price, day in sales if day != "2026-06-01")
    top_prices = collect_tuples(
        store.top(date(2026, 6, 2), date(2026, 6, 3)),
        "price_rank",
        "price",
        "uses",
        "events",
    )
    assert [price for _, price, _, _ in top_prices] == [
        price for price, _ in exact_counts.most_common(5)
    ]
    assert all(
        event_count == 40_000
        and abs(estimated_count - exact_counts[price]) <= 0.002 * event_count
        for _, price, estimated_count, event_count in top_prices
    )


def test_reconcile_repairs_backdated_edited_and_deleted_sales_without_double_counting(
    spark, tmp_path, warehouse
):
    def write_billing_source(name, events):
        return write_sources(
            tmp_path / name, billing_events=[*unchanged_events, *events]
        )

    unchanged_events = [
        make_sale_event("1", "2026-03-01", arrived=AS_OF),
        make_sale_event("1", "2026-06-01"),
    ]
    warehouse_dir = warehouse.root.uri
    initial_df = price_summaries_reconcile(
        spark,
        write_billing_source(
            "a",
            [make_sale_event("2", "2026-06-02"), make_sale_event("3", "2026-05-03")],
        ),
        warehouse_dir,
    )
    assert collect_tuples(initial_df, "old_events", "events") == [(0, 1)] * 4
    march_folders = PriceSketchStore(warehouse).table.folders["2026-03-01"]

    backdated_event = make_sale_event(
        "5", "2026-06-04", arrived=AS_OF - timedelta(seconds=1)
    )
    changed_events = [
        make_sale_event("4", "2026-06-02"),
        backdated_event,
        make_sale_event("5", "2026-06-04", arrived=AS_OF + timedelta(hours=1)),
    ]
    changed_source = write_billing_source("b", changed_events)
    repairs = collect_tuples(
        price_summaries_reconcile(spark, changed_source, warehouse_dir)
    )
    assert repairs == [
        (date(2026, 5, 3), 1, 0),
        (date(2026, 6, 2), 1, 1),
        (date(2026, 6, 4), 0, 2),
    ]
    table = PriceSketchStore(warehouse).table
    assert (
        sorted(table.folders) == ["2026-03-01", "2026-06-01"]
        and table.folders["2026-03-01"] == march_folders
    )
    assert price_summaries_reconcile(spark, changed_source, warehouse_dir).isEmpty()
    assert PriceSketchStore(warehouse).table.version == table.version

    appended_source = write_billing_source(
        "c",
        [
            *changed_events,
            make_sale_event("5", "2026-06-04", arrived=AS_OF + timedelta(hours=2)),
        ],
    )
    prices_df = jobs.sku_top_prices(spark, appended_source, warehouse_dir).filter(
        "period = 'all'"
    )
    assert collect_tuples(prices_df, "price", "uses", "events") == [
        (1, 2, 6),
        (4, 1, 6),
        (5, 3, 6),
    ]
