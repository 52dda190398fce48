"""Test streaming jobs against a file source with late, duplicate and out-of-order rows."""

from collections import defaultdict
from datetime import timedelta
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.clock import AS_OF, from_micros, utc
from tallyhouse.plans.logs.latency import LatencyStore
from tallyhouse.plans.payments.orders import IDS_PER_RANGE
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming import (
    billing,
    conversions,
    email_limit,
    events,
    intake,
    service_metrics,
    sessions,
    sinks,
    subscriptions,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
    write_sources,
)


def time_at_offset(**offset):
    return AS_OF + timedelta(**offset)


@pytest.fixture
def live(spark, tmp_path):
    """Yield a factory that starts a streaming query on a raw table and returns a blocking ``send_batch`` function."""
    queries, batch_ids = [], count()

    def start_query(table_name, build_writer):
        (tmp_path / "inbox").mkdir()
        queries.append(
            build_writer(
                spark.readStream.schema(SCHEMAS[table_name]).parquet(
                    f"{tmp_path}/inbox/*"
                )
            ).start()
        )

        def send_batch(*rows):
            name = str(next(batch_ids))
            make_df(spark, SCHEMAS[table_name], rows).coalesce(1).write.parquet(
                str(tmp_path / name)
            )
            (tmp_path / name).rename(tmp_path / "inbox" / name)
            queries[0].processAllAvailable()
            return queries[0]

        return send_batch

    yield start_query
    for query in queries:
        query.stop()


def make_event(name, time, event_type="Send invoice", **columns):
    ids = {
        "insert_id": name,
        "source_project": "web",
        "user_id": "u",
        "account_id": "a",
        "device_id": "d",
    }
    return (
        ids
        | {"event_type": event_type, "event_time": time, "upload_time": time}
        | columns
    )


def make_request(name, time, **columns):
    defaults = {
        "container": "invoices-api",
        "severity": "INFO",
        "route": "/a",
        "status_code": 200,
        "elapsed_ms": 7.0,
    }
    return defaults | {"log_id": name, "ts": time, "received_at": time} | columns


def last_batch_with_rows(query):
    return [progress for progress in query.recentProgress if progress.numInputRows][-1]


def count_state_rows(query):
    stateful_progress = [
        progress for progress in query.recentProgress if progress.stateOperators
    ]
    return sum(
        operator.numRowsTotal for operator in stateful_progress[-1].stateOperators
    )


def test_ingestion_drops_late_duplicates_and_keeps_late_events(live, warehouse):
    send_batch = live(
        "product_events",
        lambda stream: events.stream_event_ingestion(stream, warehouse),
    )
    send_batch(
        make_event("old", time_at_offset(days=-400)),
        make_event("new", time_at_offset()),
    )
    send_batch(
        make_event("old", time_at_offset(days=-400)),
        make_event("late", time_at_offset(days=-400, hours=1)),
    )
    assert collect_tuples(
        warehouse.table(events.COUNTERS).read(), "events", "last_event_time"
    ) == [
        (1, time_at_offset()),
        (2, time_at_offset(days=-400, hours=1)),
    ]


def test_late_event_merges_sessions_across_partitions(live, warehouse):
    monday = utc("2026-06-29")
    event_times = [
        monday + timedelta(minutes=minutes) for minutes in (-30, 0, 30, 60.001)
    ]
    send_batch = live(
        "product_events", lambda stream: sessions.stream_sessions(stream, warehouse)
    )
    send_batch(
        make_event("a", event_times[0]),
        make_event("c", event_times[2]),
        make_event("d", event_times[3]),
    )
    assert sessions.SessionStore(warehouse).read().count() == 3
    send_batch(
        make_event("b", event_times[1], "Page shown"), make_event("a", event_times[0])
    )
    merged = collect_tuples(
        sessions.SessionStore(warehouse).read(),
        "session_start",
        "last_event_time",
        "events",
        "sends",
    )
    assert merged == [
        (event_times[0], event_times[2], 3, 2),
        (event_times[3], event_times[3], 1, 1),
    ]


def test_conversion_is_emitted_once_regardless_of_arrival_order(live, warehouse):
    trial_type = "fit_trial_started"
    exposure_type = "fit.proposal_shown"
    send_batch = live(
        "product_events",
        lambda stream: conversions.stream_conversions(stream, stream, warehouse),
    )
    send_batch(make_event("trial", time_at_offset(), trial_type))
    send_batch(
        make_event("edge", time_at_offset(days=-30), exposure_type),
        make_event("early", time_at_offset(days=-30, seconds=-1), exposure_type),
        make_event("trial", time_at_offset(), trial_type),
    )
    send_batch(make_event("other", time_at_offset(days=-30), trial_type))
    conversion_rows = collect_tuples(
        warehouse.table(conversions.CONVERSIONS_TABLE).read(), "trial_id", "exposure_id"
    )
    assert conversion_rows == [("other", "early"), ("other", "edge"), ("trial", "edge")]


def test_late_email_attempt_updates_subsequent_rate_limit_decisions(live, warehouse):
    def make_email_event(name, **offset):
        return make_event(
            name,
            time_at_offset(**offset),
            platform="Web",
            event_properties='{"application": "mail_server"}',
        )

    def get_rejected_ids():
        return collect_tuples(
            email_limit.read_email_decisions(warehouse).filter("NOT allowed"),
            "insert_id",
        )

    send_batch = live(
        "product_events",
        lambda stream: email_limit.stream_email_decisions(stream, warehouse),
    )
    send_batch(*(make_email_event(f"{i:02d}", minutes=i) for i in range(20)))
    assert get_rejected_ids() == []
    send_batch(make_email_event("late", hours=-1))
    assert get_rejected_ids() == [("19",)]


def make_paid_event(subscriber_id, event_date):
    string_params = {"original_transaction_id": "1", "subscription_duration": "1w"}
    event_params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in string_params.items()
    ]
    base_event = {
        "feed": "ios",
        "event_name": "subscription_paid",
        "event_time": utc(event_date),
    }
    return base_event | {"account_id": subscriber_id, "event_params": event_params}


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partitions scanned for each table. Clear the mapping to reset it."""
    scanned_partitions = defaultdict(set)
    original_scan = Table._scan

    def scan_spy(table, folders):
        scanned_partitions[table.folder.name] |= {
            folder.rpartition("=")[2] for folder in folders
        }
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return scanned_partitions


def test_subscription_expiry_follows_event_time_but_ignores_future_dates(
    live, warehouse
):
    def get_statuses():
        return dict(
            collect_tuples(
                subscriptions.SubscriptionStore(warehouse).read(),
                "subscriber_id",
                "status",
            )
        )

    send_batch = live(
        "billing_events",
        lambda stream: subscriptions.stream_subscriptions(stream, warehouse),
    )
    send_batch(make_paid_event("quiet", "2020-03-02"))
    assert get_statuses() == {"quiet": "active"}
    send_batch(make_paid_event("other", "2020-03-10"))
    assert get_statuses() == {"quiet": "expired", "other": "active"}
    send_batch(
        make_paid_event("quiet", "2020-03-09"), make_paid_event("bygone", "2020-03-01")
    )
    query = send_batch(make_paid_event("misdated", "2999-01-01"))
    assert last_batch_with_rows(query).stateOperators[0].numRowsUpdated == 1
    assert get_statuses() == {
        "quiet": "active",
        "other": "active",
        "bygone": "expired",
        "misdated": "active",
    }


def test_subscription_state_function_receives_no_timestamp_columns(
    live, warehouse, monkeypatch
):
    original_track = subscriptions._track

    def track_with_dtype_check(key, batches, state):
        batches = list(batches)
        assert all(batch.select_dtypes("datetime").columns.empty for batch in batches)
        return original_track(key, batches, state)

    monkeypatch.setattr(subscriptions, "_track", track_with_dtype_check)
    send_batch = live(
        "billing_events",
        lambda stream: subscriptions.stream_subscriptions(stream, warehouse),
    )
    send_batch(
        make_paid_event("lapses", "2020-03-02"), make_paid_event("runs", "2020-03-10")
    )
    statuses = collect_tuples(
        subscriptions.SubscriptionStore(warehouse).read(), "subscriber_id", "status"
    )
    assert statuses == [("lapses", "expired"), ("runs", "active")]


def test_subscriptions_count_duplicates_require_subscriber_and_allow_null_app(
    live, warehouse
):
    send_batch = live(
        "billing_events",
        lambda stream: subscriptions.stream_subscriptions(stream, warehouse),
    )
    paid_event = make_paid_event("007", "2020-03-02")
    send_batch(
        paid_event,
        paid_event,
        paid_event | {"feed": None},
        paid_event | {"account_id": None},
        paid_event | {"event_params": None},
    )
    stored_rows = collect_tuples(
        subscriptions.SubscriptionStore(warehouse).read(),
        "app_name",
        "subscriber_id",
        "paid_count",
    )
    assert stored_rows == [(None, "007", 1), ("ios", "007", 2)]


def test_order_upsert_scans_only_affected_partition(live, warehouse, partitions_read):
    send_batch = live(
        "payment_orders",
        lambda stream: billing.stream_payment_orders(stream, warehouse),
    )
    send_batch(
        *(
            {"id": i * IDS_PER_RANGE, "status": 2, "updated_at": time_at_offset()}
            for i in range(3)
        )
    )
    send_batch(
        {"id": IDS_PER_RANGE, "status": 3, "updated_at": time_at_offset(hours=1)}
    )
    assert partitions_read[billing.ORDERS_TABLE] == {"1"}
    assert [
        status
        for _, status in collect_tuples(
            warehouse.table(billing.ORDERS_TABLE).read(), "id", "status"
        )
    ] == [2, 3, 2]


def test_running_stream_vacuums_superseded_files(live, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SWEEP", 2)
    monkeypatch.setattr(sinks, "READERS_GRACE", timedelta(0))
    send_batch = live(
        "payment_orders",
        lambda stream: billing.stream_payment_orders(stream, warehouse),
    )
    for status in (2, 3):
        send_batch(
            {"id": 1, "status": status, "updated_at": time_at_offset(hours=status)}
        )
    assert collect_tuples(
        warehouse.table(billing.ORDERS_TABLE).read_all_files(), "status"
    ) == [(3,)]


def test_deduplicates_within_watermark_without_scanning_event_log(
    live, warehouse, monkeypatch
):
    send_batch = live(
        "product_events",
        lambda stream: events.stream_event_ingestion(stream, warehouse),
    )
    future_event = make_event(
        "wrong clock", utc("2999-01-01"), upload_time=time_at_offset()
    )
    send_batch(make_event("first", time_at_offset()), future_event)
    existing_folders = warehouse.table(events.EVENTS).folders["2026-07-01"]
    original_scan = Table._scan
    scanned_folders = []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, folders: scanned_folders.extend(folders)
        or original_scan(table, folders),
    )

    send_batch(
        make_event("first", time_at_offset()),
        make_event("second", time_at_offset(minutes=-5)),
        make_event("second", time_at_offset(minutes=-5)),
    )
    assert scanned_folders and not set(existing_folders) & set(scanned_folders)
    query = send_batch(make_event("much later", time_at_offset(days=3)), future_event)
    assert count_state_rows(query) == 1
    send_batch(make_event("first", time_at_offset()))
    logged_events = collect_tuples(
        warehouse.table(events.EVENTS).read(), "insert_id", "is_late"
    )
    assert logged_events == [
        ("first", False),
        ("much later", False),
        ("second", False),
        ("wrong clock", True),
    ]


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the physical plan of every ``DataFrame.collect`` call."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def collect_spy(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return plans


def test_batch_is_not_rescanned_for_size_or_late_time_ranges(
    live, warehouse, collected
):
    send_batch = live(
        "product_events",
        lambda stream: events.stream_event_ingestion(stream, warehouse),
    )
    send_batch(make_event("first", time_at_offset()))
    send_batch(
        make_event("late", time_at_offset(days=-1)),
        make_event("timely", time_at_offset(hours=1)),
    )
    assert len(collected) == 1 and "Join" not in collected[0]
    event_log = warehouse.table(events.EVENTS)
    assert (
        from_micros(event_log.state["horizon"])
        == time_at_offset(hours=1) - intake.WATERMARK_DELAY
    )
    assert collect_tuples(event_log.read(), "insert_id", "is_late") == [
        ("first", False),
        ("late", True),
        ("timely", False),
    ]


def test_ingestion_handles_empty_batch_nulls_and_duplicate_ids_with_different_timestamps(
    live, warehouse
):
    send_batch = live(
        "product_events",
        lambda stream: events.stream_event_ingestion(stream, warehouse),
    )
    send_batch()
    assert warehouse.table(events.COUNTERS).read().isEmpty()
    send_batch(
        make_event(None, time_at_offset()),
        make_event(None, time_at_offset()),
        make_event("no upload", time_at_offset(), None, upload_time=None),
    )
    late_event = make_event("late", time_at_offset(days=-1))
    send_batch(
        make_event("moved", time_at_offset(hours=1)),
        make_event("moved", time_at_offset(days=-2)),
        make_event("moved", None),
        late_event,
        late_event,
    )
    counters = collect_tuples(
        warehouse.table(events.COUNTERS).read(),
        "event_type",
        "events",
        "last_event_time",
    )
    assert set(counters) == {
        (None, 1, time_at_offset()),
        ("Send invoice", 1, time_at_offset(days=-1)),
        ("Send invoice", 2, time_at_offset(hours=1)),
    }


def test_closed_sessions_are_appended_and_only_late_events_rewrite_their_partition(
    live, warehouse, partitions_read
):
    old_partition = str((time_at_offset(days=-30) - utc("1970-01-01")).days)
    send_batch = live(
        "product_events", lambda stream: sessions.stream_sessions(stream, warehouse)
    )
    send_batch(
        make_event("old", time_at_offset(days=-30, hours=9)),
        make_event("morning", time_at_offset(hours=1)),
        make_event("noon", time_at_offset(hours=12)),
    )
    initial_folders = warehouse.table(sessions.SESSIONS).folders

    partitions_read.clear()
    query = send_batch(
        make_event("goes on", time_at_offset(hours=12, minutes=30)),
        make_event("evening", time_at_offset(hours=20)),
    )
    folders_after_append = warehouse.table(sessions.SESSIONS).folders
    assert all(
        folders_after_append[day][: len(folders)] == folders
        for day, folders in initial_folders.items()
    )
    assert old_partition not in partitions_read[sessions.SESSIONS]
    assert partitions_read[sessions.SESSION_EVENTS] == {"2026-07-01"}
    assert count_state_rows(query) <= 3

    send_batch(make_event("late", time_at_offset(days=-30, hours=9, minutes=10)))
    folders_after_rewrite = warehouse.table(sessions.SESSIONS).folders
    assert [
        day
        for day in folders_after_rewrite
        if folders_after_rewrite[day] != folders_after_append[day]
    ] == [old_partition]
    counts = collect_tuples(
        sessions.SessionStore(warehouse).read(), "session_start", "events"
    )
    assert [event_count for _, event_count in counts] == [2, 1, 2, 1]


def test_late_event_merges_closed_and_open_sessions(live, warehouse):
    send_batch = live(
        "product_events",
        lambda stream: sessions.stream_sessions(stream, warehouse, timedelta(0)),
    )
    send_batch(
        make_event("closed", time_at_offset()),
        make_event("open", time_at_offset(minutes=60)),
        make_event("goes on", time_at_offset(minutes=70)),
    )
    assert warehouse.table(sessions.SESSIONS).read().count() == 1
    send_batch(
        make_event("bridge", time_at_offset(minutes=30)),
        make_event("inside", time_at_offset(minutes=65)),
    )
    expected = [(time_at_offset(), time_at_offset(minutes=70), 5)]
    assert (
        collect_tuples(
            sessions.SessionStore(warehouse).read(),
            "session_start",
            "last_event_time",
            "events",
        )
        == expected
    )
    send_batch(make_event("another user", time_at_offset(days=1), user_id="v"))
    assert (
        collect_tuples(
            warehouse.table(sessions.SESSIONS).read(),
            "session_start",
            "last_event_time",
            "events",
        )
        == expected
    )


def test_closing_sessions_does_not_collect_or_update_event_log(
    live, warehouse, collected
):
    send_batch = live(
        "product_events", lambda stream: sessions.stream_sessions(stream, warehouse)
    )
    send_batch(
        make_event("eve", time_at_offset(minutes=-10)),
        make_event("midnight", time_at_offset()),
        make_event("open", time_at_offset(days=1)),
    )
    assert collected == []
    closed_sessions = warehouse.table(sessions.SESSIONS)
    event_log = warehouse.table(sessions.SESSION_EVENTS)
    assert (
        closed_sessions.state == {"batch": 1, "longest_days": 1}
        and event_log.state["batch"] == 0
    )
    assert collect_tuples(closed_sessions.read(), "session_start", "events") == [
        (time_at_offset(minutes=-10), 2)
    ]


def test_identical_partial_sessions_merge_stored_sessions_ending_days_apart(
    spark, warehouse
):
    def add_sessions(*intervals):
        schema = "user_id string, session_start timestamp, last_event_time timestamp, events bigint, sends bigint"
        store.add(
            make_df(spark, schema, [("u", *interval, 2, 1) for interval in intervals]),
            {},
        )

    store = sessions.SessionStore(warehouse)
    gap_interval = (time_at_offset(minutes=20), time_at_offset(minutes=40))
    add_sessions(
        (time_at_offset(hours=-9), time_at_offset(hours=-8)),
        (time_at_offset(hours=-1), time_at_offset()),
        (time_at_offset(hours=1), time_at_offset(days=3)),
    )
    add_sessions(gap_interval, gap_interval)
    stored_rows = collect_tuples(
        store.table.read(), "session_start", "last_event_time", "events", "sends"
    )
    assert stored_rows == [
        (time_at_offset(hours=-9), time_at_offset(hours=-8), 2, 1),
        (time_at_offset(hours=-1), time_at_offset(days=3), 8, 4),
    ]
    assert store.table.state["longest_days"] == 4


def test_sessionization_handles_empty_batch_nulls_and_duplicate_ids(live, warehouse):
    send_batch = live(
        "product_events", lambda stream: sessions.stream_sessions(stream, warehouse)
    )
    send_batch()
    assert sessions.SessionStore(warehouse).read().isEmpty()
    invalid_events = [
        make_event("no user", time_at_offset(), user_id=None),
        make_event("no device", time_at_offset(), device_id=None),
    ]
    valid_events = [
        make_event(None, time_at_offset()),
        make_event("no upload", time_at_offset(minutes=5), upload_time=None),
        make_event("?", time_at_offset(days=1), None),
    ]
    send_batch(*invalid_events, *valid_events, *valid_events)
    session_rows = collect_tuples(sessions.SessionStore(warehouse).read())
    assert session_rows == [
        ("u", time_at_offset(), time_at_offset(minutes=5), 2, 2),
        ("u", time_at_offset(days=1), time_at_offset(days=1), 1, None),
    ]


def test_stream_join_evicts_old_state_and_still_matches_late_events(live, warehouse):
    trial_type = "fit_trial_started"
    exposure_type = "fit.proposal_shown"

    def make_quarter_events(quarter):
        exposures = [
            make_event(
                f"shown {quarter}.{n}",
                time_at_offset(days=90 * quarter, minutes=n),
                exposure_type,
            )
            for n in range(20)
        ]
        return *exposures, make_event(
            f"trial {quarter}", time_at_offset(days=90 * quarter, hours=1), trial_type
        )

    send_batch = live(
        "product_events",
        lambda stream: conversions.stream_conversions(stream, stream, warehouse),
    )
    state_sizes = [
        count_state_rows(send_batch(*make_quarter_events(quarter)))
        for quarter in range(3)
    ]
    assert (
        state_sizes[0] == state_sizes[1] == state_sizes[2]
        and not warehouse.table(conversions.LATE_EVENTS).folders
    )

    send_batch(
        make_event("late trial", time_at_offset(days=1), trial_type),
        make_event("late showing", time_at_offset(days=170), exposure_type),
        *make_quarter_events(0),
    )
    send_batch(make_event("next trial", time_at_offset(days=199), trial_type))
    conversions_df = warehouse.table(conversions.CONVERSIONS_TABLE).read()
    expected = {
        "trial 0": 20,
        "trial 1": 20,
        "trial 2": 21,
        "late trial": 20,
        "next trial": 21,
    }
    assert dict(collect_tuples(conversions_df.groupBy("trial_id").count())) == expected


@pytest.mark.parametrize("stored", [300, 3000])
def test_batch_appends_only_updated_and_expired_subscriptions(live, warehouse, stored):
    send_batch = live(
        "billing_events",
        lambda stream: subscriptions.stream_subscriptions(stream, warehouse),
    )
    send_batch(
        *(make_paid_event(f"{n}", "2020-03-05") for n in range(stored)),
        *(make_paid_event(f"ends {n}", "2020-03-01") for n in range(7)),
    )
    previous_snapshot = subscriptions.SubscriptionStore(warehouse).table

    send_batch(*(make_paid_event(f"{n}", "2020-03-10") for n in range(200)))
    store = subscriptions.SubscriptionStore(warehouse)
    assert set(previous_snapshot.read().inputFiles()) < set(
        store.table.read().inputFiles()
    )
    assert store.table.read().count() - previous_snapshot.read().count() == 207
    counts = collect_tuples(store.read().groupBy("status", "paid_count").count())
    assert counts == [
        ("active", 1, stored - 200),
        ("active", 2, 200),
        ("expired", 1, 7),
    ]


def test_late_request_updates_windows_using_only_sketches(live, warehouse):
    send_batch = live(
        "request_logs", lambda logs: service_metrics.follow_latencies(logs, warehouse)
    )
    send_batch(
        *(
            make_request(str(n), time_at_offset(minutes=n % 2), elapsed_ms=float(n))
            for n in range(1, 20)
        )
    )
    send_batch(make_request("newest", time_at_offset(days=1)))
    send_batch(
        make_request("late", time_at_offset(), elapsed_ms=500.0),
        make_request("1", time_at_offset(minutes=1), elapsed_ms=1.0),
    )
    windows_df = (
        warehouse.table(service_metrics.LATENCIES)
        .read()
        .filter(F.col("window_start") == time_at_offset())
    )
    assert collect_tuples(windows_df, "requests", "p50_ms", "p95_ms", "p99_ms") == [
        (20, 10.0, 19.0, 500.0)
    ]
    store = LatencyStore(warehouse, service_metrics.LATENCIES)
    assert "elapsed_ms" not in store.counted.read().columns and collect_tuples(
        store.newest.read(), "log_id"
    ) == [("late",)]


def test_late_rows_update_top_routes_without_streaming_state(live, warehouse):
    send_batch = live(
        "request_logs",
        lambda logs: service_metrics.follow_top_routes(logs, warehouse, limit=1),
    )
    query = send_batch(make_request("5", time_at_offset(days=1)))
    send_batch(
        make_request("1", time_at_offset()),
        make_request("2", time_at_offset(minutes=50)),
    )
    send_batch(
        make_request("1", time_at_offset()),
        make_request("3", time_at_offset(), route="/b"),
        make_request("4", time_at_offset(), route="/b", elapsed_ms=20.0),
    )
    assert collect_tuples(
        warehouse.table(service_metrics.TOP_ROUTES).read(),
        "window_start",
        "route",
        "p95_ms",
    ) == [
        (time_at_offset(), "/b", 23.5),
        (time_at_offset(minutes=50), "/a", 9.75),
        (time_at_offset(days=1), "/a", 9.75),
    ]
    assert query.lastProgress.stateOperators == []


def test_latency_quantiles_of_large_window_are_within_rank_tolerance(spark, tmp_path):
    latencies = np.random.default_rng(1).permutation(20_000).tolist()
    logs = [
        make_request(
            str(latency),
            time_at_offset(),
            elapsed_ms=float(latency),
            received_at=time_at_offset(seconds=latency % 7),
        )
        for latency in latencies
    ]
    windows = collect_dicts(
        jobs.stream_latency_quantiles(spark, write_sources(tmp_path, request_logs=logs))
    )
    assert len(windows) == 5
    for window in windows:
        assert window["requests"] == 20_000
        assert [
            window[name] for name in ("p50_ms", "p95_ms", "p99_ms")
        ] == pytest.approx([10_000, 19_000, 19_800], abs=50)


def test_incremental_replay_adds_new_rows_regardless_of_lateness(
    spark, tmp_path, warehouse
):
    logs = [make_request("1", time_at_offset())]
    jobs.stream_request_rates(
        spark, write_sources(tmp_path / "a", request_logs=logs), warehouse.root.uri
    )
    logs += [
        make_request("2", time_at_offset(), received_at=time_at_offset(hours=1)),
        make_request(
            "3", time_at_offset(hours=-2), received_at=time_at_offset(hours=2)
        ),
    ]
    rates_df = jobs.stream_request_rates(
        spark, write_sources(tmp_path / "b", request_logs=logs), warehouse.root.uri
    )
    assert collect_tuples(rates_df, "requests") == [(1,)] * 5 + [(2,)] * 5

    logs += [
        make_request("4", time_at_offset(hours=-2), received_at=time_at_offset(days=9)),
        make_request("5", utc("1969-12-31T23:58"), received_at=time_at_offset()),
    ]
    rates_df = jobs.stream_request_rates(
        spark, write_sources(tmp_path / "c", request_logs=logs), warehouse.root.uri
    )
    assert [
        requests for _, requests in collect_tuples(rates_df, "window_start", "requests")
    ] == [1] * 5 + [2] * 10


def test_replay_ingests_rows_with_backdated_upload_time(spark, tmp_path, warehouse):
    first_event = make_event("first", time_at_offset(hours=2))
    backdated_event = make_event("backdated", time_at_offset(hours=1))
    jobs.stream_event_intake(
        spark,
        write_sources(tmp_path / "a", product_events=[first_event]),
        warehouse.root.uri,
    )
    updated_source_dir = write_sources(
        tmp_path / "b", product_events=[first_event, backdated_event]
    )
    counters_df = jobs.stream_event_intake(
        spark, updated_source_dir, warehouse.root.uri
    )
    assert collect_tuples(counters_df, "events", "first_event_time") == [
        (2, time_at_offset(hours=1))
    ]


def test_subscription_replay_resumes_with_later_as_of_time(spark, tmp_path, warehouse):
    source_dir = write_sources(
        tmp_path,
        billing_events=[
            make_paid_event("a", "2020-03-02"),
            make_paid_event("b", "2020-03-10"),
        ],
    )
    for as_of_date, expected_statuses in {
        "2020-03-09": ["active"],
        "2020-03-11": ["expired", "active"],
    }.items():
        result_df = jobs.stream_subscription_state(
            spark, source_dir, warehouse.root.uri, utc(as_of_date)
        )
        assert [
            status for _, status in collect_tuples(result_df, "subscriber_id", "status")
        ] == expected_statuses


def test_small_replay_limits_state_partitions_and_preserves_spark_conf(
    spark, tmp_path, warehouse
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "2000")
    events_at_midnight = [
        make_event("first", time_at_offset(minutes=-1)),
        make_event("second", time_at_offset()),
    ]
    source_dir = write_sources(tmp_path, product_events=events_at_midnight)
    assert collect_tuples(
        jobs.stream_activity_sessions(isolated_spark, source_dir, warehouse.root.uri),
        "events",
    ) == [(2,)]
    state_metadata_df = spark.read.load(
        (warehouse.root / sessions.SESSIONS / "_checkpoint").uri, "state-metadata"
    )
    assert set(collect_tuples(state_metadata_df, "numPartitions")) == {
        (spark.sparkContext.defaultParallelism,)
    }
    assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "2000"
