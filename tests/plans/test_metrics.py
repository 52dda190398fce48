from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.clock import AS_OF, utc
from tallyhouse.plans.metrics.refresh import LIVE_STORE_METRICS, refresh_metrics
from tallyhouse.plans.metrics.store import provenance_columns
from tallyhouse.sources.raw import SCHEMAS
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import make_df, collect_dicts, collect_tuples, write_sources

# Client, date and amount of one account's invoices.
INVOICE_ROWS = [
    ("x", "2026-06-01", 100),
    ("x", "2026-06-11", 300),
    ("y", "2025-07-01", 5),
    ("y", "2026-07-01", 5),
]


def make_export(snapshot_id="1", invoice_rows=INVOICE_ROWS):
    invoices = [
        {
            "_id": day,
            "AccountId": "a",
            "ClientId": client_id,
            "TotalAmount": amount,
            "Items": [{"Name": client_id}],
        }
        | {
            "Date": make_extended_json_date(day),
            "CreatedTime": make_extended_json_date(day),
        }
        for client_id, day, amount in invoice_rows
    ]
    estimates = [
        {
            "_id": estimate_id,
            "AccountId": "a",
            "Date": make_extended_json_date("2026-01-01"),
        }
        for estimate_id in ("2026-06-01", "open")
    ]
    return make_export_lines(
        snapshot_id,
        accounts=[{"_id": "a"}, {"_id": "idle"}],
        invoices=invoices,
        estimates=estimates,
    )


def make_invoice_versions(account_id="a"):
    return [
        {
            "invoice_id": account_id + day,
            "version_no": 1,
            "account_id": account_id,
            "status": "Paid",
            "client_id": client_id,
        }
        | {"total_amount": Decimal(amount)}
        | dict.fromkeys(("invoice_date", "created_time", "modified_time"), utc(day))
        for client_id, day, amount in INVOICE_ROWS
    ]


def test_metrics_match_hand_computed_values(spark, tmp_path):
    (row,) = collect_dicts(
        jobs.account_metrics_rebuild(
            spark, write_sources(tmp_path, snapshot_lines=make_export())
        )
    )
    assert row == {
        "account_id": "a",
        "business_name": None,
        "created_time": None,
        "invoice_count_30d": 2,
        "avg_invoice_amount": 200.0,
        "invoice_amount_cv": 0.5,
        "avg_line_items": 1.0,
        "repeat_customer_ratio": 0.5,
        "avg_days_between_repeats": 10.0,
        "estimate_count": 2,
        "estimate_to_invoice_rate": 0.5,
        "b2b_clients_present": None,
        "distinct_addresses": None,
        "multi_address_work": None,
        "top_item_names": [{"name": "x", "count": 2}, {"name": "y", "count": 2}],
        "expires_at": utc("2026-07-02"),
    }


def test_rebuild_is_skipped_until_a_new_export_is_complete(spark, tmp_path, warehouse):
    first_source = write_sources(tmp_path / "a", snapshot_lines=make_export())
    second_source = write_sources(
        tmp_path / "b",
        snapshot_lines=make_export() + make_export("2", INVOICE_ROWS[:1]),
    )
    for source, expected_version, expected_count in (
        (first_source, 1, 2),
        (first_source, 1, 2),
        (second_source, 2, 1),
    ):
        metrics_df = jobs.account_metrics_rebuild(spark, source, warehouse.root.uri)
        assert collect_tuples(metrics_df, "invoice_count_30d") == [(expected_count,)]
        assert warehouse.table("src_invoices").version == expected_version


def test_parity_check_counts_consecutive_clean_runs(spark, tmp_path, warehouse):
    matching_source = write_sources(
        tmp_path / "a",
        snapshot_lines=make_export(),
        invoice_versions=make_invoice_versions(),
    )
    drifted_source = write_sources(
        tmp_path / "b",
        snapshot_lines=make_export(),
        invoice_versions=make_invoice_versions()[:2],
    )
    for source in (matching_source, matching_source, drifted_source):
        jobs.metrics_parity_gate(spark, source, warehouse.root.uri)
    runs_df = (
        warehouse.table("parity_runs")
        .read()
        .select("run_no", "clean_streak")
        .distinct()
    )
    assert collect_tuples(runs_df) == [(1, 1), (2, 2), (3, 0)]
    differences = collect_tuples(warehouse.table("parity_differences").read())
    assert differences == [("a", "both", "repeat_customer_ratio", "0.5", "1.0")]


@pytest.fixture
def store(spark, warehouse):
    expiries = [
        (account_id, AS_OF + timedelta(hours=hours))
        for account_id, hours in (("oldest", -9), ("old", -1), ("fresh", 0))
    ]
    expiries_df = make_df(spark, "account_id string, expires_at timestamp", expiries)
    store = warehouse.table("store")
    store.replace(
        expiries_df.withColumns(provenance_columns(LIVE_STORE_METRICS, AS_OF))
    )
    return store


@pytest.fixture
def tick(spark, store):
    accounts_df = make_df(spark, "account_id string", [("new",), ("idle",), ("fresh",)])
    invoices_df = make_df(
        spark,
        SCHEMAS["invoice_versions"],
        make_invoice_versions("new")
        + make_invoice_versions("fresh")
        + make_invoice_versions("technical"),
    )

    def run_refresh(**kwargs):
        return collect_tuples(
            refresh_metrics(store, accounts_df, invoices_df, AS_OF, **kwargs),
            "account_id",
            "reason",
        )

    return run_refresh


def test_refresh_processes_expired_rows_in_batches_and_skips_fresh_rows(store, tick):
    assert tick(batch_size=1) == [("new", "discovered"), ("oldest", "expired")]
    counts = dict(collect_tuples(store.read(), "account_id", "invoice_count_30d"))
    assert counts == {"new": 2, "oldest": 0, "old": None, "fresh": None}
    assert tick(batch_size=1) == [("old", "expired")]
    assert tick() == []


def test_changed_definitions_expire_fresh_rows(tick):
    first_metric, *other_metrics = LIVE_STORE_METRICS
    assert ("fresh", "expired") in tick(
        catalogue=[replace(first_metric, formula="count(client_id)"), *other_metrics]
    )
