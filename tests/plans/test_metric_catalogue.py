"""Test that metrics are computed from their definitions and that a definition change recomputes only that metric."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyhouse.clock import AS_OF
from tallyhouse.plans.metrics.catalogue import CLIENTS, ESTIMATES, INVOICES, Metric
from tallyhouse.plans.metrics.store import (
    EXPORT_METRICS_TABLE,
    MetricStore,
    metrics_backfill,
)
from tallyhouse.sources.warehouse import Table
from tests.support import assert_matches_sql, make_df, collect_tuples

INVOICE_COUNT_METRIC = Metric("invoices", "bigint", "count(*)", INVOICES, "30 days")
LARGEST_INVOICE_METRIC = Metric(
    "largest",
    "double",
    "max(total_amount) FILTER (WHERE client_id != 'A b')",
    INVOICES,
    "30 days",
)
QUOTE_COUNT_METRIC = Metric("quotes", "bigint", "count(*)", ESTIMATES)
AN_HOUR_LATER = AS_OF + timedelta(hours=1)


@pytest.fixture
def backfill(spark, warehouse):
    """Return a backfill function for a store seeded with ``INVOICE_COUNT_METRIC`` and ``LARGEST_INVOICE_METRIC``."""
    invoice_rows = [
        ("a", "x", AS_OF - timedelta(days=days), amount)
        for days, amount in ((0, 9.0), (30, 5.0), (31, 7.0))
    ]
    tables = {
        "invoices": make_df(
            spark,
            "account_id string, client_id string, invoice_date timestamp, total_amount double",
            invoice_rows,
        ),
        "estimates": make_df(
            spark, "account_id string, estimate_date timestamp", [("idle", None)]
        ),
    }

    def run_backfill(
        *catalogue,
        as_of=AN_HOUR_LATER,
        accounts=("a", "idle"),
        input_tables=tuple(tables)
    ):
        accounts_df = make_df(
            spark, "account_id string", [(account_id,) for account_id in accounts]
        )
        store = MetricStore(warehouse.table("metrics"), catalogue)
        changes_df = store.backfill(
            accounts_df, {name: tables[name] for name in input_tables}, as_of
        )
        return collect_tuples(
            changes_df,
            "account_id",
            "metric",
            "action",
            "old_value",
            "new_value",
            "computed_at",
        )

    assert [
        row[4]
        for row in run_backfill(
            INVOICE_COUNT_METRIC, LARGEST_INVOICE_METRIC, as_of=AS_OF
        )
    ] == [1, 5, 0, None]
    return run_backfill


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_default_catalogue_matches_invoice_metrics_mart(
    spark, data_dir, awkward_dir, warehouse, tables
):
    source = str(data_dir / "sf0.01") if tables == "sample" else awkward_dir
    metrics_backfill(spark, source, warehouse.root.uri)
    assert_matches_sql(
        MetricStore(warehouse.table(EXPORT_METRICS_TABLE)).current(),
        "invoice_metrics_mart",
        source,
    )


def test_fingerprint_changes_on_every_edit_except_whitespace_case_and_name():
    cosmetic_edits = [
        {"formula": "MAX( total_amount )\n filter(where client_id!='A b')"},
        {"window": "30  DAYS"},
        {"name": "x"},
    ]
    semantic_edits = [
        {"formula": LARGEST_INVOICE_METRIC.formula.replace("'A b'", "'A  b'")},
        {"formula": LARGEST_INVOICE_METRIC.formula.replace("'A b'", "'a b'")},
        {"formula": LARGEST_INVOICE_METRIC.formula.replace("max", "min")},
        {"window": "31 days"},
        {"window": None},
        {"type": "bigint"},
        {"inputs": replace(INVOICES, dated_by="created_time")},
        {"inputs": CLIENTS},
        {"inputs": replace(CLIENTS, figures=("count(*) AS invoices",))},
    ]
    assert {
        replace(LARGEST_INVOICE_METRIC, **edit).stamp for edit in cosmetic_edits
    } == {LARGEST_INVOICE_METRIC.stamp}
    assert len(
        {
            LARGEST_INVOICE_METRIC.stamp,
            *(replace(LARGEST_INVOICE_METRIC, **edit).stamp for edit in semantic_edits),
        }
    ) == 1 + len(semantic_edits)


def test_definition_change_recomputes_only_that_metric(warehouse, backfill):
    updated_metric = replace(LARGEST_INVOICE_METRIC, window="90 days")
    assert collect_tuples(
        MetricStore(
            warehouse.table("metrics"), [INVOICE_COUNT_METRIC, updated_metric]
        ).current()
    )[0] == ("a", 1, None)
    assert backfill(INVOICE_COUNT_METRIC, updated_metric)[:2] == [
        ("a", "invoices", "kept", 1, 1, AS_OF),
        ("a", "largest", "recomputed", 5, 9, AN_HOUR_LATER),
    ]
    version = warehouse.table("metrics").version
    assert {
        row[2]
        for row in backfill(INVOICE_COUNT_METRIC, updated_metric, input_tables=())
    } == {"kept"}
    assert warehouse.table("metrics").version == version


def test_new_metric_is_null_until_backfill_commits_and_reads_only_its_inputs(
    warehouse, backfill, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped by the test")

    def get_quote_counts():
        return collect_tuples(
            MetricStore(
                warehouse.table("metrics"), [INVOICE_COUNT_METRIC, QUOTE_COUNT_METRIC]
            ).current(),
            "account_id",
            "quotes",
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_commit", fail_commit)
        backfill(INVOICE_COUNT_METRIC, QUOTE_COUNT_METRIC)
    assert get_quote_counts() == [("a", None), ("idle", None)]
    assert ("idle", "quotes", "added", None, 1, AN_HOUR_LATER) in backfill(
        INVOICE_COUNT_METRIC, QUOTE_COUNT_METRIC, input_tables=["estimates"]
    )
    assert (
        get_quote_counts() == [("a", 0), ("idle", 1)]
        and "largest" in warehouse.table("metrics").read().columns
    )


def test_new_accounts_and_expired_rows_are_fully_computed(backfill):
    assert [row[2] for row in backfill(INVOICE_COUNT_METRIC, accounts=["new"])] == [
        "kept",
        "kept",
        "added",
    ]
    after_expiry = AS_OF + timedelta(days=1, seconds=1)
    assert [row[2] for row in backfill(INVOICE_COUNT_METRIC, as_of=after_expiry)] == [
        "recomputed",
        "recomputed",
        "kept",
    ]


def test_rejects_column_name_collisions(warehouse):
    with pytest.raises(ValueError, match="name of its own"):
        MetricStore(
            warehouse.table("metrics"),
            [
                INVOICE_COUNT_METRIC,
                replace(LARGEST_INVOICE_METRIC, name="invoices_stamp"),
            ],
        )
