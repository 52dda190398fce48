"""Tests for the invoice mirror with out-of-order commits and deleted invoices."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.clock import utc
from tallyhouse.plans.invoices.mirror import InvoiceMirror, mirror_reconcile
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.support import assert_matches_sql, make_df, collect_tuples, write_sources


def version(invoice, number, modified_time, month, amount=1):
    record = {
        "invoice_id": invoice,
        "version_no": number,
        "modified_time": utc(modified_time),
        "account_id": "a",
    }
    invoice_date = month and utc(f"2026-{month}-05")
    return record | {
        "invoice_date": invoice_date,
        "total_amount": Decimal(amount),
        "status": "NotPaid",
    }


MERGED_VERSIONS = [
    version("stays", 1, "2026-01-05", "01"),
    version("moves", 1, "2026-02-05", "02"),
    version("erased", 1, "2026-03-05", None),
    version("newest", 1, "2026-06-20", "06"),
]
VERSION_ONE_SECOND_LATE = version("second", 1, "2026-06-19T23:59:59", "04", 10)
VERSION_ONE_MONTH_LATE = version("month", 1, "2026-05-20", "05", 100)
UPDATED_VERSIONS = [
    MERGED_VERSIONS[0],
    MERGED_VERSIONS[1],
    version("moves", 2, "2026-02-06", "05"),
    MERGED_VERSIONS[3],
    VERSION_ONE_MONTH_LATE,
    VERSION_ONE_MONTH_LATE,
]


def make_versions_df(spark, rows):
    return make_df(spark, SCHEMAS["invoice_versions"], rows)


@pytest.fixture
def mirror(spark, warehouse):
    InvoiceMirror(warehouse).merge(make_versions_df(spark, MERGED_VERSIONS))
    return InvoiceMirror(warehouse)


def test_merge_loads_late_rows_within_lookback_without_rewriting_partitions(
    spark, mirror
):
    source_df = make_versions_df(
        spark, [*MERGED_VERSIONS, VERSION_ONE_SECOND_LATE, VERSION_ONE_MONTH_LATE]
    )
    folders_before = mirror.table.folders
    for lookback_days, new_months in {
        0: [],
        1: ["2026-04"],
        31: ["2026-04", "2026-05"],
    }.items():
        mirror.merge(source_df, timedelta(days=lookback_days))
        assert mirror.table.folders.items() >= folders_before.items()
        assert sorted(mirror.table.folders.keys() - folders_before) == new_months
    assert mirror.watermark() == utc("2026-06-20")


@pytest.mark.parametrize("reconcile", [True, False])
def test_reports_include_backdated_invoices(spark, tmp_path, warehouse, reconcile):
    jobs.invoice_mirror_merge(
        spark,
        write_sources(tmp_path / "a", invoice_versions=MERGED_VERSIONS),
        warehouse.root.uri,
        (),
    )
    source = write_sources(
        tmp_path / "b",
        invoice_versions=[
            *MERGED_VERSIONS,
            VERSION_ONE_SECOND_LATE,
            VERSION_ONE_MONTH_LATE,
        ],
    )
    jobs.invoice_mirror_merge(
        spark, source, warehouse.root.uri, (), reconcile=reconcile
    )
    balances_df = jobs.invoice_balances(spark, source, warehouse.root.uri)
    assert collect_tuples(balances_df, "total_amount") == [(Decimal(114),)]
    assert (
        any("mirror_invoices" in path for path in balances_df.inputFiles()) == reconcile
    )


def test_reconcile_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path, warehouse, mirror
):
    source = write_sources(tmp_path, invoice_versions=UPDATED_VERSIONS)
    assert collect_tuples(mirror_reconcile(spark, source, warehouse.root.uri)) == [
        ("erased", "removed", 1, "undated", None, None),
        ("month", "inserted", None, None, 1, "2026-05"),
        ("moves", "updated", 1, "2026-02", 2, "2026-05"),
        ("newest", "unchanged", 1, "2026-06", 1, "2026-06"),
        ("stays", "unchanged", 1, "2026-01", 1, "2026-01"),
    ]
    assert warehouse.last_report("mirror_reconcile")["months"] == {
        "2026-05": {"inserted": 1, "updated": 1, "removed": 0},
        "undated": {"inserted": 0, "updated": 0, "removed": 1},
    }
    before = mirror.table
    after = InvoiceMirror(warehouse).table
    assert (
        sorted(after.folders) == ["2026-01", "2026-05", "2026-06"]
        and after.read().count() == 4
    )
    assert all(
        after.folders[month] == before.folders[month]
        for month in ("2026-01", "2026-06")
    )

    assert set(
        collect_tuples(mirror_reconcile(spark, source, warehouse.root.uri), "action")
    ) == {("unchanged",)}
    assert InvoiceMirror(warehouse).table.version == after.version


def test_reconcile_detects_update_with_unchanged_version_number(spark, mirror):
    edited_versions = [
        *MERGED_VERSIONS[1:],
        MERGED_VERSIONS[0] | {"total_amount": Decimal(2)},
    ]
    assert collect_tuples(
        mirror.reconcile(make_versions_df(spark, edited_versions)).filter(
            "action = 'updated'"
        ),
        "invoice_id",
    ) == [("stays",)]
    assert collect_tuples(mirror.table.read(["2026-01"]), "total_amount") == [
        (Decimal(2),)
    ]


@pytest.mark.parametrize(
    "stopped_at", [(Table, "_commit"), (Warehouse, "report"), (Table, "record")]
)
def test_failed_reconcile_records_no_sync_state_and_completes_on_retry(
    spark, warehouse, mirror, stopped_at
):
    def raise_os_error(*_):
        raise OSError("stopped by the test")

    source_df = make_versions_df(spark, UPDATED_VERSIONS)
    sync_state = {"caught_up_with": "later"}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(*stopped_at, raise_os_error)
        mirror.reconcile(source_df, sync_state)
    assert InvoiceMirror(warehouse).table.state["caught_up_with"] is None

    (resumed_mirror := InvoiceMirror(warehouse)).reconcile(source_df, sync_state)
    assert (
        resumed_mirror.table.state["caught_up_with"] == "later"
        and resumed_mirror.table.read().count() == 4
    )
    assert sorted(warehouse.last_report("mirror_reconcile")["months"]) == [
        "2026-05",
        "undated",
    ]


def test_payment_matching_and_activity_monitor_read_up_to_date_mirror(
    spark, awkward_dir, warehouse
):
    mirror_reconcile(spark, awkward_dir, warehouse.root.uri)
    for job in (jobs.invoice_payment_match, jobs.account_activity_monitor):
        result_df = job(spark, awkward_dir, warehouse_dir=warehouse.root.uri)
        assert not any("invoice_versions" in path for path in result_df.inputFiles())
        assert_matches_sql(result_df, job.__name__, awkward_dir)
