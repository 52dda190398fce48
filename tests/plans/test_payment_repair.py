"""Tests for the payment order mirror with late-arriving states and deleted orders. All orders are synthetic."""

from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.clock import utc
from tallyhouse.plans.payments.orders import IDS_PER_RANGE
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_tuples, write_sources

STAYS, LATE, ERASED, EDITED, UNSEEN, FRESH = (
    range_index * IDS_PER_RANGE for range_index in range(6)
)
RUN_TIMES = [utc("2026-06-21")]


def state(order, status, updated_at, amount=10):
    timestamps = {
        "created_at": utc("2026-01-01"),
        "updated_at": utc(updated_at),
        "visible_at": utc(updated_at),
    }
    return {
        "id": order,
        "account_id": "a",
        "status": status,
        "amount": Decimal(amount),
        "currency_code": 0,
    } | timestamps


SYNCED_STATES = [
    state(STAYS, 3, "2026-06-20"),
    *(state(order, 2, "2026-05-01") for order in (LATE, ERASED, EDITED)),
]
UPDATED_STATES = [
    *SYNCED_STATES[:2],
    *[state(LATE, 3, "2026-05-02")] * 2,
    state(EDITED, 2, "2026-05-01", amount=25),
    state(UNSEEN, 3, "2026-06-17T23:59:59"),
    state(FRESH, 1, "2026-06-18"),
]


@pytest.fixture
def changed_source(spark, tmp_path, warehouse):
    """Sync the initial orders, then return a source that has changed since that sync."""
    jobs.payment_orders_sync(
        spark,
        write_sources(tmp_path / "then", payment_orders=SYNCED_STATES),
        warehouse.root.uri,
        RUN_TIMES,
    )
    return write_sources(tmp_path / "now", payment_orders=UPDATED_STATES)


def test_reconcile_repairs_late_deleted_and_edited_orders_in_affected_id_ranges(
    spark, warehouse, changed_source
):
    before = warehouse.table("src_payment_orders")
    repairs_df = jobs.payment_orders_reconcile(
        spark, changed_source, warehouse.root.uri, runs=()
    )
    assert collect_tuples(
        repairs_df,
        "id",
        "action",
        "old_status_name",
        "status_name",
        "amount",
        "was_missed",
    ) == [
        (LATE, "updated", "IsProcessing", "Succeeded", 10, True),
        (ERASED, "removed", "IsProcessing", None, 10, True),
        (EDITED, "updated", "IsProcessing", "IsProcessing", 25, True),
        (UNSEEN, "inserted", None, "Succeeded", 10, True),
        (FRESH, "inserted", None, "NotStarted", 10, False),
    ]
    after = warehouse.table("src_payment_orders")
    assert collect_tuples(after.read(), "id", "status") == [
        (STAYS, 3),
        (LATE, 3),
        (EDITED, 2),
        (UNSEEN, 3),
        (FRESH, 1),
    ]
    assert (
        after.folders["0"] == before.folders["0"]
        and after.state["watermark"] == before.state["watermark"]
    )

    assert jobs.payment_orders_reconcile(
        spark, changed_source, warehouse.root.uri, runs=()
    ).isEmpty()
    assert warehouse.table("src_payment_orders").version == after.version


def test_reconcile_retry_reports_repairs_from_failed_run(
    spark, warehouse, changed_source, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "report", raise_os_error)
        jobs.payment_orders_reconcile(
            spark, changed_source, warehouse.root.uri, runs=()
        )
    jobs.payment_orders_reconcile(spark, changed_source, warehouse.root.uri, runs=())
    id_ranges = warehouse.last_report("payment_orders_reconcile")["id_ranges"]
    assert sorted(id_ranges) == ["1", "2", "3", "4", "5"] and id_ranges["2"] == {
        "inserted": 0,
        "updated": 0,
        "removed": 1,
    }
