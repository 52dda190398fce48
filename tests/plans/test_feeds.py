"""Test that incremental jobs process only changed data and produce the same table however the runs are batched."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import jobs
from tallyhouse.clock import AS_OF, utc
from tallyhouse.plans.usage.event_import import import_days
from tallyhouse.sources.event_exports import EventExports
from tallyhouse.sources.raw import SCHEMAS
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_dicts,
    collect_tuples,
    write_sources,
)


def version(invoice, number, modified_time, invoice_date="2026-01-05"):
    record = {
        "invoice_id": invoice,
        "version_no": number,
        "modified_time": utc(modified_time),
        "invoice_date": utc(invoice_date),
    }
    return record | {"account_id": "a", "status": "Paid"}


@pytest.fixture
def served(spark, warehouse):
    timestamps = {
        "first": ("2026-04-03",) * 2,
        "late": ("2026-04-04", "2026-06-30"),
        "next": ("2026-07-02",) * 2,
    }
    events = [
        {
            "insert_id": name,
            "source_project": "ios",
            "event_type": name,
            "event_time": utc(event_time),
            "upload_time": utc(upload_time),
        }
        for name, (event_time, upload_time) in timestamps.items()
    ]
    exports = EventExports(warehouse.root / "served")
    exports.write(make_df(spark, SCHEMAS["product_events"], events * 2))
    return exports


def test_event_import_backfills_in_capped_batches_and_expires_old_partitions(
    served, warehouse
):
    target = warehouse.table("events", partition_by="event_day")
    cutoff_date = AS_OF.date()
    assert import_days(served, target, cutoff_date, max_days=60)
    assert target.state["watermarks"] == {"ios": "2026-06-01"} and list(
        target.folders
    ) == ["2026-04-03"]
    assert not import_days(served, target, cutoff_date, max_days=60)
    assert collect_tuples(target.read(), "insert_id", "event_day") == [
        ("first", date(2026, 4, 3)),
        ("late", date(2026, 4, 4)),
    ]

    target.write(target.read([]), state={"watermarks": {}})
    import_days(served, target, cutoff_date + timedelta(days=1))
    assert collect_tuples(target.read(), "insert_id") == [("late",), ("next",)]


def test_event_import_filters_by_event_type(served, warehouse):
    target = warehouse.table("events", partition_by="event_day")
    import_days(served, target, AS_OF.date(), event_types=["late"])
    assert collect_tuples(target.read(), "insert_id") == [("late",)]


def test_mirror_merge_rewrites_only_affected_month_partitions(
    spark, tmp_path, warehouse
):
    versions = [
        version("moves", 1, "2026-01-05"),
        version("stays", 1, "2026-02-05", "2026-02-05"),
    ]
    versions.append(version("newest", 1, "2026-03-05", "2026-03-05"))
    jobs.invoice_mirror_merge(
        spark,
        write_sources(tmp_path / "a", invoice_versions=versions),
        warehouse.root.uri,
    )
    old_partitions = warehouse.table("mirror_invoices").folders

    versions.append(version("moves", 2, "2026-06-30", "2026-04-05"))
    jobs.invoice_mirror_merge(
        spark,
        write_sources(tmp_path / "b", invoice_versions=versions),
        warehouse.root.uri,
    )
    new_partitions = warehouse.table("mirror_invoices").folders
    assert (
        sorted(new_partitions) == ["2026-02", "2026-03", "2026-04"]
        and new_partitions["2026-02"] == old_partitions["2026-02"]
    )


def test_change_feed_resumes_from_stored_cursors(spark, tmp_path, warehouse):
    def run_feed(dir_name, versions):
        source = write_sources(tmp_path / dir_name, invoice_versions=versions)
        pages_df = jobs.invoice_change_feed(
            spark, source, warehouse.root.uri, page_size=2
        )
        return collect_tuples(
            pages_df, "page_no", "position", "item_id", "change", "has_more"
        )

    versions = [version(invoice_id, 1, "2026-01-05") for invoice_id in "123"]
    first_pages = [
        (1, 1, "a|1", "updated", True),
        (1, 2, "a|2", "updated", True),
        (2, 1, "a|3", "updated", False),
    ]
    assert run_feed("a", versions) == first_pages
    assert run_feed("b", versions) == []
    versions += [
        version("4", 1, "2026-01-05"),
        version("1", 2, "2026-01-06") | {"is_deleted": True},
    ]
    assert run_feed("c", versions) == [
        (1, 1, "a|4", "updated", False),
        (1, 2, "a|1", "deleted", False),
    ]


def test_statements_are_sorted_csv_files_with_a_header(spark, tmp_path, warehouse):
    versions = [
        version(str(day), 1, "2026-01-05", f"2026-01-0{day}") | {"client_id": "c"}
        for day in (3, 1, 2)
    ]
    jobs.invoice_csv_export(
        spark, write_sources(tmp_path, invoice_versions=versions), warehouse.root.uri
    )
    for scope in ("all_clients", "per_client"):
        (part_file,) = Path(warehouse.delivered("invoice_statements")).glob(
            f"scope={scope}/*.csv"
        )
        assert [line.split(",")[0] for line in part_file.read_text().splitlines()] == [
            "invoice_id",
            "1",
            "2",
            "3",
        ]


def test_incremental_visit_generation_matches_a_single_run(
    spark, awkward_dir, warehouse
):
    jobs.agreement_visit_generation(
        spark, awkward_dir, warehouse.root.uri, horizon=utc("2026-06-15T06:30")
    )
    visits_df = jobs.agreement_visit_generation(spark, awkward_dir, warehouse.root.uri)
    assert_matches_sql(visits_df, "agreement_visit_generation", awkward_dir)


def make_agreement_job(job_id, **terms):
    job = {
        "job_id": job_id,
        "account_id": "a",
        "status": "scheduled",
        "created_time": AS_OF,
    }
    return job | {
        "agreement": {"status": "active", "time_zone": "America/New_York"} | terms
    }


def test_visit_generation_handles_dst_gaps_and_overlaps(spark, tmp_path):
    local_times = {
        "skipped": (date(2026, 3, 8), 150),
        "repeated": (date(2025, 11, 2), 90),
    }
    agreements = [
        make_agreement_job(
            job_id,
            freq="daily",
            step=1,
            start_date=day,
            end_date=day,
            local_minute=minute,
        )
        for job_id, (day, minute) in local_times.items()
    ]
    visits_df = jobs.agreement_visit_generation(
        spark, write_sources(tmp_path, service_jobs=agreements)
    )
    expected = {
        "skipped": utc("2026-03-08T03:30-04:00"),
        "repeated": utc("2025-11-02T01:30-04:00"),
    }
    assert dict(collect_tuples(visits_df, "job_id", "visit_time")) == expected


def test_period_billing_is_idempotent_and_multiplies_quantity_by_visit_count(
    spark, tmp_path, warehouse
):
    visits = [
        {"visit_time": utc(visit_time), "status": "Completed"}
        for visit_time in ("2026-05-10", "2026-06-01T02:00")
    ]
    line_item = {
        "name": "Turf cut",
        "quantity": Decimal("1.5"),
        "unit_price": Decimal(40),
    }
    job = make_agreement_job("j", cadence="monthly", start_date=date(2026, 5, 4)) | {
        "visits": visits,
        "line_items": [line_item],
    }
    source = write_sources(tmp_path, service_jobs=[job])
    for as_of in (utc("2026-06-15"), AS_OF, AS_OF):
        claims_df = jobs.agreement_period_billing(
            spark, source, warehouse.root.uri, as_of
        )

    assert collect_tuples(claims_df, "claim_status", "amount") == [
        ("created", Decimal(120)),
        ("skipped", None),
    ]
    (draft,) = collect_dicts(warehouse.table("agreement_draft_invoices").read())
    assert draft["line_items"] == [line_item | {"quantity": Decimal(3)}]
    assert collect_tuples(warehouse.table("agreement_billing_cursors").read()) == [
        ("j", date(2026, 7, 1))
    ]
