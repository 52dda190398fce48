"""Test that each table is materialized once and reused by downstream jobs."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import jobs
from tallyhouse.plans.documents import collections
from tallyhouse.plans.subscriptions import states
from tests.support import assert_matches_sql


@pytest.fixture
def work(monkeypatch):
    """Record each call that parses a collection or aggregates subscription facts."""
    calls = []
    read_documents = collections.read_documents
    combine_facts = states.combine_facts
    monkeypatch.setattr(
        collections,
        "read_documents",
        lambda *args: calls.append(args[1]) or read_documents(*args),
    )
    monkeypatch.setattr(
        states,
        "combine_facts",
        lambda *args: calls.append("subscriptions") or combine_facts(*args),
    )
    return calls


def test_merge_rebuilds_mirror_with_missing_columns(spark, awkward_dir, warehouse):
    partial_schema_df = jobs.invoice_mirror_merge(
        spark, awkward_dir, warehouse.root.uri, cutoffs=()
    )
    warehouse.table("mirror_invoices").replace(partial_schema_df)
    jobs.invoice_mirror_merge(spark, awkward_dir, warehouse.root.uri)
    assert_matches_sql(
        jobs.invoice_balances(spark, awkward_dir, warehouse.root.uri),
        "invoice_balances",
        awkward_dir,
    )


def test_segment_report_rebuilds_only_stale_and_downstream_marts(
    spark, awkward_dir, tmp_path, warehouse
):
    def get_table_versions():
        return {
            name: warehouse.table(name).version for name in warehouse.root.children()
        }

    source = shutil.copytree(awkward_dir, str(tmp_path / "source"))
    jobs.account_segment_report(spark, source, warehouse.root.uri)
    initial_versions = get_table_versions()
    may_report_df = jobs.account_segment_report(
        spark, source, warehouse.root.uri, month=date(2026, 5, 1)
    )
    assert get_table_versions() == initial_versions and not any(
        source in path for path in may_report_df.inputFiles()
    )

    billing_path = Path(source, "billing_events.parquet")
    pq.write_table(pq.read_table(billing_path)[:20], billing_path)
    assert_matches_sql(
        jobs.account_segment_report(spark, source, warehouse.root.uri),
        "account_segment_report",
        source,
    )
    rebuilt_tables = {
        name
        for name, version in get_table_versions().items()
        if version != initial_versions[name]
    }
    assert rebuilt_tables == {
        "mart_sku_catalogue",
        "mart_account_subscriptions",
        "mart_account_current_plan",
    }
