"""Test that joins do not broadcast an export larger than the broadcast threshold. All IDs are synthetic."""

import json
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import jobs
from tallyhouse.clock import AS_OF
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import load_usable_lines
from tests.support import get_physical_plan, write_sources

JOBS_THAT_JOIN_INVOICES = [
    "price_interval_calibration",
    "price_line_items",
    "price_lookup_baseline",
    "price_model_release",
    "price_training_extract",
    "saved_item_price_suggestions",
    "top_items_by_industry",
    "price_hashed_text_model",
    "price_model_training",
    "price_geo_encoding",
    "price_range_check",
    "state_extraction_audit",
    "price_name_vocabulary",
    "price_neighbour_fallback",
    "price_dispersion_audit",
]


class PlanCaptured(Exception):
    """Raised to abort a job at its first write, since only the physical plan is needed."""


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    account_ids = [sha256(str(i).encode()).hexdigest() for i in range(1000)]
    documents = [
        json.dumps({"_id": account_id, "AccountId": account_id})
        for account_id in account_ids
    ]
    lines = [
        ("export", collection, line)
        for collection in ("invoices", "clients")
        for line in documents
    ]
    verdicts = [
        {
            "account_id": account_id,
            "judge": "model_a",
            "judged_at": AS_OF,
            "industry": "hvac",
        }
        for account_id in account_ids
    ]
    source_dir = tmp_path_factory.mktemp("sizes")
    return write_sources(
        source_dir,
        snapshot_lines=[*lines, ("export", ".complete", "")],
        fit_verdicts=verdicts,
    )


def find_broadcast_sides(plan) -> Iterator[str]:
    if plan.nodeName().startswith("Broadcast"):
        yield (
            plan.left() if plan.buildSide().toString() == "BuildLeft" else plan.right()
        ).toString()
    for i in range(plan.children().size()):
        yield from find_broadcast_sides(plan.children().apply(i))


@pytest.mark.parametrize("job", JOBS_THAT_JOIN_INVOICES)
def test_large_export_documents_are_not_broadcast(spark, source, monkeypatch, job):
    session, plans = spark.newSession(), []
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        Path(source, "snapshot_lines.parquet").stat().st_size // 5,
    )

    def capture_plan(writer, _):
        plans.append(writer._df._jdf.queryExecution().sparkPlan())
        raise PlanCaptured

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with pytest.raises(PlanCaptured):
        getattr(jobs, job)(session, source).write.parquet("result")
    assert all(
        "Join" in plan.toString() and "raw_line" in plan.toString() for plan in plans
    )
    assert not any(
        "raw_line" in build_side
        for plan in plans
        for build_side in find_broadcast_sides(plan)
    )


def test_account_industries_are_not_broadcast(spark, source, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        Path(source, "fit_verdicts.parquet").stat().st_size // 2,
    )

    def capture_plan(writer, _):
        plans.append(writer._df._jdf.queryExecution().sparkPlan())
        raise PlanCaptured

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with pytest.raises(PlanCaptured):
        jobs.top_items_by_industry(session, source)
    (plan,) = plans
    assert "Join" in plan.toString() and "industry" in plan.toString()
    assert not list(find_broadcast_sides(plan))


def test_invoices_and_clients_are_not_broadcast_regardless_of_size_estimates(
    spark, source
):
    plan = get_physical_plan(
        load_usable_lines(Export.open(spark, source), AS_OF).select(
            "account_id", "zip", "unit_price"
        )
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
