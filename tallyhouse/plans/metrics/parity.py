"""Parity check that must pass consistently before metrics are migrated to another source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.parity import TableComparison
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import read_live_invoices
from tallyhouse.plans.metrics.measures import (
    compute_invoicing_stats,
    to_invoicing_inputs,
)
from tallyhouse.plans.metrics.refresh import LIVE_STORE_METRICS
from tallyhouse.sources.scratch import run_concurrently, stage, stage_all
from tallyhouse.sources.warehouse import Warehouse

_COMPARED_COLUMNS = [metric.name for metric in LIVE_STORE_METRICS]


def metrics_parity_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare account metrics built from the export (a) with those built from the live store (b).

    Mismatched accounts are written to ``parity_differences``. The results are appended to ``parity_runs``, whose
    ``clean_streak`` counts the consecutive runs in which every metric passed.
    """
    live = to_invoicing_inputs(read_live_invoices(spark, source_dir))
    exported = (
        Export.open(spark, source_dir, warehouse_dir).invoices().select(*live.columns)
    )
    staged_metrics = stage_all(
        *(
            compute_invoicing_stats(invoices, as_of)
            for invoices in stage_all(exported, live)
        )
    )
    comparison = TableComparison(*staged_metrics, "account_id", _COMPARED_COLUMNS)

    warehouse = Warehouse(spark, warehouse_dir)
    results, _ = run_concurrently(
        spark,
        lambda: stage(comparison.verdict()),
        lambda: warehouse.table("parity_differences").replace(comparison.differences()),
    )
    runs_table = warehouse.table("parity_runs")
    all_passed = results.filter(~F.col("passed")).isEmpty()
    run_state = {
        "run_no": runs_table.state.get("run_no", 0) + 1,
        "clean_streak": (
            runs_table.state.get("clean_streak", 0) + 1 if all_passed else 0
        ),
    }
    metadata_columns = {
        name: F.lit(value) for name, value in (run_state | {"as_of": as_of}).items()
    }
    runs_table.write(results.withColumns(metadata_columns), state=run_state)
    return results
