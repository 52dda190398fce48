"""Rebuild account metrics from an export."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.clock import AS_OF
from tallyhouse.plans.documents.collections import mark_converted
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.metrics.measures import (
    INVOICE_MEASURES,
    build_account_metrics,
    compute_invoice_measures,
)
from tallyhouse.sources.scratch import run_concurrently, stage

log = logging.getLogger(__name__)

METRICS_TABLE = "mart_account_metrics"


def stage_invoices(export: Export) -> DataFrame:
    """Return the export's stored invoices, or parse them once and stage the columns that metrics need."""
    stored_invoices = export.stored("src_invoices")
    return (
        stage(export.invoices().drop("notes", "currency_code"))
        if stored_invoices is None
        else stored_invoices
    )


def get_export_metrics(
    export: Export, as_of: datetime, invoices: DataFrame | None = None
) -> DataFrame:
    """Return account metrics for read-only jobs. Parts of the plan whose columns are unused are never computed.

    Reuses the stored mart if it was built from the same export and ``as_of``. Otherwise stages the export's
    invoices, unless the caller passes its own ``invoices``.
    """
    if (
        stored_metrics := export.stored(METRICS_TABLE, as_of=as_of.isoformat())
    ) is not None:
        return stored_metrics
    invoices = stage_invoices(export) if invoices is None else invoices
    measures = compute_invoice_measures(
        invoices, mark_converted(export.estimates(), invoices), as_of, how="left"
    )
    return build_account_metrics(
        export.accounts(), measures, export.clients(), invoices, as_of
    )


def invoice_metrics_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the per-account mart of invoice volume, repeat business and estimate conversion."""
    export = Export.open(spark, source_dir, warehouse_dir)
    invoices = stage_invoices(export)
    measures = compute_invoice_measures(
        invoices, mark_converted(export.estimates(), invoices), as_of
    )
    stored_measures = export.store("mart_invoice_metrics", measures)
    return stored_measures.select("account_id", *INVOICE_MEASURES)


def account_metrics_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the daily rebuild: typed tables, then marts, then one feature row per eligible account.

    The export's snapshot ID is recorded in the final commit, so an interrupted run is redone in full. A run
    whose snapshot ID and ``as_of`` are already recorded is a no-op.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    target = export.warehouse.table(METRICS_TABLE, cluster_by=["account_id"])
    state = {"snapshot_id": export.snapshot_id, "as_of": as_of.isoformat()}
    if target.exists and (
        export.snapshot_id is None or target.state.items() >= state.items()
    ):
        log.info(
            "account metrics are up to date with export %s", target.state["snapshot_id"]
        )
        return target.read()

    load_tasks = [
        partial(export.load, name)
        for name in ("src_invoices", "src_accounts", "src_clients")
    ]
    invoices, accounts, clients = run_concurrently(spark, *load_tasks)
    measures = compute_invoice_measures(invoices, export.load("src_estimates"), as_of)
    measures = export.store("mart_invoice_metrics", measures)
    return target.replace(
        build_account_metrics(accounts, measures, clients, invoices, as_of), state
    )
