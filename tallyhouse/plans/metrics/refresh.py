"""Hourly metrics refresh from the live store, run between daily rebuilds."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.merge import upsert
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import read_live_invoices
from tallyhouse.plans.metrics import measures
from tallyhouse.plans.metrics.catalogue import (
    CATALOGUE,
    ESTIMATES,
    Metric,
    compute_metrics,
)
from tallyhouse.plans.metrics.store import MetricStore, is_redefined, provenance_columns
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table

METRICS_STORE_TABLE = "account_metrics_store"

# The live store has no estimates or invoice line items.
LIVE_STORE_METRICS = tuple(
    metric
    for metric in CATALOGUE
    if metric.inputs != ESTIMATES and metric.name != "avg_line_items"
)


def build_refresh_queue(
    store: MetricStore,
    accounts: DataFrame,
    invoices: DataFrame,
    as_of: datetime,
    batch_size: int,
) -> DataFrame:
    """Return up to ``batch_size`` expired accounts, oldest expiry first, plus all active accounts not yet stored."""
    stored_metrics = store.read()
    expired_accounts = (
        stored_metrics.filter(
            reduce(or_, map(is_redefined, store.catalogue), F.col("expires_at") < as_of)
        )
        .select(
            "account_id",
            F.lit("expired").alias("reason"),
            F.col("expires_at").alias("old_expires_at"),
        )
        .orderBy("old_expires_at", "account_id")
        .limit(batch_size)
    )
    recent_invoices = invoices.filter(
        F.col("created_time") >= as_of - measures.ACTIVITY_WINDOW
    )
    new_accounts = (
        accounts.join(
            recent_invoices.select("account_id").distinct(), "account_id", "left_semi"
        )
        .join(stored_metrics, "account_id", "left_anti")
        .select("account_id", F.lit("discovered").alias("reason"))
    )
    return expired_accounts.unionByName(new_accounts, allowMissingColumns=True)


def refresh_metrics(
    store: Table,
    accounts: DataFrame,
    live_invoices: DataFrame,
    as_of: datetime,
    batch_size: int = 500,
    catalogue: Sequence[Metric] = LIVE_STORE_METRICS,
) -> DataFrame:
    """Refresh one batch in ``store`` and return the refreshed rows, with ``reason`` and ``old_expires_at``.

    ``accounts`` lists the accounts eligible for insertion. A row with a value from an outdated metric definition
    counts as expired; use ``MetricStore.backfill`` to recompute only that metric across all rows. The batch is
    committed atomically, so after an interrupted run its rows remain expired and are queued again.
    """
    invoices = stage(measures.to_invoicing_inputs(live_invoices))
    queue = stage(
        build_refresh_queue(
            MetricStore(store, catalogue), accounts, invoices, as_of, batch_size
        )
    )
    metric_values = compute_metrics(
        queue,
        catalogue,
        {"invoices": join_dimension(invoices, queue, "account_id", "left_semi")},
        as_of,
    )
    expiry = {"expires_at": F.lit(as_of + measures.TIME_TO_LIVE)}
    refreshed = stage(
        metric_values.withColumns(provenance_columns(catalogue, as_of) | expiry)
    )
    upsert(store, refreshed.drop("reason", "old_expires_at"), ["account_id"])
    return refreshed


def metrics_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    batch_size: int = 500,
) -> DataFrame:
    """Run the hourly refresh: recompute the stored metrics that expired earliest and add newly active accounts."""
    export = Export.open(spark, source_dir, warehouse_dir)
    store = export.warehouse.table(METRICS_STORE_TABLE)
    invoices = read_live_invoices(spark, source_dir)
    return refresh_metrics(
        store, export.customer_accounts(), invoices, as_of, batch_size
    )
