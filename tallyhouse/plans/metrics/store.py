"""Metric store with one wide row per account. Each value has a stamp identifying its definition version."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import is_distinct_from, first_matching_label, is_true
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.documents.collections import mark_converted
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.metrics.catalogue import CATALOGUE, Metric, compute_metrics
from tallyhouse.plans.metrics.measures import TIME_TO_LIVE
from tallyhouse.plans.metrics.rebuild import stage_invoices
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table

EXPORT_METRICS_TABLE = "account_metric_values"
_BASE_SCHEMA = "account_id string, expires_at timestamp"


def _metric_column_types(metric: Metric) -> dict[str, str]:
    """Map the names of a metric's value, version stamp and as-of columns to their data types."""
    return {
        metric.name: metric.type,
        f"{metric.name}_stamp": "string",
        f"{metric.name}_as_of": "timestamp",
    }


def provenance_columns(metrics: Sequence[Metric], as_of: datetime) -> dict[str, Column]:
    """Return the version stamp and as-of columns for each metric."""
    stamps = {f"{metric.name}_stamp": F.lit(metric.stamp) for metric in metrics}
    return stamps | {f"{metric.name}_as_of": F.lit(as_of) for metric in metrics}


def is_redefined(metric: Metric) -> Column:
    """Check whether a stored value came from a different metric definition or was never computed."""
    return is_distinct_from(f"{metric.name}_stamp", F.lit(metric.stamp))


@dataclass(frozen=True)
class MetricStore:
    """A metrics table paired with the current catalogue. Metrics removed from the catalogue keep their columns."""

    table: Table
    catalogue: Sequence[Metric] = CATALOGUE

    def __post_init__(self):
        column_names = [
            "account_id",
            "expires_at",
            *(
                name.lower()
                for metric in self.catalogue
                for name in _metric_column_types(metric)
            ),
        ]
        if not self.catalogue or len(set(column_names)) < len(column_names):
            raise ValueError(
                "a catalogue needs at least one metric, and each needs a name of its own"
            )

    def read(self) -> DataFrame:
        """Read the stored rows, adding null columns for metrics that are not yet in the table."""
        stored = self.table.create_if_absent(StructType.fromDDL(_BASE_SCHEMA)).read()
        expected_types = {
            name: dtype
            for metric in self.catalogue
            for name, dtype in _metric_column_types(metric).items()
        }
        missing = expected_types.keys() - stored.columns
        return stored.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in expected_types.items()
                if name in missing
            }
        )

    def current(self) -> DataFrame:
        """Return metric values for consumers, nulling those from outdated definitions to avoid mixing versions."""
        values = [
            F.when(~is_redefined(metric), F.col(metric.name)).alias(metric.name)
            for metric in self.catalogue
        ]
        return self.read().select("account_id", *values)

    def backfill(
        self, accounts: DataFrame, tables: Mapping[str, DataFrame], as_of: datetime
    ) -> DataFrame:
        """Backfill only stale or missing values, for both existing and new accounts.

        Returns one row per account and metric with the ``action`` taken. Values and stamps are committed atomically,
        so an interrupted run leaves the same values stale, and repeating a completed run is a no-op.
        """
        before = self.read().join(
            stage(accounts.select("account_id").distinct()), "account_id", "full"
        )
        is_expired = ~is_true(F.col("expires_at") >= as_of)
        is_stale = {
            metric: is_expired | is_redefined(metric) for metric in self.catalogue
        }
        stale_counts = before.agg(
            *(
                F.count_if(is_stale[metric]).alias(metric.name)
                for metric in self.catalogue
            )
        ).first()
        if stale_metrics := [
            metric for metric in self.catalogue if stale_counts[metric.name]
        ]:
            computed = compute_metrics(
                before.select("account_id"), stale_metrics, tables, as_of
            ).withColumns(provenance_columns(stale_metrics, as_of))
            column_updates = {
                name: F.when(is_stale[metric], F.col("_new")[name]).otherwise(
                    F.col(name).try_cast(dtype)
                )
                for metric in stale_metrics
                for name, dtype in _metric_column_types(metric).items()
            }
            column_updates["expires_at"] = F.when(
                is_expired, as_of + TIME_TO_LIVE
            ).otherwise(F.col("expires_at"))
            joined = before.join(
                computed.select("account_id", F.struct("*").alias("_new")), "account_id"
            )
            self.table.replace(joined.withColumns(column_updates).drop("_new"))
        return self._changes(before, is_stale)

    def _changes(
        self, before: DataFrame, is_stale: Mapping[Metric, Column]
    ) -> DataFrame:
        def build_change_row(metric: Metric) -> dict:
            value_col, stamp_col, as_of_col = _metric_column_types(metric)
            return {
                "metric": metric.name,
                "action": first_matching_label(
                    {"added": F.isnull(stamp_col), "recomputed": is_stale[metric]},
                    "kept",
                ),
                "old_value": F.col(value_col).try_cast("double"),
                "new_value": F.col("_new")[value_col].try_cast("double"),
                "computed_at": F.col("_new")[as_of_col],
                "old_stamp": F.col(stamp_col),
                "new_stamp": F.col("_new")[stamp_col],
            }

        joined = before.join(
            self.read().select("account_id", F.struct("*").alias("_new")), "account_id"
        )
        return joined.select(
            "account_id", stack_rows(map(build_change_row, self.catalogue))
        )


def metrics_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    catalogue: tuple[Metric, ...] = CATALOGUE,
) -> DataFrame:
    """Backfill the stored metrics to match a catalogue, recomputing only new, redefined or expired values.

    Formulas may read the export's ``invoices`` and ``estimates``. Every account that has either gets a row.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    invoices = stage_invoices(export)
    estimates = export.stored("src_estimates")
    if estimates is None:
        estimates = export.store(
            "src_estimates",
            mark_converted(export.estimates(), invoices),
            "estimate_date",
        )
    accounts = (
        invoices.select("account_id").union(estimates.select("account_id")).dropna()
    )
    store = MetricStore(export.warehouse.table(EXPORT_METRICS_TABLE), catalogue)
    return store.backfill(
        accounts, {"invoices": invoices, "estimates": estimates}, as_of
    )
