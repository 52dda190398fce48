"""Validate newly trained price models and manage their release to the apps."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import share_where
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import create_literal_df, stack_rows
from tallyhouse.plans.pricing.baselines import lookup_median_price, relative_error
from tallyhouse.plans.pricing.extract import TASK, Extract, default_run_id, is_in_split
from tallyhouse.plans.pricing.geography import (
    LOW_COST_STATES,
    HIGH_COST_STATES,
    MARKET_RANGES,
)
from tallyhouse.plans.pricing.model import PriceModel, trained_model
from tallyhouse.sources.paths import VersionLog
from tallyhouse.sources.scratch import run_concurrently, stage
from tallyhouse.sources.warehouse import Warehouse

# Inclusive (low, high) bounds that each model metric must satisfy.
RELEASE_THRESHOLDS = {
    "shown_error_vs_lookup": (0.0, 1.05),
    "unseen_error_vs_lookup": (0.0, 1.0),
    "interval_coverage": (0.4, 0.6),
    "market_names_in_range": (0.6, 1.0),
    "market_rewordings_in_range": (0.5, 1.0),
    "dear_states_dearer": (0.8, 1.0),
}
_VALIDATION_SCHEMA = "version string, outcome string, figure string, value double, low double, high double, passed boolean"


@dataclass(frozen=True)
class Manifest:
    """Tracks the active model version, the version staged for approval, and replaced or rejected versions."""

    journal: VersionLog

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Manifest":
        return cls(VersionLog(warehouse.root / "models" / TASK / "_manifest"))

    def read(self) -> dict:
        return self.journal.latest()[1] or {
            "active": None,
            "staged": None,
            "history": [],
            "rejected": [],
        }

    def outcome(self, version: str) -> str | None:
        entry = self.read()
        versions_by_outcome = {
            "published": [entry["active"]],
            "staged": [entry["staged"]],
        }
        versions_by_outcome |= {
            "replaced": entry["history"],
            "rejected": entry["rejected"],
        }
        return next(
            (
                outcome
                for outcome, versions in versions_by_outcome.items()
                if version in versions
            ),
            None,
        )

    def submit(self, version: str, passed: bool) -> None:
        """Stage or reject a new version. No-op if the version is already in the manifest."""
        if self.outcome(version) is None:
            entry = self.read()
            self.journal.add(
                entry
                | (
                    {"staged": version}
                    if passed
                    else {"rejected": [*entry["rejected"], version]}
                )
            )

    def publish(self, version: str) -> None:
        """Activate the staged version, or roll back to a previously active one."""
        entry = self.read()
        outcome = self.outcome(version)
        if outcome == "published":
            return
        if outcome not in ("staged", "replaced"):
            raise ValueError(f"price model {version} has not passed the gate")
        history = [
            previous
            for previous in (*entry["history"], entry["active"])
            if previous not in (None, version)
        ]
        staged = None if outcome == "staged" else entry["staged"]
        self.journal.add(
            entry | {"active": version, "staged": staged, "history": history}
        )


def compute_holdout_metrics(
    model: PriceModel, df: DataFrame
) -> dict[str, float | None]:
    """Compute the model's median error relative to the lookup baseline, and interval coverage, on test accounts."""
    test_df = df.filter(is_in_split("test") & (F.col("slice") != "suppressed"))
    predictions = stage(lookup_median_price(df, model.predict(test_df)))
    errors = stack_rows(
        {"method": method, "error": relative_error(method)}
        for method in ("p50", "looked_up")
    )
    medians = exact_quantiles(
        predictions.select("slice", errors),
        ["slice", "method"],
        "error",
        {"median": 0.5},
    )
    by_slice = (
        medians.groupBy("slice").pivot("method", ["p50", "looked_up"]).max("median")
    )
    ratios = by_slice.select("slice", F.try_divide("p50", "looked_up")).collect()
    coverage = predictions.agg(
        share_where(F.expr("unit_price BETWEEN p25 AND p75"))
    ).first()[0]
    return {f"{name}_error_vs_lookup": value for name, value in ratios} | {
        "interval_coverage": coverage
    }


def compute_market_metrics(
    model: PriceModel, ranges: Mapping[str, tuple[float, float]], month: int
) -> dict[str, float | None]:
    """Evaluate predictions for services with known market ranges, using both original and reworded names."""
    services = [
        {"service": name, "low": float(low), "high": float(high)}
        for name, (low, high) in ranges.items()
    ]
    synthetic_inputs = (
        create_literal_df(model.folder.spark, services)
        .withColumn(
            "name_norm",
            F.explode(F.array("service", F.format_string("%s as agreed", "service"))),
        )
        .withColumn("state", F.explode(F.lit(HIGH_COST_STATES + LOW_COST_STATES)))
        .withColumn("month_no", F.lit(month))
    )
    is_high_cost = F.col("state").isin(HIGH_COST_STATES)
    is_original_name = F.col("name_norm") == F.col("service")
    checks_by_name = (
        model.predict(synthetic_inputs)
        .groupBy("service", "name_norm", "low", "high")
        .agg(
            F.expr("avg(p50) BETWEEN low AND high").alias("fits"),
            (
                F.avg(F.when(is_high_cost, F.col("p50")))
                > F.avg(F.when(~is_high_cost, F.col("p50")))
            ).alias("ordered"),
        )
    )
    metrics = checks_by_name.agg(
        share_where(F.when(is_original_name, F.col("fits"))).alias(
            "market_names_in_range"
        ),
        share_where(F.when(~is_original_name, F.col("fits"))).alias(
            "market_rewordings_in_range"
        ),
        share_where(F.col("ordered")).alias("dear_states_dearer"),
    )
    return metrics.first().asDict()


def price_model_release(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
    publish: bool = False,
    ranges: Mapping[str, tuple[float, float]] = MARKET_RANGES,
) -> DataFrame:
    """Run the retraining pipeline (freeze data, train, calibrate, validate) and return the result for each metric.

    A passing model is staged, and is released to the apps only with ``publish``, to allow manual review of the
    metrics. A metric that cannot be computed fails validation. A rejected model never replaces the active one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    version = run_id or default_run_id(as_of)
    extract = Extract(warehouse, version).freeze(source_dir, as_of)
    model = trained_model(extract)
    holdout_metrics, market_metrics = run_concurrently(
        spark,
        lambda: compute_holdout_metrics(model, extract.read("all_rows")),
        lambda: compute_market_metrics(model, ranges, as_of.month),
    )
    metrics = dict.fromkeys(RELEASE_THRESHOLDS) | holdout_metrics | market_metrics
    passed = {
        name: metrics[name] is not None and low <= metrics[name] <= high
        for name, (low, high) in RELEASE_THRESHOLDS.items()
    }

    manifest = Manifest.of(warehouse)
    warehouse.report("price_model_release", {"version": version, **metrics})
    manifest.submit(version, all(passed.values()))
    if publish and all(passed.values()):
        manifest.publish(version)
    outcome = manifest.outcome(version)
    results = [
        (version, outcome, name, metrics[name], *RELEASE_THRESHOLDS[name], passed[name])
        for name in RELEASE_THRESHOLDS
    ]
    return spark.createDataFrame(results, _VALIDATION_SCHEMA)
