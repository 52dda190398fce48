"""Assign accounts to experiment arms."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import percent_bucket
from tallyhouse.functions.logic import is_true
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.fit.scoring import scored_accounts, scoring_metrics


def experiment_cohort_assignment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    experiment: str = "fit_rollout_v2",
    holdout_percent: int = 10,
) -> DataFrame:
    """Assign every customer account to control or treatment, and flag those that should see the proposal.

    The arm depends only on the account id and experiment name, so it is deterministic across runs and
    independent of other experiments. Only this experiment's partition is overwritten.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    tiers = scored_accounts(source_dir, export, scoring_metrics(export, as_of)).select(
        "account_id", "tier"
    )
    bucket = percent_bucket("account_id", salt=experiment)
    accounts = export.customer_accounts().select("account_id", bucket.alias("bucket"))
    is_treated = F.col("bucket") >= holdout_percent
    assignments = accounts.join(tiers, "account_id", "left").select(
        F.lit(experiment).alias("experiment"),
        "account_id",
        "bucket",
        F.when(is_treated, "treatment").otherwise("control").alias("cohort"),
        "tier",
        is_true(is_treated & F.col("tier").isin("strong", "weak")).alias(
            "show_proposal"
        ),
    )
    table = export.warehouse.table(
        "experiment_assignments", partition_by="experiment", rebalance=False
    )
    table.write(assignments, replacing=[experiment])
    return table.read([experiment]).drop("experiment")
