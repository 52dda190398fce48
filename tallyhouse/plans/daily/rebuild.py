"""Rebuild the core warehouse tables from a new export."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.documents.loads import (
    invoice_line_items,
    load_account_identifiers,
    load_master_users,
)
from tallyhouse.plans.fit.scoring import fit_scoring
from tallyhouse.plans.identity.bridges import (
    master_owned_accounts,
    master_platform_links,
)
from tallyhouse.plans.identity.dimensions import account_identity_dim, platform_user_dim
from tallyhouse.plans.metrics.rebuild import account_metrics_rebuild
from tallyhouse.plans.subscriptions.mart import account_subscriptions_rebuild
from tallyhouse.plans.subscriptions.primary import account_current_plan
from tallyhouse.sources.scratch import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def daily_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild typed tables, metrics, identities, subscriptions and scores, and return each job's row count.

    Jobs run in three sequential phases: the first parses each export collection once, the second reads those typed
    tables, and the third reads the subscription mart. Jobs within a phase run concurrently.
    """
    job_args = (spark, source_dir, Warehouse(spark, warehouse_dir).root.uri)
    load_jobs = [
        partial(account_metrics_rebuild, *job_args, as_of),
        partial(load_account_identifiers, *job_args),
        partial(load_master_users, *job_args),
    ]
    transform_jobs = [
        partial(invoice_line_items, *job_args),
        partial(master_platform_links, *job_args),
        partial(master_owned_accounts, *job_args),
        partial(account_identity_dim, *job_args),
        partial(platform_user_dim, *job_args),
        partial(account_subscriptions_rebuild, *job_args, as_of),
        partial(fit_scoring, *job_args, as_of),
    ]
    current_plan_jobs = [partial(account_current_plan, *job_args, as_of)]
    results = [
        df
        for phase in (load_jobs, transform_jobs, current_plan_jobs)
        for df in run_concurrently(spark, *phase)
    ]
    return union_all(
        df.agg(F.lit(job.func.__name__).alias("job"), F.count("*").alias("row_count"))
        for job, df in zip(
            load_jobs + transform_jobs + current_plan_jobs, results, strict=True
        )
    )
