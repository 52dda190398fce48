"""Sample accounts for manual labelling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.picks import first_per_key, top_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.evaluation.classifiers import build_vote_table
from tallyhouse.plans.fit.verdicts import (
    FLAGS,
    HUMAN_JUDGE,
    ROUTE_TRADES,
    get_latest_verdicts,
)
from tallyhouse.plans.metrics.rebuild import get_export_metrics
from tallyhouse.sources.delimited import read_csv, write_csv
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import run_concurrently, stage
from tallyhouse.sources.warehouse import Warehouse

ID_LIST_SCHEMA = "account_id string, pick_no int, picked_by string"


def sample_by_quota(verdicts: DataFrame, size: int, quota: int) -> DataFrame:
    """Sample up to ``size`` difficult, unlabelled accounts: ``quota`` per industry, topped up by difficulty.

    Ties are broken by a hash of the account id, which is arbitrary but deterministic. Route trade quotas
    are filled last so that they never displace other industries.
    """
    labelled_ids = (
        verdicts.filter(F.col("judge") == HUMAN_JUDGE).select("account_id").distinct()
    )
    candidates = (
        get_latest_verdicts(verdicts)
        .filter(F.isnotnull("industry") & (F.col("difficulty") >= 1))
        .join(labelled_ids, "account_id", "left_anti")
        .select(
            "account_id", "industry", "difficulty", F.sha1("account_id").alias("draw")
        )
    )
    difficulty_order = [F.desc("difficulty"), F.desc("draw")]
    sample_order = [F.asc_nulls_last("turn"), *difficulty_order]
    industry_priority = F.struct(F.col("industry").isin(ROUTE_TRADES), "industry")
    quota_sample = top_per_key(
        candidates, ["industry"], difficulty_order, quota
    ).withColumn("turn", industry_priority)

    # Limit both shortlists to the sample size so that downstream steps process only a few rows.
    top_up = candidates.orderBy(*difficulty_order).limit(size)
    shortlist = (
        quota_sample.orderBy(*sample_order)
        .limit(size)
        .unionByName(top_up, allowMissingColumns=True)
    )
    sample = (
        first_per_key(shortlist, ["account_id"], sample_order)
        .orderBy(*sample_order)
        .limit(size)
    )
    return sample.select(
        "account_id",
        F.row_number().over(Window.orderBy(*sample_order)).alias("pick_no"),
        F.when(F.isnull("turn"), "top_up").otherwise("quota").alias("picked_by"),
    )


def build_labelling_worksheet(
    sample: DataFrame, verdicts: DataFrame, export: Export, as_of: datetime
) -> DataFrame:
    """Return the item summary, evidence and all votes for each sampled account that has a verdict."""
    verdicts = verdicts.join(sample, "account_id", "left_semi")
    invoices = stage(
        export.invoices().join(sample, "account_id", "left_semi").drop("notes")
    )
    items = F.transform(
        "top_item_names",
        lambda item: F.format_string("%s x%d", item["name"], item["count"]),
    )
    summaries = get_export_metrics(export, as_of, invoices).select(
        "account_id", "business_name", F.array_join(items, " | ").alias("item_summary")
    )
    latest_verdicts = get_latest_verdicts(verdicts).select(
        "account_id", "industry", "difficulty", *FLAGS
    )
    worksheet = sample.join(latest_verdicts, "account_id").join(
        summaries, "account_id", "left"
    )
    return worksheet.join(build_vote_table(verdicts), "account_id", "left")


def review_quota_sample(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    size: int = 200,
    quota: int = 8,
    id_list: str | None = None,
) -> DataFrame:
    """Sample difficult, unlabelled accounts across industries, and export their id list and a worksheet as CSV.

    If ``id_list`` (the path of an existing list) is given, the worksheet is rebuilt for those accounts instead.
    Listed ids that have no verdict are stored in ``review_ids_not_found``.
    """
    verdicts = read_raw(spark, source_dir, "fit_verdicts")
    warehouse = Warehouse(spark, warehouse_dir)
    if id_list is None:
        id_list = warehouse.deliver(
            "review_ids",
            lambda path: write_csv(sample_by_quota(verdicts, size, quota), path),
        )
    sample = read_csv(spark, id_list, ID_LIST_SCHEMA)

    worksheet = stage(
        build_labelling_worksheet(
            sample, verdicts, Export.open(spark, source_dir, warehouse_dir), as_of
        )
    )
    unmatched_ids, _ = run_concurrently(
        spark,
        lambda: warehouse.table("review_ids_not_found").replace(
            sample.join(worksheet, "account_id", "left_anti")
        ),
        lambda: warehouse.deliver(
            "review_worksheet",
            lambda path: write_csv(worksheet.orderBy("pick_no"), path),
        ),
    )
    warehouse.report("review_quota_sample", {"ids_not_found": unmatched_ids.count()})
    return worksheet.select(
        "account_id", "pick_no", "industry", "difficulty", "picked_by", "item_summary"
    )
