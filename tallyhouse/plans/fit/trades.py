"""Rank top-selling items by industry, and find trades missing from the industry taxonomy."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.text import empty_to_null, normalised, trimmed
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import collect_ordered_list, top_per_key
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.documents.collections import line_items
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.fit.scoring import scored_accounts
from tallyhouse.plans.fit.verdicts import get_account_industries
from tallyhouse.plans.metrics.rebuild import get_export_metrics
from tallyhouse.sources.delimited import write_tsv
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

MAX_EXAMPLES = 5


def top_items_by_industry(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return each industry's most frequently invoiced items, with their account counts and median prices."""
    lines = line_items(
        Export.open(spark, source_dir, warehouse_dir)
        .itemised_invoices()
        .select("account_id", "items")
    )
    price_points = lines.groupBy(
        "account_id", normalised("item_name").alias("name_norm"), "unit_price"
    ).count()
    # Force a sort-merge join: Spark estimates size from the compressed file and would broadcast a row per account.
    industries = get_account_industries(
        read_raw(spark, source_dir, "fit_verdicts")
    ).hint("merge")
    sales = stage(
        join_dimension(price_points, industries, "account_id", "inner")
    ).filter(F.isnotnull("name_norm"))

    item_key = ["industry", "name_norm"]
    totals = sales.groupBy(*item_key).agg(
        F.sum("count").alias("lines"), F.count_distinct("account_id").alias("accounts")
    )
    top_items = stage(
        top_per_key(
            totals, ["industry"], [F.desc("lines"), "name_norm"], limit, "item_rank"
        )
    )
    medians = exact_quantiles(
        sales.join(top_items, item_key, "left_semi"),
        item_key,
        "unit_price",
        {"median_price": 0.5},
        "count",
    )
    ranking = top_items.join(medians, item_key, "left")
    return ranking.select(
        "industry", "item_rank", "name_norm", "lines", "accounts", "median_price"
    )


def _join_as_single_line(values: Column) -> Column:
    return F.translate(F.array_join(values, " | "), "\t\n", "  ")


def find_frequent_specialisations(
    cohort: DataFrame, accounts: DataFrame, minimum_accounts: int
) -> DataFrame:
    """Return specialisations with at least ``minimum_accounts`` accounts, with example business names and items."""
    account_counts = (
        cohort.groupBy("specialization")
        .agg(F.count("*").alias("accounts"))
        .filter(F.col("accounts") >= minimum_accounts)
        .withColumn(
            "cohort_share", F.col("accounts") / cohort.agg(F.count("*")).scalar()
        )
    )
    examples = top_per_key(cohort, ["specialization"], ["account_id"], MAX_EXAMPLES)
    names = F.sort_array(F.collect_set(empty_to_null("business_name")))
    items = F.transform(
        F.flatten(collect_ordered_list("top_item_names.name", "rank")), trimmed
    )
    example_summaries = (
        examples.join(accounts, "account_id", "left")
        .groupBy("specialization")
        .agg(
            _join_as_single_line(names).alias("example_names"),
            _join_as_single_line(
                F.slice(F.array_distinct(F.array_remove(items, "")), 1, MAX_EXAMPLES)
            ).alias("example_items"),
        )
    )
    return account_counts.join(example_summaries, "specialization")


def unnamed_industry_mining(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    minimum_accounts: int = 5,
) -> DataFrame:
    """Find frequent specialisations among strong-fit accounts in the "other" industry, and export them as TSV."""
    export = Export.open(spark, source_dir, warehouse_dir)
    metrics = stage(get_export_metrics(export, as_of))
    cohort = stage(
        scored_accounts(source_dir, export, metrics)
        .filter((F.col("tier") == "strong") & (F.col("industry") == "other"))
        .select("account_id", trimmed("specialization").alias("specialization"))
        .filter(~F.lower("specialization").isin("", "unspecified"))
    )
    accounts = export.accounts().join(
        metrics.select("account_id", "top_item_names"), "account_id", "left"
    )
    specialisations = stage(
        find_frequent_specialisations(cohort, accounts, minimum_accounts)
    )
    sorted_specialisations = specialisations.orderBy(
        F.desc("accounts"), "specialization"
    )
    export.warehouse.deliver(
        "unnamed_industries", lambda path: write_tsv(sorted_specialisations, path)
    )
    return specialisations
