"""Detect recurring billing patterns in each account's invoices."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import decode, first_matching_label, is_true, sum_where
from tallyhouse.functions.times import DAY, elapsed
from tallyhouse.operators.picks import first_non_null
from tallyhouse.operators.reshape import create_literal_df, union_all
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.fit.verdicts import ROUTE_TRADES, get_account_industries
from tallyhouse.plans.subscriptions.primary import load_current_plans
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import run_concurrently, stage

INVOICES_PER_MONTH = {"week": 4, "2weeks": 2, "month": 1}
REGULAR_GAP_DAYS = (5, 400)
_CLIENT_KEY = ["account_id", "client_id"]
_REPEAT_PATTERNS = ["same_receipt", "same_amount", "repeat_client"]


def _filter_billed_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.dropna(subset=_CLIENT_KEY).filter(F.col("total_amount") > 0)


def find_repeat_groups(invoices: DataFrame) -> DataFrame:
    """Find groups of two or more dated invoices with the same client, amount and item list."""
    span_days = elapsed(F.min("invoice_date"), F.max("invoice_date"), DAY)
    return (
        invoices.filter(F.isnotnull("invoice_date"))
        .groupBy(*_CLIENT_KEY, F.col("total_amount").alias("amount"), "item_names")
        .agg(
            F.count("*").alias("repeats"),
            F.try_divide(span_days, F.count("*") - 1).alias("avg_gap_days"),
        )
        .filter(F.col("repeats") >= 2)
    )


def build_offer_cohort(
    groups: DataFrame, industries: DataFrame, plans: DataFrame
) -> DataFrame:
    """Select route trade accounts with two or more repeat clients, each summarised by its largest repeat group."""
    details = F.struct("client_id", "repeats", "amount", "avg_gap_days")
    accounts = (
        groups.groupBy("account_id")
        .agg(
            F.count_distinct("client_id").alias("repeat_clients"),
            first_non_null(details, -F.col("repeats"), -F.col("amount")).alias("top"),
        )
        .filter((F.col("repeat_clients") >= 2) & (F.col("top.repeats") >= 3))
    )
    avg_gap = F.col("top.avg_gap_days")
    cadence = first_matching_label(
        {"week": avg_gap < 11, "2weeks": avg_gap < 22}, "month"
    )
    return (
        accounts.join(
            industries.filter(F.col("industry").isin(ROUTE_TRADES)), "account_id"
        )
        .join(plans, "account_id", "left")
        .select(
            "account_id",
            "industry",
            "repeat_clients",
            "top.*",
            cadence.alias("cadence"),
            (F.col("top.amount") * decode(cadence, INVOICES_PER_MONTH)).alias(
                "monthly_amount"
            ),
            is_true("is_active").alias("sub_is_active"),
        )
    )


def recurring_offer_cohort(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the repeat groups table, then derive the cohort for the recurring invoices offer."""
    export = Export.open(spark, source_dir, warehouse_dir)
    repeat_groups = find_repeat_groups(_filter_billed_invoices(export.invoices()))
    stored_groups, plans = run_concurrently(
        spark,
        lambda: export.store("mart_repeat_groups", repeat_groups),
        lambda: load_current_plans(spark, source_dir, export, as_of),
    )
    cohort = build_offer_cohort(
        stored_groups,
        get_account_industries(read_raw(spark, source_dir, "fit_verdicts")),
        plans,
    )
    return export.store("mart_recurring_offer_cohort", cohort)


def _count_repeat_invoices(invoices: DataFrame) -> DataFrame:
    """Count repeat invoices in successive rollups: by client, amount and items; by client and amount; by client."""
    keys = [*_CLIENT_KEY, "total_amount", "item_names"]
    count = F.col("count")
    groups = invoices.groupBy(*keys).count()
    for level, pattern in enumerate(_REPEAT_PATTERNS):
        sums = [
            F.sum(name).alias(name) for name in ("count", *_REPEAT_PATTERNS[:level])
        ]
        groups = groups.groupBy(*keys[: -1 - level]).agg(
            *sums, sum_where(count >= 2, count).alias(pattern)
        )
    return groups.unpivot("account_id", _REPEAT_PATTERNS, "pattern", "count")


def _count_sharing_any_trait(invoices: DataFrame, traits: Column) -> DataFrame:
    """Return signed counts that sum to the number of invoices sharing a trait with another for the same client.

    Emits +1 for each invoice with any traits and -1 for each whose traits are all unique within its client.
    This avoids a self-join on the client key.
    """
    with_traits = invoices.withColumn("traits", F.array_distinct(traits)).withColumn(
        "held", F.array_size("traits")
    )
    unmatched = (
        with_traits.withColumn("trait", F.explode("traits"))
        .groupBy(*_CLIENT_KEY, "trait")
        .agg(
            F.count("*").alias("holders"),
            F.min("invoice_id").alias("invoice_id"),
            F.min("held").alias("held"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("account_id", "invoice_id", "held")
        .count()
        .filter(F.col("count") == F.col("held"))
        .select("account_id", F.lit(-1).alias("count"))
    )
    return (
        with_traits.filter(F.col("held") > 0)
        .select("account_id", F.lit(1).alias("count"))
        .unionByName(unmatched)
    )


def _count_regularly_spaced(invoices: DataFrame) -> DataFrame:
    """Count dated invoices for clients whose gaps, in whole days, have a coefficient of variation of at most 0.5."""
    # Same-day gaps are zero, so pre-aggregate to limit each client's window partition to one row per day.
    daily_stats = (
        invoices.filter(F.isnotnull("invoice_date"))
        .groupBy(*_CLIENT_KEY, F.to_date("invoice_date").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
        )
    )
    previous_invoice_date = F.lag("last").over(
        Window.partitionBy(*_CLIENT_KEY).orderBy("day")
    )
    client_stats = (
        daily_stats.withColumn(
            "gap", F.floor(elapsed(previous_invoice_date, "first", DAY))
        )
        .groupBy(*_CLIENT_KEY)
        .agg(
            F.sum("count").alias("count"),
            F.sum("gap").alias("sum"),
            F.expr("sum(gap * gap)").alias("squares"),
        )
    )
    gap_count = (F.col("count") - 1).cast("decimal(20,0)")
    gap_sum = F.col("sum")
    min_gap, max_gap = REGULAR_GAP_DAYS
    # Equivalent to stddev <= mean / 2, rearranged to use exact integer arithmetic.
    is_regular = 4 * gap_count * F.col("squares") <= 5 * gap_sum * gap_sum
    return client_stats.filter(
        (gap_count >= 2)
        & gap_sum.between(min_gap * gap_count, max_gap * gap_count)
        & is_regular
    )


def compute_pattern_sizes(invoices: DataFrame, plans: DataFrame) -> DataFrame:
    """Count accounts and invoices matching each repeat billing pattern, for all accounts and for subscribers."""
    patterns = {
        "same_item": _count_sharing_any_trait(invoices, F.col("item_names")),
        "same_item_price": _count_sharing_any_trait(invoices, F.col("priced_items")),
        "regular_cadence": _count_regularly_spaced(invoices),
    }
    counts = [
        df.select("account_id", F.lit(name).alias("pattern"), "count")
        for name, df in patterns.items()
    ]
    sizes = (
        union_all([_count_repeat_invoices(invoices), *counts])
        .groupBy("account_id", "pattern")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 0)
        .join(plans, "account_id", "left")
        .withColumn(
            "audience",
            F.explode(F.array(F.lit("all"), F.when(F.col("is_active"), "subscribed"))),
        )
        .groupBy("pattern", "audience")
        .agg(F.count("*").alias("accounts"), F.sum("count").alias("invoices"))
    )
    pattern_names = [*_REPEAT_PATTERNS, *patterns]
    spine = [
        {"pattern": name, "audience": audience}
        for name in pattern_names
        for audience in ("all", "subscribed")
    ]
    return (
        create_literal_df(invoices.sparkSession, spine)
        .join(sizes, ["pattern", "audience"], "left")
        .fillna(0)
    )


def recurring_pattern_funnel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report counts for six billing patterns, from any repeat client to identical invoices and regular cadence."""
    export = Export.open(spark, source_dir, warehouse_dir)
    items = F.transform(
        "items",
        lambda item: F.struct(
            item["item_name"].alias("name"), item["unit_price"].alias("price")
        ),
    )
    priced_items = F.filter(
        items, lambda item: (item["name"] != "") & item["price"].isNotNull()
    )
    billed_invoices = _filter_billed_invoices(export.itemised_invoices()).select(
        "invoice_id",
        *_CLIENT_KEY,
        "invoice_date",
        "total_amount",
        "item_names",
        priced_items.alias("priced_items")
    )
    invoices, plans = run_concurrently(
        spark,
        lambda: stage(billed_invoices),
        lambda: stage(
            load_current_plans(spark, source_dir, export, as_of).select(
                "account_id", "is_active"
            )
        ),
    )
    return compute_pattern_sizes(invoices, plans)
