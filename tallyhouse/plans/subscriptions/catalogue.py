"""The product catalogue, derived from billing events because no store publishes one."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions.billing import parse_billing_period_days, duration_days
from tallyhouse.functions.logic import is_distinct_from, first_matching_label
from tallyhouse.functions.money import AMOUNT_TYPE, from_minor_units
from tallyhouse.functions.text import digits_or_null
from tallyhouse.operators.picks import first_non_null, first_per_key
from tallyhouse.plans.subscriptions.events import (
    PAID,
    TRIAL,
    billing_events,
    has_event_name,
)
from tallyhouse.sources.delimited import read_csv, write_tsv
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.warehouse import Table, Warehouse

CATALOGUE_SCHEMA = (
    f"app_name string, product_id string, sub_length string, trial_days int, sub_price {AMOUNT_TYPE}, "
    f"trial_price {AMOUNT_TYPE}"
)
MERGE_RUNS = (utc("2025-10-01"), utc("2026-03-01"), AS_OF)
_ACTIONS = ("inserted", "updated", "unchanged")


def extract_sales(events: DataFrame) -> DataFrame:
    """Return payments and trial starts that have a product ID, adding ``regular_price`` and ``intro_price``."""
    in_intro = F.zeroifnull("in_intro_period")
    price = F.col("user_price")
    return events.filter(
        has_event_name(PAID, TRIAL) & F.isnotnull("product_id")
    ).withColumns(
        {
            "regular_price": F.when(in_intro == 0, price),
            "intro_price": F.when(in_intro == 1, price),
        }
    )


def is_listed(has_regular_price: Column) -> Column:
    """Return whether a product belongs in the catalogue.

    A web ID never sold at a regular price is excluded as an offer, unless it is a composite product and price ID.
    """
    is_composite = F.col("product_id").contains(".prod_") & F.col(
        "product_id"
    ).contains(".price_")
    return (F.col("app_name") != "web") | has_regular_price | is_composite


def catalogue(events: DataFrame) -> DataFrame:
    """Derive the subscription length, trial length and list prices of each app's products.

    Store prices vary by country, so the most frequent one is used as the list price. Web prices vary
    only through discounts, so the maximum is used.
    """
    price_point_keys = ["app_name", "product_id", "regular_price", "intro_price"]
    duration_cols = ["subscription_duration", "trial_duration"]
    # Group by the low-cardinality duration strings first so the full scan uses a hash aggregate, not a sort aggregate.
    price_points = (
        extract_sales(events)
        .groupBy(*price_point_keys, *duration_cols)
        .agg(
            F.count("*").alias("sales"),
            F.max(from_minor_units(digits_or_null("trial_price_cents"))).alias(
                "offer_price"
            ),
            F.bool_or(has_event_name(TRIAL)).alias("has_trial"),
        )
        .groupBy(*price_point_keys)
        .agg(
            F.sum("sales").alias("sales"),
            *(
                F.max(name).alias(name)
                for name in (*duration_cols, "offer_price", "has_trial")
            ),
        )
    )
    is_web = F.col("app_name") == "web"
    zero_price = F.lit(0).cast(AMOUNT_TYPE)
    duration = F.max("subscription_duration")
    web_trial_price = F.coalesce(
        F.max("offer_price"), F.when(F.max("has_trial"), zero_price)
    )
    store_trial_price = F.coalesce(
        first_non_null("intro_price", -F.col("sales")), zero_price
    )
    store_price = first_non_null("regular_price", -F.col("sales"))
    products = price_points.groupBy("app_name", "product_id").agg(
        F.coalesce(
            duration_days(duration).cast("string"),
            duration,
            parse_billing_period_days("product_id").cast("string"),
        ).alias("sub_length"),
        F.zeroifnull(duration_days(F.max("trial_duration"))).alias("trial_days"),
        F.when(is_web, F.max("regular_price"))
        .otherwise(store_price)
        .alias("sub_price"),
        F.when(is_web, web_trial_price)
        .otherwise(store_trial_price)
        .alias("trial_price"),
    )
    return products.filter(is_listed(F.isnotnull("sub_price")))


def sku_catalogue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the product catalogue from all billing feeds and export it as TSV."""
    products = stage(catalogue(billing_events(spark, source_dir)))
    sorted_products = products.orderBy("app_name", "product_id")
    Warehouse(spark, warehouse_dir).deliver(
        "sku_catalogue", lambda path: write_tsv(sorted_products, path)
    )
    return products


def merge_catalogue(
    table: Table, updates: DataFrame, run_date: date, state: dict | None = None
) -> dict:
    """Upsert ``updates`` into the stored catalogue by product ID and return row counts per merge action.

    Existing values are never overwritten with null. Web trial prices are manually curated and never updated.
    """
    source = first_per_key(updates, ["product_id"], ["app_name"]).select(
        "product_id",
        *(name for name in updates.columns if name != "product_id"),
        F.lit(run_date).alias("first_seen_date"),
        F.lit(0).alias("update_count"),
    )
    target = table.create_if_absent(source.schema).read()
    old, new = F.col("old"), F.col("new")
    update_exprs = {
        "trial_days": F.when(new["trial_days"] > 0, new["trial_days"]),
        "sub_price": new["sub_price"],
        "trial_price": F.when(old["app_name"] != "web", new["trial_price"]),
    }
    updated = old
    for name, value in update_exprs.items():
        updated = updated.withField(name, F.coalesce(value, old[name]))
    action = first_matching_label(
        {"inserted": old.isNull(), "updated": is_distinct_from(updated, old)},
        "unchanged",
    )
    merged = stage(
        target.select("product_id", F.struct("*").alias("old"))
        .join(
            source.select("product_id", F.struct("*").alias("new")),
            "product_id",
            "full",
        )
        .select(F.coalesce(updated, new).alias("product"), action.alias("action"))
        .select("product.*", "action")
        .withColumn(
            "update_count",
            F.col("update_count") + (F.col("action") == "updated").cast("int"),
        )
    )
    counts = merged.agg(
        F.count_distinct("product_id").alias("products"),
        *(F.count_if(F.col("action") == name).alias(name) for name in _ACTIONS),
    ).first()
    if counts.products != sum(counts[name] for name in _ACTIONS):
        raise ValueError(f"product ids in {table.folder.uri} are not unique")
    table.replace(merged.drop("action"), state)
    return counts.asDict()


def sku_catalogue_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = MERGE_RUNS,
    starting_file: str | None = None,
) -> DataFrame:
    """Upsert the catalogue as of each timestamp in ``runs`` and report each run's row counts.

    An empty table is first seeded from ``starting_file``, a TSV catalogue, if provided. Runs older than
    the last applied run are skipped because they would restore stale prices.
    """
    events = billing_events(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("dim_skus")
    if starting_file and not table.folders:
        merge_catalogue(
            table,
            read_csv(spark, starting_file, CATALOGUE_SCHEMA, "\t"),
            min(runs).date(),
        )
    pending_runs = sorted(
        run for run in runs if run.isoformat() >= table.state.get("run", "")
    )
    catalogues = stage_all(
        *(catalogue(events.filter(F.col("event_time") < run)) for run in pending_runs)
    )
    for run, updates in zip(pending_runs, catalogues, strict=True):
        state = {"run": run.isoformat()}
        warehouse.report(
            "sku_catalogue_merge",
            state | merge_catalogue(table, updates, run.date(), state),
        )
    return table.read()


def sku_catalogue_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failed catalogue quality checks for each product sold, with the number of affected sales."""
    events = billing_events(spark, source_dir)
    product_keys = ["app_name", "product_id"]
    sales_counts = (
        extract_sales(events).groupBy(*product_keys).agg(F.count("*").alias("sales"))
    )
    length_days = F.col("sub_length").try_cast("int")
    checks = {
        "not_listed": F.isnull("trial_days"),
        "no_list_price": F.isnull("sub_price"),
        "no_length": length_days.isNull(),
        "length_contradicts_id": length_days != parse_billing_period_days("product_id"),
        "sold_in_several_apps": F.count("*").over(Window.partitionBy("product_id")) > 1,
    }
    entries = sales_counts.join(catalogue(events), product_keys, "left")
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return entries.withColumn("found", findings).select(
        *product_keys, F.explode("found").alias("finding"), "sales"
    )
