"""Ad spend and conversion reports. Spend and users are aggregated separately before being joined."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import MONTH_FIRST_DAY, MONTH_LAST_DAY, start_of_day
from tallyhouse.functions.json_text import json_property
from tallyhouse.functions.logic import (
    prevent_inlining,
    is_true,
    safe_divide,
    share_where,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.times import in_time_range
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.ads.creatives import audit_creative_links
from tallyhouse.plans.ads.ingest import read_ad_facts
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.subscriptions.mart import load_resolved_subscriptions
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.warehouse import Warehouse

AD_ACCOUNT_ZONE = "America/Los_Angeles"

# User properties in which the web app records a visitor's ad attribution.
LAST_TOUCH_AD = "[Ads | AF] ad_id"
FIRST_TOUCH_CAMPAIGN = "initial_[Ads | AF] campaign_id"


def ad_landing_report(
    spark: SparkSession,
    source_dir: str,
    first_day: date = MONTH_FIRST_DAY,
    last_day: date = MONTH_LAST_DAY,
    source_account: str | None = None,
) -> DataFrame:
    """Report spend and performance by ad, by landing page and in total, for one ad account or for each.

    Ratios are computed from the sums at each aggregation level, since averaging ratios would distort them.
    """
    facts = read_ad_facts(spark, source_dir).filter(
        F.col("report_date").between(first_day, last_day)
    )
    if source_account is not None:
        facts = facts.filter(F.col("source_account") == source_account)
    count_cols = ("impressions", "click_count", "purchases")
    sum_exprs = [
        total("spend").alias("spend"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    landing_pages = audit_creative_links(
        read_raw(spark, source_dir, "ad_snapshots")
    ).select("ad_id", "landing")
    keys = ["source_account", "landing", "ad_id"]
    level = (
        F.when(F.isnotnull("ad_id"), "ad")
        .when(F.isnotnull("landing"), "landing")
        .otherwise("total")
    )
    return (
        facts.groupBy("source_account", "ad_id")
        .agg(*sum_exprs)
        .join(landing_pages, "ad_id", "left")
        .fillna({"landing": "(unknown)"})
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(*sum_exprs)
        .select(
            "source_account",
            level.alias("level"),
            "landing",
            "ad_id",
            "spend",
            *count_cols,
            (1000 * safe_divide("spend", "impressions")).alias("cpm"),
            safe_divide("spend", "click_count").alias("cpc"),
            (100 * safe_divide("click_count", "impressions")).alias("ctr"),
            safe_divide("spend", "purchases").alias("cpa"),
        )
    )


def _read_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    events = read_raw(spark, source_dir, "product_events")
    return events.filter((F.col("source_project") == "web") & F.isnotnull("user_id"))


def _extract_touchpoints(
    events: DataFrame, user_property: str, output_col: str
) -> DataFrame:
    touchpoints = events.withColumn(
        output_col, prevent_inlining(json_property("user_properties", user_property))
    )
    return touchpoints.filter(F.isnotnull(output_col))


def _compute_user_match_stats(
    attributed: DataFrame, spend: DataFrame, join_key: str
) -> dict:
    """Return the user count and the share of users attributed to an ID present in the spend data."""
    spend_ids = spend.select(join_key).distinct().withColumn("matched", F.lit(True))
    users = (
        join_dimension(attributed, spend_ids, join_key)
        .groupBy("user_id")
        .agg(F.bool_or("matched").alias("matched"))
    )
    stats = users.agg(
        F.count("*").alias("users"),
        share_where(is_true("matched")).alias("matched_share"),
    )
    return stats.first().asDict()


def ad_acquisition_cost(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = MONTH_FIRST_DAY,
    last_day: date = MONTH_LAST_DAY,
) -> DataFrame:
    """Compute each ad's cost per paying user with last-touch attribution, and report the user match rate."""
    start = start_of_day(first_day)
    end = start_of_day(last_day + timedelta(days=1))
    facts = read_ad_facts(spark, source_dir).filter(
        F.col("report_date").between(first_day, last_day)
    )
    events = _read_web_events(spark, source_dir).filter(
        in_time_range("event_time", start, end)
    )
    spend, attributed = stage_all(
        facts.groupBy("ad_id").agg(total("spend").alias("spend")),
        _extract_touchpoints(events, LAST_TOUCH_AD, "ad_id")
        .select("user_id", "ad_id")
        .distinct(),
    )
    Warehouse(spark, warehouse_dir).report(
        "ad_acquisition_cost", _compute_user_match_stats(attributed, spend, "ad_id")
    )

    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    paid_subscriptions = load_resolved_subscriptions(
        spark, source_dir, end, identities
    ).filter(~F.col("is_trial"))
    payers = paid_subscriptions.select(
        F.col("platform_user_id").alias("user_id"), F.lit(True).alias("pays")
    ).distinct()
    user_counts = (
        join_dimension(attributed, payers, "user_id")
        .groupBy("ad_id")
        .agg(F.count("*").alias("users"), F.count("pays").alias("paying_users"))
    )
    return spend.join(user_counts, "ad_id", "full").select(
        "ad_id",
        F.isnotnull("spend").alias("matched"),
        "spend",
        F.zeroifnull("users").alias("users"),
        F.zeroifnull("paying_users").alias("paying_users"),
        safe_divide("spend", "paying_users").alias("cac"),
    )


def campaign_cost_per_trial(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    zone: str = AD_ACCOUNT_ZONE,
) -> DataFrame:
    """Compute each campaign's daily cost per trial with first-touch attribution, and report the user match rate.

    Spend is reported in the ad account's time zone, so trial dates use the same ``zone``.
    """
    events = _read_web_events(spark, source_dir)
    trials = (
        events.filter(F.col("event_type") == "Trial started")
        .select(
            "user_id",
            F.to_date(F.from_utc_timestamp("event_time", zone)).alias("report_date"),
        )
        .distinct()
    )
    touchpoints = _extract_touchpoints(events, FIRST_TOUCH_CAMPAIGN, "campaign_id")
    first_touch = first_per_key(touchpoints, ["user_id"], ["event_time", "insert_id"])

    group_keys = ["campaign_id", "report_date"]
    spend, attributed = stage_all(
        read_ad_facts(spark, source_dir)
        .groupBy(*group_keys)
        .agg(total("spend").alias("spend")),
        trials.join(first_touch.select("user_id", "campaign_id"), "user_id", "left"),
    )
    match_stats = _compute_user_match_stats(attributed, spend, "campaign_id")
    Warehouse(spark, warehouse_dir).report("campaign_cost_per_trial", match_stats)

    trial_counts = (
        attributed.dropna().groupBy(*group_keys).agg(F.count("*").alias("trial_users"))
    )
    spend_and_trials = spend.join(trial_counts, group_keys, "full").fillna(
        {"trial_users": 0}
    )
    return spend_and_trials.withColumn(
        "cost_per_trial", safe_divide("spend", "trial_users")
    )
