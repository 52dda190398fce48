"""Incremental ingestion of the provider's data into the ad fact and dimension tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions.json_text import parse_variant, get_text_at_path
from tallyhouse.functions.text import digits_or_null
from tallyhouse.operators.merge import append_new, iter_pending_batches, upsert
from tallyhouse.operators.picks import first_per_key, latest
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

CUTOFFS = (utc("2026-06-15"),)
HISTORY_RETENTION = timedelta(days=90)

# The provider lists one purchase under several action types; this one counts each exactly once.
PURCHASE_ACTION = "omni_purchase"

_FACT_KEY = ["report_date", "ad_id"]
_AD_DETAILS = [
    "source_account",
    "campaign_id",
    "adset_id",
    "ad_name",
    "creative_id",
    "effective_status",
]


def _sum_purchases(actions_col: str) -> Column:
    zero = F.lit(0).cast("bigint")

    def add_purchases(acc: Column, action: Column) -> Column:
        count = digits_or_null(get_text_at_path(action, "value")).try_cast("bigint")
        return acc + F.coalesce(
            F.when(get_text_at_path(action, "action_type") == PURCHASE_ACTION, count),
            zero,
        )

    return F.coalesce(
        F.aggregate(
            parse_variant(actions_col).try_cast("array<variant>"), zero, add_purchases
        ),
        zero,
    )


def _parse_insights(raw_insights: DataFrame) -> DataFrame:
    return raw_insights.select(
        *_FACT_KEY,
        "source_account",
        "campaign_id",
        "adset_id",
        "impressions",
        F.zeroifnull("click_count").alias("click_count"),
        "spend",
        _sum_purchases("actions").alias("purchases"),
        "pulled_at",
    )


def read_ad_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest insights per ad and day, as ``ad_insights_ingest`` would store them, for read-only jobs."""
    raw_insights = read_raw(spark, source_dir, "ad_insights")
    return _parse_insights(
        first_per_key(raw_insights, _FACT_KEY, [F.desc("pulled_at")])
    )


def ad_insights_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Upsert insights into the daily ad fact table, in one batch per cutoff and a final batch for the remainder.

    The provider restates recent days as attribution settles. A later pull overwrites the earlier metrics,
    and only the partitions for restated days are rewritten.
    """
    insights = _parse_insights(read_raw(spark, source_dir, "ad_insights"))
    facts = Warehouse(spark, warehouse_dir).table(
        "src_ad_insights", partition_by="report_date"
    )
    for batch, state in iter_pending_batches(
        insights, "pulled_at", cutoffs, facts.create_if_absent(insights.schema)
    ):
        upsert(facts, batch, _FACT_KEY, "pulled_at", state)
    return facts.read().drop("pulled_at")


def effective_status() -> Column:
    """Return the first non-active ad, ad set or campaign status, or ``ACTIVE``. Parent statuses get a level prefix."""
    levels = {"": "ad_status", "ADSET_": "adset_status", "CAMPAIGN_": "campaign_status"}
    inactive_statuses = [
        F.when(F.col(status) != "ACTIVE", F.concat(F.lit(prefix), status))
        for prefix, status in levels.items()
    ]
    return F.coalesce(*inactive_statuses, F.lit("ACTIVE"))


def _to_ad_records(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("effective_status", effective_status()).select(
        "ad_id",
        *_AD_DETAILS,
        F.col("snapshot_at").alias("first_seen_at"),
        F.col("snapshot_at").alias("last_seen_at"),
    )


def _merge_ad_records(ads: DataFrame) -> DataFrame:
    merged = ads.groupBy("ad_id").agg(
        latest(F.struct(*_AD_DETAILS), "last_seen_at").alias("details"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return merged.select("ad_id", "details.*", "first_seen_at", "last_seen_at")


def ad_status_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Maintain the ad dimension and a rolling snapshot history. Ads are never deleted from the dimension."""
    snapshots = read_raw(spark, source_dir, "ad_snapshots").withColumn(
        "day", F.to_date("snapshot_at")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    ads = warehouse.table("dim_ads").create_if_absent(_to_ad_records(snapshots).schema)
    history = warehouse.table(
        "src_ad_observations", partition_by="day"
    ).create_if_absent(snapshots.schema)

    retention_start = (as_of - HISTORY_RETENTION).date()
    # The watermark is committed with the dimension, so the idempotent history append runs first.
    for batch, state in iter_pending_batches(snapshots, "snapshot_at", cutoffs, ads):
        append_new(
            history,
            batch.filter(F.col("day") >= retention_start),
            ["ad_id", "snapshot_at"],
        )
        ads.replace(
            _merge_ad_records(ads.read().unionByName(_to_ad_records(batch))), state
        )
    history.expire(before=retention_start.isoformat())

    retained_counts = (
        history.read().groupBy("ad_id").agg(F.count("*").alias("observations_kept"))
    )
    return (
        ads.read()
        .join(retained_counts, "ad_id", "left")
        .fillna({"observations_kept": 0})
    )
