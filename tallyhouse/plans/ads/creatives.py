"""Link audits and change history derived from ad snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import (
    get_array_at_path,
    parse_variant,
    get_text_at_path,
)
from tallyhouse.functions.logic import (
    prevent_inlining,
    is_distinct_from,
    first_matching_label,
)
from tallyhouse.functions.times import HOUR, time_bucket
from tallyhouse.functions.urls import query_parameter, without_query
from tallyhouse.operators.ordered import with_previous
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.sources.raw import read_raw

TRACKED_FIELDS = ["ad_status", "adset_status", "campaign_status", "creative_id"]


def audit_creative_links(snapshots: DataFrame) -> DataFrame:
    """Extract and audit the links in each ad's latest creative. Their JSON paths depend on the creative's format."""

    def extract_values(entries: Column, path: str) -> Column:
        return F.transform(entries, lambda entry: get_text_at_path(entry, path))

    cards = get_array_at_path("story", "link_data.child_attachments")
    feed_links = get_array_at_path("feed", "link_urls")
    link_arrays = [
        F.array(get_text_at_path("story", "link_data.link")),
        extract_values(cards, "link"),
        F.array(get_text_at_path("story", "video_data.call_to_action.value.link")),
        extract_values(feed_links, "website_url"),
        extract_values(get_array_at_path("feed", "call_to_actions"), "value.link"),
    ]
    creatives = (
        first_per_key(snapshots, ["ad_id"], [F.desc("snapshot_at")])
        .withColumn("story", prevent_inlining(parse_variant("object_story_spec")))
        .withColumn("feed", prevent_inlining(parse_variant("asset_feed_spec")))
        .withColumn(
            "landing_full", F.coalesce(*(F.get(links, 0) for links in link_arrays))
        )
        .withColumn(
            "all_links",
            F.sort_array(F.array_distinct(F.array_compact(F.concat(*link_arrays)))),
        )
    )
    format_conditions = {
        "carousel": (F.array_size(cards) > 0) | (F.array_size(feed_links) > 1),
        "video": get_text_at_path("story", "video_data").isNotNull(),
        "static": F.array_size("all_links") > 0,
    }
    return creatives.select(
        "ad_id",
        "landing_full",
        without_query("landing_full").alias("landing"),
        query_parameter("landing_full", "utm_source").alias("utm_source"),
        "all_links",
        (
            F.array_size(F.array_distinct(F.transform("all_links", without_query))) > 1
        ).alias("link_mismatch"),
        first_matching_label(format_conditions, "unknown").alias("creative_format"),
    )


def ad_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each ad's landing page and flag creatives with mismatched links."""
    return audit_creative_links(read_raw(spark, source_dir, "ad_snapshots"))


def _with_adjacent_observation(
    snapshots: DataFrame, columns: list[str], backwards: bool = False
) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the ad's previous snapshot, or its next one if ``backwards``."""
    bucket = time_bucket("snapshot_at", HOUR)
    order, bucket = (
        (F.desc("snapshot_at"), -bucket)
        if backwards
        else (F.asc("snapshot_at"), bucket)
    )
    return with_previous(snapshots, ["ad_id"], [order], bucket, columns)


def _read_observations_with_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["snapshot_at", *TRACKED_FIELDS]
    return _with_adjacent_observation(
        read_raw(spark, source_dir, "ad_snapshots")
        .select("ad_id", *columns)
        .distinct(),
        columns,
    )


def ad_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per status or creative change between an ad's consecutive snapshots."""
    snapshots = _read_observations_with_previous(spark, source_dir)
    fields = stack_rows(
        {
            "field": name,
            "previous_seen_at": F.col("previous.snapshot_at"),
            "old_value": F.col(f"previous.{name}"),
            "new_value": F.col(name),
        }
        for name in TRACKED_FIELDS
    )
    compared_fields = snapshots.filter(F.isnotnull("previous")).select(
        "ad_id", "snapshot_at", fields
    )
    return compared_fields.filter(is_distinct_from("old_value", "new_value"))


def ad_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse each ad's snapshots into validity periods (SCD Type 2) with unchanged statuses and creative."""
    previous_values = F.struct(*(f"previous.{name}" for name in TRACKED_FIELDS))
    period_starts = _read_observations_with_previous(spark, source_dir).filter(
        is_distinct_from(F.struct(*TRACKED_FIELDS), previous_values)
    )
    return _with_adjacent_observation(
        period_starts.drop("previous"), ["snapshot_at"], backwards=True
    ).select(
        "ad_id",
        F.col("snapshot_at").alias("valid_from"),
        F.col("previous.snapshot_at").alias("valid_to"),
        *TRACKED_FIELDS,
    )
