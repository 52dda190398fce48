"""SCD Type 2 history of the links between master users and platform users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.history import SCD2History
from tallyhouse.plans.documents.collections import master_users
from tallyhouse.plans.identity.bridges import extract_platform_links
from tallyhouse.sources.exports import COMPLETION_MARKER
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

LINK_HISTORY = SCD2History(
    "mart_platform_link_periods",
    keys=["master_user_id", "platform_user_id", "platform", "product"],
    tracked=["is_first_link"],
)


def list_daily_exports(
    lines: DataFrame, collection: str, after: str = ""
) -> list[tuple[date, str]]:
    """List each day's last completed export containing ``collection``, oldest first, dated by snapshot id prefix."""
    completed_exports = (
        lines.filter(
            F.col("collection_name").isin(COMPLETION_MARKER, collection)
            & (F.col("snapshot_id") > after)
        )
        .groupBy("snapshot_id")
        .agg(
            F.bool_or(F.col("collection_name") == COMPLETION_MARKER).alias("complete"),
            F.bool_or(F.col("collection_name") == collection).alias("present"),
        )
        .filter("complete AND present")
    )
    snapshot_date = F.regexp_substr(
        "snapshot_id", F.lit(r"\A\d{4}-\d\d-\d\d")
    ).try_cast("date")
    dated_exports = (
        completed_exports.select(snapshot_date, "snapshot_id").dropna().collect()
    )
    return list(dict(sorted(dated_exports)).items())


def platform_link_periods(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 history of master-to-platform links through the latest completed export.

    Exports are applied oldest first, one commit each, so an interrupted run resumes from its last commit.
    """
    lines = read_raw(spark, source_dir, "snapshot_lines")
    table = LINK_HISTORY.table(Warehouse(spark, warehouse_dir))
    pending_exports = list_daily_exports(
        lines, "masterUser", after=table.state.get("snapshot_id", "")
    )

    masters = master_users(
        lines.filter(
            F.col("snapshot_id").isin(
                [snapshot_id for _, snapshot_id in pending_exports]
            )
        )
    )
    links = stage(
        extract_platform_links(masters, "snapshot_id")
        .groupBy("snapshot_id", *LINK_HISTORY.keys)
        .agg(
            F.bool_or("is_first_link").alias("is_first_link"),
            F.min("created_at").alias("link_created_at"),
        )
    )
    LINK_HISTORY.create_if_absent(table, links.drop("snapshot_id"))
    for snapshot_date, snapshot_id in pending_exports:
        snapshot = links.filter(F.col("snapshot_id") == snapshot_id).drop("snapshot_id")
        LINK_HISTORY.apply(table, snapshot, snapshot_date, {"snapshot_id": snapshot_id})
    return table.read().select(
        *LINK_HISTORY.keys,
        "valid_from",
        "valid_to",
        "is_first_link",
        "link_created_at",
        "is_current",
        "is_deleted",
    )
