"""Validate exports in the landing area before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import exports
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import new_scratch_path, stage
from tallyhouse.sources.warehouse import Warehouse


def audit_export_folders(root: StoragePath, warehouse: Warehouse) -> DataFrame:
    """Count the unique documents, duplicates and rejected lines under ``root``, per snapshot and collection.

    Rejected lines are written to the ``quarantine_export_lines`` table with their rejection reason.
    """
    completed_ids = exports.list_completed_exports(root)
    lines = exports.parse_lines(exports.read_export_folders(root))
    is_rejected = F.isnotnull("rejection")
    rejected_text = F.when(is_rejected, F.col("raw_line")).alias("raw_line")
    parse_results = stage(
        lines.select(*exports.DOCUMENT_KEY, "rejection", rejected_text)
    )
    warehouse.table("quarantine_export_lines").replace(
        parse_results.filter(is_rejected).drop("doc_id")
    )

    is_document = F.isnotnull("doc_id")
    return (
        parse_results.groupBy(*exports.DOCUMENT_KEY)
        .count()
        .groupBy("snapshot_id", "collection_name")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("doc_id").alias("documents"),
            F.sum(F.when(is_document, F.col("count") - 1).otherwise(0)).alias(
                "repeats"
            ),
            F.sum(F.when(is_document, 0).otherwise(F.col("count"))).alias("rejected"),
        )
        .withColumn("is_complete", F.col("snapshot_id").isin(completed_ids))
        .withColumn("is_chosen", F.col("snapshot_id").isin(completed_ids[-1:]))
    )


def snapshot_intake(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write exports to a landing directory as gzip files, audit every line, and flag the latest completed export."""
    lines = read_raw(spark, source_dir, "snapshot_lines")
    landing_dir = new_scratch_path(spark, "exports")
    exports.write_export_folders(lines, landing_dir.uri)
    return audit_export_folders(landing_dir, Warehouse(spark, warehouse_dir))
