"""Daily incremental import of product events."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.merge import append_new
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.event_exports import EventExports
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import new_scratch_path, stage
from tallyhouse.sources.warehouse import Table, Warehouse

EVENTS_TABLE = "src_product_events"
RETENTION_DAYS = 90
LAST_SETTLED_DAY = AS_OF.date()


def import_days(
    exports: EventExports,
    target: Table,
    settled: date,
    max_days: int = RETENTION_DAYS,
    event_types: Sequence[str] = (),
) -> bool:
    """Import up to ``max_days`` of each project's oldest missing upload days and return whether more remain.

    A project without a watermark is backfilled over the whole retention period. Events are partitioned by
    event date, so late-arriving events go to older partitions. Watermarks are committed with the rows.
    """
    retention_start = settled - timedelta(days=RETENTION_DAYS - 1)
    retained_days = [
        retention_start + timedelta(days=offset) for offset in range(RETENTION_DAYS)
    ]
    watermarks = target.state.get("watermarks", {})
    missing_days = {
        project: [
            day
            for day in retained_days
            if day.isoformat() > watermarks.get(project, "")
        ]
        for project in exports.projects()
    }
    batch_days = {
        project: days[:max_days] for project, days in missing_days.items() if days
    }

    events = exports.read(batch_days).withColumn("event_day", F.to_date("event_time"))
    if event_types:
        events = events.filter(F.col("event_type").isin(*event_types))
    target.create_if_absent(events.schema)
    if batch_days:
        new_watermarks = watermarks | {
            project: days[-1].isoformat() for project, days in batch_days.items()
        }
        retained_events = events.filter(F.col("event_day") >= retention_start)
        # Deduplicating against existing partitions reads the batch twice. Stage it, as gzip JSON is expensive to read.
        append_new(
            target,
            stage(retained_events) if target.folders else retained_events,
            ["insert_id"],
            {"watermarks": new_watermarks},
        )
    target.expire(before=retention_start.isoformat())
    return any(len(days) > max_days for days in missing_days.values())


def _event_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        EVENTS_TABLE, partition_by="event_day", cluster_by=["event_type", "user_id"]
    )


def rebuild_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str, settled: date
) -> None:
    """Fully refresh the event table in one commit. Later imports resume from the new watermarks."""
    retention_start = settled - timedelta(days=RETENTION_DAYS - 1)
    events = read_raw(spark, source_dir, "product_events").withColumn(
        "event_day", F.to_date("event_time")
    )
    events = events.filter(
        F.to_date("upload_time").between(retention_start, settled)
        & (F.col("event_day") >= retention_start)
    )
    watermarks = {
        project: settled.isoformat()
        for (project,) in events.select("source_project").distinct().collect()
    }
    deduplicated_events = first_per_key(events, ["insert_id"], ["insert_id"])
    _event_table(Warehouse(spark, warehouse_dir)).replace(
        deduplicated_events, {"watermarks": watermarks}
    )


def product_event_import(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settled: date = LAST_SETTLED_DAY,
    max_days_per_run: int = RETENTION_DAYS,
    event_types: Sequence[str] = (),
) -> DataFrame:
    """Write the events as daily exports, import them until caught up, and summarise by project and event date."""
    exports = EventExports(new_scratch_path(spark, "event-exports"))
    exports.write(read_raw(spark, source_dir, "product_events"))
    target = _event_table(Warehouse(spark, warehouse_dir))
    has_backlog = True
    while has_backlog:
        has_backlog = import_days(
            exports, target, settled, max_days_per_run, event_types
        )
    return (
        target.read()
        .groupBy("source_project", "event_day")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.to_date("upload_time") > F.col("event_day")).alias(
                "late_events"
            ),
            F.count_distinct("user_id").alias("users"),
            F.max("event_time").alias("last_event_time"),
        )
    )
