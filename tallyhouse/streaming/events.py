"""Ingest product events and maintain daily event counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.intake import WATERMARK_DELAY, IngestedBatch, EventIngestor
from tallyhouse.streaming.replay import StreamReplay

EVENTS = "stream_events"
COUNTERS = "stream_event_counters"


def stream_event_ingestion(
    events: DataFrame, warehouse: Warehouse, lateness: timedelta = WATERMARK_DELAY
) -> DataStreamWriter:
    """Write each event once to its ``event_day`` partition, however late it arrives, and count by day and type."""
    counters_table = warehouse.table(COUNTERS)
    group_keys = ["source_project", "event_day", "event_type"]

    def process_batch(batch: IngestedBatch, state: dict) -> None:
        increments = batch.events.select(
            *group_keys,
            F.lit(1).cast("bigint").alias("events"),
            F.col("event_time").alias("first_event_time"),
            F.col("event_time").alias("last_event_time"),
        )
        stored_counters = counters_table.create_if_absent(increments.schema).read()
        aggregations = {
            "events": F.sum,
            "first_event_time": F.min,
            "last_event_time": F.max,
        }
        updated_counters = (
            stored_counters.unionByName(increments)
            .groupBy(*group_keys)
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
        )
        counters_table.replace(updated_counters, state)

    return EventIngestor(
        warehouse.table(EVENTS, partition_by="event_day"), lateness
    ).writer(events, counters_table, process_batch)


def stream_event_intake(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the product event stream, and return the daily counters per event type."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = StreamReplay(
        read_raw(spark, source_dir, "product_events"),
        "upload_time",
        warehouse,
        COUNTERS,
    )
    replay.run(lambda: stream_event_ingestion(replay.stream(), warehouse))
    return warehouse.table(COUNTERS).read()
