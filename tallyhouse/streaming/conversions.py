"""Attribute trial starts to the proposal impressions that preceded them.

On-time events are matched in a stream-stream interval join, which evicts each from state once the watermark passes its
window. Matches with a late event on either side are computed from the stored events instead, so none are lost.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import month_label, time_bucket
from tallyhouse.operators.merge import get_affected_partitions
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.experiments.events import (
    ATTRIBUTION_WINDOW,
    SHOWN,
    TRIAL_STARTED,
    select_account_events,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.intake import WATERMARK_DELAY, IngestedBatch, EventIngestor
from tallyhouse.streaming.replay import StreamReplay

CONVERSIONS_TABLE = "stream_conversions"
PROPOSAL_EVENTS = "stream_proposal_events"
LATE_EVENTS = "stream_late_proposal_events"

# Salt the join key for skewed accounts. Impressions far outnumber trials, so trials are replicated to every bucket.
NUM_SALT_BUCKETS = 8


def _filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event_type") == event_type)


def join_trials_to_impressions(trials: DataFrame, impressions: DataFrame) -> DataFrame:
    """Join each trial to its account's impressions within the attribution window, on tables or watermarked streams.

    Event time is bucketed by the window length, so a trial is only compared with its own and the previous bucket.
    """
    period = time_bucket("event_time", ATTRIBUTION_WINDOW)
    replicated_trials = trials.withColumn(
        "period", F.explode(F.array(period - 1, period))
    ).select(
        "account_id",
        "period",
        F.explode(F.lit(list(range(NUM_SALT_BUCKETS)))).alias("salt"),
        F.col("insert_id").alias("trial_id"),
        F.col("event_time").alias("trial_time"),
        "entry_path",
    )
    salted_impressions = impressions.select(
        "account_id",
        period.alias("period"),
        F.pmod(F.hash("insert_id"), F.lit(NUM_SALT_BUCKETS)).alias("salt"),
        F.col("insert_id").alias("exposure_id"),
        F.col("event_time").alias("shown_time"),
        "offer",
    )
    in_window = F.col("shown_time").between(
        F.col("trial_time") - ATTRIBUTION_WINDOW, F.col("trial_time")
    )
    matches = replicated_trials.join(
        salted_impressions, ["account_id", "period", "salt"]
    ).filter(in_window)
    return matches.select(
        "trial_id",
        "exposure_id",
        "account_id",
        "trial_time",
        "shown_time",
        "offer",
        "entry_path",
    )


def _join_with_stored_events(events: DataFrame, table: Table) -> list[DataFrame]:
    """Join ``events`` with ``table`` in both directions, reading only the partitions within the attribution window."""
    window_days = ATTRIBUTION_WINDOW.days
    candidate_day = F.explode(
        F.sequence(
            F.date_sub("event_day", window_days), F.date_add("event_day", window_days)
        )
    ).alias("event_day")
    days = table.folders.keys() & get_affected_partitions(
        events.select("event_day").distinct().select(candidate_day), table
    )
    join_sides = (
        [(events, table.read(days)), (table.read(days), events)] if days else []
    )
    return [
        join_trials_to_impressions(
            _filter_by_event_type(left, TRIAL_STARTED),
            _filter_by_event_type(right, SHOWN),
        )
        for left, right in join_sides
    ]


def stream_conversions(
    trial_events: DataFrame,
    proposal_events: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataStreamWriter:
    """Append each trial-impression match exactly once, in the micro-batch where its second event arrives."""
    trials = select_account_events(trial_events, TRIAL_STARTED, entry_path="entry_path")
    impressions = select_account_events(
        proposal_events, SHOWN, offer="recommended_offer"
    )
    ingestor = EventIngestor(
        warehouse.table(PROPOSAL_EVENTS, partition_by="event_day"), lateness
    )
    late_events_table = warehouse.table(LATE_EVENTS, partition_by="event_day")
    conversions_table = warehouse.table(CONVERSIONS_TABLE, partition_by="trial_month")

    def process_batch(batch: IngestedBatch, state: dict) -> None:
        late_events = batch.events.filter("is_late")
        on_time_events = batch.events.filter("NOT is_late")
        if late_events_table.state.get("batch") != state["batch"]:
            late_events_table.compact()
            late_events_table.write(late_events, state=state)
        late_matches = [
            *_join_with_stored_events(late_events, ingestor.log),
            *_join_with_stored_events(on_time_events, late_events_table),
        ]
        all_matches = union_all([batch.derived, *late_matches]).distinct()
        conversions_table.compact()
        conversions_table.write(
            all_matches.withColumn("trial_month", month_label("trial_time")),
            state=state,
        )

    on_time_matches = join_trials_to_impressions(
        ingestor.timely(trials), ingestor.timely(impressions)
    )
    return ingestor.writer(
        union_all([trials, impressions]),
        conversions_table,
        process_batch,
        late_events_table,
        derived=on_time_matches,
    )


def stream_exposure_conversions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the trial start and impression streams, regardless of arrival order, and return the matches."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_raw(spark, source_dir, "product_events").filter(
        F.col("event_type").isin(TRIAL_STARTED, SHOWN)
    )
    replay = StreamReplay(events, "upload_time", warehouse, CONVERSIONS_TABLE)
    replay.run(lambda: stream_conversions(replay.stream(), replay.stream(), warehouse))
    return warehouse.table(CONVERSIONS_TABLE).read().drop("trial_month")
