"""Sessionize each user's app events.

Open sessions are held in Spark's state store and appended to a table when the watermark closes them. Late events form
partial sessions, which are merged with any session within the session gap, so only late events modify a stored session.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import SECOND
from tallyhouse.plans.usage.behaviour import SESSION_GAP
from tallyhouse.plans.usage.events import SEND_INVOICE, filter_app_events
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.intake import WATERMARK_DELAY, IngestedBatch, EventIngestor
from tallyhouse.streaming.replay import StreamReplay
from tallyhouse.streaming.sinks import read_operator_state

SESSIONS = "stream_sessions"
OPEN_SESSIONS = "stream_open_sessions"
SESSION_EVENTS = "stream_session_events"

_SESSION_AGGREGATIONS = {
    "session_start": F.min,
    "last_event_time": F.max,
    "events": F.sum,
    "sends": F.sum,
}
_SESSION_KEY = ["user_id", "session_start"]


def _select_session_events(events: DataFrame) -> DataFrame:
    return filter_app_events(events).select(
        "insert_id", "user_id", "device_id", "event_time", "upload_time", "event_type"
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Build sessions from only the given events. A watermarked stream emits each session once, when it closes."""
    grouped = events.groupBy(
        "user_id", F.session_window("event_time", f"{SESSION_GAP // SECOND} seconds")
    )
    is_send = (F.col("event_type") == SEND_INVOICE).cast("int")
    aggregations = (
        F.min("event_time"),
        F.max("event_time"),
        F.count("*"),
        F.sum(is_send),
    )
    return (
        grouped.agg(*aggregations)
        .drop("session_window")
        .toDF("user_id", *_SESSION_AGGREGATIONS)
    )


def _epoch_day(moment: ColumnOrName) -> Column:
    return F.unix_date(F.to_date(moment))


def _session_merge_bounds() -> tuple[Column, Column]:
    """Return the earliest and latest timestamps at which an event would merge into a session."""
    return F.col("session_start") - SESSION_GAP, F.col("last_event_time") + SESSION_GAP


class SessionStore:
    """Stores closed sessions, partitioned by the epoch day on which they end."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            SESSIONS, partition_by="end_day", cluster_by=["user_id"]
        )

    def _within_reach(
        self, new_sessions: DataFrame, day_ranges: list[tuple[int, int]]
    ) -> DataFrame:
        """Read stored sessions that may merge with ``new_sessions``, pruning partitions by the longest one so far."""
        (lower_bound, upper_bound), max_span_days = (
            _session_merge_bounds(),
            self.table.state.get("longest_days", 0),
        )
        days = {
            str(day)
            for first, last in day_ranges
            for day in range(first, last + max_span_days + 1)
        }
        user_bounds = new_sessions.groupBy("user_id").agg(
            F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
        )
        candidates = (
            self.table.read(days)
            .join(user_bounds, "user_id")
            .filter("last_event_time >= since AND session_start <= until")
        )
        return candidates.select(*new_sessions.columns)

    def _chains(self, new_sessions: DataFrame) -> DataFrame:
        """Group new sessions with the stored sessions they merge with, giving each row its group's aggregates.

        ``opens`` marks the first row of each group. Stored sessions also carry ``stored_start`` and ``stored_day``.
        """
        observation = Observation()
        day_ranges = F.collect_set(F.struct(*map(_epoch_day, _session_merge_bounds())))
        new_sessions = stage(
            new_sessions.observe(observation, day_ranges.alias("days"))
        )
        self.table.create_if_absent(new_sessions.withColumn("end_day", F.lit(0)).schema)
        stored_sessions = self._within_reach(
            new_sessions, observation.get["days"]
        ).withColumn("is_stored", F.lit(True))
        user_window = Window.partitionBy("user_id").orderBy(
            "session_start", "last_event_time"
        )
        merge_cutoff = (
            F.max("last_event_time").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + SESSION_GAP
        )
        with_group_ids = (
            stored_sessions.unionByName(
                new_sessions.withColumn("is_stored", F.lit(False))
            )
            .withColumn("opens", ~is_true(F.col("session_start") <= merge_cutoff))
            .withColumn("chain", F.count_if("opens").over(user_window))
        )
        group_window = Window.partitionBy("user_id", "chain")
        aggregated = with_group_ids.select(
            "user_id",
            "opens",
            F.when(F.col("is_stored"), F.col("session_start")).alias("stored_start"),
            F.when(
                F.col("is_stored"), _epoch_day("last_event_time").cast("string")
            ).alias("stored_day"),
            F.bool_and("is_stored").over(group_window).alias("is_untouched"),
            *(
                agg_func(name).over(group_window).alias(name)
                for name, agg_func in _SESSION_AGGREGATIONS.items()
            ),
        )
        return aggregated.filter("NOT is_untouched").drop("is_untouched")

    @staticmethod
    def _revised(stored_sessions: DataFrame, merge_groups: DataFrame) -> DataFrame:
        replaced_keys = (
            merge_groups.filter("stored_day IS NOT NULL")
            .select("user_id", "stored_start")
            .toDF(*_SESSION_KEY)
        )
        unchanged = stored_sessions.drop("end_day").join(
            replaced_keys, _SESSION_KEY, "left_anti"
        )
        return unchanged.unionByName(
            merge_groups.filter("opens").select(*unchanged.columns)
        )

    def add(self, new_sessions: DataFrame, state: dict) -> None:
        """Add new, possibly partial, sessions. Only partitions where one merges with a stored session are rewritten."""
        self.table.compact()
        observation = Observation()
        end_day = _epoch_day("last_event_time")
        span_days = end_day - _epoch_day("session_start")
        metrics = F.collect_set("stored_day").alias("touched"), F.max(span_days).alias(
            "longest"
        )
        merge_groups = stage(self._chains(new_sessions).observe(observation, *metrics))
        affected_days = observation.get["touched"]
        max_span_days = max(
            observation.get["longest"] or 0, self.table.state.get("longest_days", 0)
        )
        updated = self._revised(
            self.table.read(affected_days), merge_groups
        ).withColumn("end_day", end_day)
        self.table.write(
            updated,
            replacing=affected_days,
            state=state | {"longest_days": max_span_days},
        )

    def read(self) -> DataFrame:
        """Return all sessions as of the last batch. Open sessions are first copied from the state store to a table."""
        agg_buffers = read_operator_state(self.table, "sessionWindow").select(
            "user_id", "min", "max", "count", "sum"
        )
        open_sessions = self.warehouse.table(OPEN_SESSIONS).replace(
            agg_buffers.toDF("user_id", *_SESSION_AGGREGATIONS)
        )
        return self._revised(self.table.read(), stage(self._chains(open_sessions)))


def stream_sessions(
    events: DataFrame, warehouse: Warehouse, lateness: timedelta = WATERMARK_DELAY
) -> DataStreamWriter:
    """Incrementally update a ``SessionStore``. A late event may extend a session or merge two."""
    store = SessionStore(warehouse)
    events = _select_session_events(events).drop("device_id")
    ingestor = EventIngestor(
        warehouse.table(SESSION_EVENTS, partition_by="event_day"), lateness
    )

    def process_batch(batch: IngestedBatch, state: dict) -> None:
        store.add(
            batch.derived.unionByName(build_sessions(batch.events.filter("is_late"))),
            state,
        )

    return ingestor.writer(
        events,
        store.table,
        process_batch,
        derived=build_sessions(ingestor.timely(events)),
    )


def stream_activity_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the app event stream with a 30-minute inactivity gap and return both closed and open sessions."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = StreamReplay(
        _select_session_events(read_raw(spark, source_dir, "product_events")),
        "upload_time",
        warehouse,
        SESSIONS,
    )
    replay.run(lambda: stream_sessions(replay.stream(), warehouse))
    return SessionStore(warehouse).read()
