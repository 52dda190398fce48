"""Exactly-once stream ingestion with bounded state and no limit on lateness.

On-time events are deduplicated in Spark's state store and evicted as the watermark advances. Spark would drop events
that arrive behind the watermark, so the raw stream is unioned in as a separate branch, and only those late events are
deduplicated against the stored log.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import HOUR, MICROSECOND, MINUTE, SECOND
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.sinks import build_table_writer

WATERMARK_DELAY = 2 * HOUR
MAX_CLOCK_SKEW = 10 * MINUTE

_RAW = "raw"
_TIMELY = "timely"
_DERIVED = "derived"


def _has_valid_event_time() -> Column:
    """Check that event time is not far ahead of upload time. Future-dated events must not advance the watermark."""
    return is_true(F.col("event_time") <= F.col("upload_time") + MAX_CLOCK_SKEW)


def _is_from_branch(branch: str) -> Column:
    return F.col("_branch") == branch


@dataclass(frozen=True)
class IngestedBatch:
    """A micro-batch's new ``events``, with ``event_day`` and ``is_late``, and the rows of the ``derived`` stream."""

    events: DataFrame
    derived: DataFrame | None


@dataclass(frozen=True)
class EventIngestor:
    """Writes a stream with ``insert_id, event_time, upload_time`` columns to a ``log`` partitioned by ``event_day``.

    ``lateness`` is the watermark delay. It trades state size against the number of lookups and never affects results.
    """

    log: Table
    lateness: timedelta = WATERMARK_DELAY

    def timely(self, events: DataFrame) -> DataFrame:
        """Return the deduplicated stream of events ahead of the watermark: exactly those logged as not late."""
        watermarked = events.filter(_has_valid_event_time()).withWatermark(
            "event_time", f"{self.lateness // SECOND} seconds"
        )
        return watermarked.dropDuplicatesWithinWatermark(["insert_id"])

    def writer(
        self,
        events: DataFrame,
        target: Table,
        step: Callable[[IngestedBatch, dict], None],
        *side_tables: Table,
        derived: DataFrame | None = None,
    ) -> DataStreamWriter:
        """Build a writer that logs ``events`` and calls ``step`` with each ingested batch and the state to commit.

        ``derived`` is a stream that stateful operators compute from ``timely`` events. It excludes late events,
        so ``step`` must handle those itself.
        """
        branches = {_RAW: events, _TIMELY: self.timely(events)}
        if derived is not None:
            branches[_DERIVED] = derived.select(F.struct("*").alias(_DERIVED))

        def ingest_batch(batch: DataFrame, state: dict) -> None:
            may_be_late = ~_has_valid_event_time() | (
                F.unix_micros("event_time") <= self.log.state.get("horizon", 0)
            )
            filtered = batch.filter(~_is_from_branch(_RAW) | may_be_late)
            observation = Observation()
            counts = F.count("*").alias("rows"), F.count_if(
                ~_is_from_branch(_DERIVED)
            ).alias("events")
            max_event_micros = F.max(
                F.when(_is_from_branch(_TIMELY), F.unix_micros("event_time"))
            )
            staged = stage(
                filtered.observe(
                    observation, *counts, max_event_micros.alias("newest")
                ),
                target.folder.spark,
            )
            if not observation.get["rows"] and target.exists:
                target.record(state)
                return
            derived_rows = (
                None
                if derived is None
                else staged.filter(_is_from_branch(_DERIVED)).select(f"{_DERIVED}.*")
            )
            if not observation.get["events"] and self.log.exists:
                # These rows were emitted only because the watermark advanced, so there is nothing to look up or log.
                step(IngestedBatch(self.log.read([]), derived_rows), state)
                return
            if self.log.state.get("batch") != state["batch"]:
                self._append(
                    staged.drop(_DERIVED),
                    state | self._progress(observation.get["newest"] or 0),
                )
            step(IngestedBatch(self.log.read_last_write(), derived_rows), state)

        stream = union_all(
            df.withColumn("_branch", F.lit(name)) for name, df in branches.items()
        )
        return build_table_writer(stream, target, ingest_batch, self.log, *side_tables)

    def _progress(self, max_event_micros: int) -> dict[str, int]:
        """The newest event time seen and a ``horizon`` that Spark's watermark has not passed, both in microseconds."""
        max_event_micros = max(max_event_micros, self.log.state.get("newest", 0))
        watermark_bound = max(
            max_event_micros - self.lateness // MICROSECOND,
            self.log.state.get("horizon", 0),
        )
        return {"newest": max_event_micros, "horizon": watermark_bound}

    def _append(self, events: DataFrame, state: dict) -> None:
        events = events.withColumns(
            {"event_day": F.to_date("event_time"), "is_late": _is_from_branch(_RAW)}
        )
        on_time_events, raw_events = (
            events.filter(_is_from_branch(branch)).drop("_branch")
            for branch in (_TIMELY, _RAW)
        )
        self.log.create_if_absent(on_time_events.schema).compact()
        # Stage the result: the lookup reads it twice, and this anti join shuffles the ID of every on-time event.
        late_candidates = stage(
            raw_events.join(on_time_events, "insert_id", "left_anti")
        )
        late_events = filter_new_rows(
            self.log, late_candidates, ["insert_id"], "event_time"
        )
        self.log.write(on_time_events.unionByName(late_events), state=state)
