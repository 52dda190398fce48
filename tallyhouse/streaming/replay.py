"""Replay a stored table through a streaming job, to backfill it or to run it without a live source."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import ColumnOrName
from tallyhouse.session import apply_settings
from tallyhouse.sources.paths import VersionLog, StoragePath
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

ROWS_PER_PARTITION = 250_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamReplay:
    """Publishes ``rows`` as files to the input directory of the job ``name``, in batches ordered by ``arrival``.

    The job restarts from its checkpoint for each batch. The next run completes an interrupted replay, then
    publishes any rows not yet in the input directory, regardless of their arrival time. The ``heartbeat``
    rows, which may have only a subset of the columns, are published on every run.
    """

    rows: DataFrame
    arrival: ColumnOrName
    warehouse: Warehouse
    name: str
    batches: int = 3
    heartbeat: DataFrame | None = None

    @property
    def folder(self) -> StoragePath:
        return self.warehouse.root / "replays" / self.name

    @property
    def _inbox(self) -> str:
        return (self.folder / "inbox/*").uri

    @cached_property
    def _session(self) -> SparkSession:
        """The SparkSession for the stream, with shuffle partitions capped based on the core and row counts.

        Streams have no adaptive query execution, and every batch commits every state partition, even an empty one.
        """
        spark = self.folder.spark
        configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        num_cores = spark.sparkContext.defaultParallelism
        if configured_partitions <= num_cores:
            return spark
        stream_session = spark.newSession()
        apply_settings(
            stream_session,
            dict(spark.conf.getAll.items() - stream_session.conf.getAll.items()),
        )
        apply_settings(
            stream_session,
            {
                _SHUFFLE_PARTITIONS_KEY: min(
                    configured_partitions,
                    max(num_cores, self.rows.count() // ROWS_PER_PARTITION),
                )
            },
        )
        return stream_session

    def stream(self) -> DataFrame:
        """Create a new file stream over the input directory."""
        return self._session.readStream.schema(self.rows.schema).parquet(self._inbox)

    def run(self, writer_factory: Callable[[], DataStreamWriter]) -> None:
        """Publish all pending rows to the job that ``writer_factory`` builds on ``stream()``, and wait for it."""
        journal = VersionLog(self.folder / "_journal")
        _, previous_entry = journal.latest()
        if previous_entry:
            self._deliver(previous_entry, writer_factory)
        if new_entry := self._pack(previous_entry):
            journal.add(new_entry)
            self._deliver(new_entry, writer_factory)

    def _pack(self, previous_entry: dict) -> dict | None:
        """Write the unpublished rows to a new staging directory, partitioned by batch."""
        arrival_micros = F.unix_micros(self.arrival)
        pending = self.rows
        if previous_entry:
            pending = stage(
                pending.exceptAll(
                    pending.sparkSession.read.schema(pending.schema).parquet(
                        self._inbox
                    )
                )
            )
        if self.heartbeat is not None:
            pending = pending.unionByName(self.heartbeat, allowMissingColumns=True)
        quantiles = F.percentile_approx(
            arrival_micros, [i / self.batches for i in range(1, self.batches + 1)], 100
        )
        bounds, row_count = pending.agg(quantiles, F.count("*")).first()
        staging_dir = self.folder.unique_child("outbox-")
        if row_count:
            batch_index = sum(
                ((arrival_micros > bound).cast("int") for bound in bounds[:-1]),
                F.lit(0),
            )
            pending.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
                staging_dir.uri
            )
        elif previous_entry:
            return None
        else:
            # Write one empty batch so that the job still creates its tables.
            pending.write.parquet((staging_dir / "batch=0").uri)
        return {"outbox": staging_dir.name}

    def _deliver(
        self, entry: dict, writer_factory: Callable[[], DataStreamWriter]
    ) -> None:
        pending_batches = (self.folder / entry["outbox"]).partitions("batch")
        for batch_index in sorted(pending_batches, key=int):
            pending_batches[batch_index].publish_as(
                self.folder / "inbox" / f"{entry['outbox']}-{batch_index}"
            )
            _process_all_available(writer_factory())
        if not pending_batches:
            _process_all_available(writer_factory())


def _process_all_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available input is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()
