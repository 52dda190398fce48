"""Write micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.merge import append_new
from tallyhouse.sources.retention import apply_retention
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.warehouse import Table

BATCHES_PER_SWEEP = 100
READERS_GRACE = timedelta(days=2)

# Callback that takes a micro-batch and the state it must commit together with its changes to the target.
type Step = Callable[[DataFrame, dict], None]


def _checkpoint(target: Table) -> str:
    return (target.folder / "_checkpoint").uri


def build_table_writer(
    stream: DataFrame, target: Table, step: Step, *side_tables: Table
) -> DataStreamWriter:
    """Build a writer that calls ``step`` on each micro-batch and checkpoints in the target table's directory.

    Spark replays the last batch after a restart. The target records its last committed batch ID, so a
    committed batch is skipped and an uncommitted one is retried. Superseded files in the target and the
    ``side_tables`` are vacuumed periodically.
    """
    spark = target.folder.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            if batch_id > target.state.get("batch", -1):
                step(batch, {"batch": batch_id})
            else:
                # Stateful operators commit their state only when their output is consumed.
                batch.write.format("noop").mode("append").save()
        if (batch_id + 1) % BATCHES_PER_SWEEP == 0:
            for table in (target, *side_tables):
                apply_retention(
                    table,
                    datetime.now(UTC).date(),
                    retention_days=None,
                    grace=READERS_GRACE,
                )

    return stream.writeStream.option(
        "checkpointLocation", _checkpoint(target)
    ).foreachBatch(process_batch)


def read_operator_state(target: Table, operator_prefix: str) -> DataFrame:
    """Read the state of the operator whose name starts with ``operator_prefix``, as of the target's last batch.

    The columns are its grouping keys and aggregation buffers. Buffers are named after their aggregate functions.
    """
    spark = target.folder.spark
    checkpoint = _checkpoint(target)
    batch_id = target.state["batch"]
    state_metadata = spark.read.load(checkpoint, "state-metadata")
    operator_id = state_metadata.filter(
        F.col("operatorName").startswith(operator_prefix)
    ).first()["operatorId"]
    return spark.read.load(
        checkpoint, "statestore", operatorId=operator_id, batchId=batch_id
    ).select("value.*")


def store_new_events(
    log: Table, events: DataFrame, state: dict, key: str, time: str
) -> DataFrame:
    """Append previously unseen events to ``log``, partitioned by ``event_day``, and return them.

    A duplicate has the same timestamp as its original, so only the batch's time ranges are scanned. This detects
    duplicates however late they arrive, without unbounded state. A retried batch returns the same result.
    """
    if log.state.get("batch") != state["batch"]:
        append_new(
            log, events.withColumn("event_day", F.to_date(time)), [key], state, time
        )
    return log.read_last_write()
