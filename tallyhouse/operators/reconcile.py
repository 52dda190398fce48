"""Reconcile a table with its source by comparing per-partition checksums.

Watermarks miss late commits and hard deletes. Checksums detect both, however old the difference is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table

REPAIRS = ("inserted", "updated", "removed")


def _hash_rows(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols`` and a ``row_hash`` of all columns. Null flags are hashed too, as xxhash64 skips nulls."""
    columns = sorted(df.columns)
    return df.select(
        *keep_cols, F.xxhash64(*columns, *map(F.isnull, columns)).alias("row_hash")
    )


def _find_mismatched_partitions(
    actual: DataFrame, wanted: DataFrame, partition_col: str
) -> list[str]:
    """Return the partitions whose row counts or hash sums differ.

    Both are aggregated map-side, so only partial sums are shuffled.
    """
    signed_df = actual.withColumn("sign", F.lit(-1)).unionByName(
        wanted.withColumn("sign", F.lit(1))
    )
    deltas_df = signed_df.groupBy(
        F.col(partition_col).cast("string").alias("partition")
    ).agg(
        F.sum("sign").alias("rows"),
        F.sum(F.col("row_hash").cast("decimal(19,0)") * F.col("sign")).alias("hashes"),
    )
    return sorted(
        row.partition for row in deltas_df.filter("rows != 0 OR hashes != 0").collect()
    )


@dataclass(frozen=True)
class Reconciliation:
    """A point-in-time comparison of a partitioned table with the latest version of each key in its source."""

    table: Table
    source: DataFrame
    keys: list[str]
    version: str
    held: DataFrame
    wanted: DataFrame
    differing: list[str]

    @classmethod
    def of(
        cls, table: Table, source_df: DataFrame, keys: Sequence[str], version: str
    ) -> "Reconciliation":
        """Compare the table with its source, shuffling only keys and hashes.

        Source rows with the same key and version must be exact duplicates.
        """
        keep_cols = [*keys, version, table.partition_by]
        actual = _hash_rows(table.create_if_absent(source_df.schema).read(), keep_cols)
        wanted = stage(
            first_per_key(_hash_rows(source_df, keep_cols), keys, [F.desc(version)])
        )
        mismatched = _find_mismatched_partitions(actual, wanted, table.partition_by)
        return cls(table, source_df, list(keys), version, actual, wanted, mismatched)

    def _where_differing(self, df: DataFrame) -> DataFrame:
        return df.filter(
            F.col(self.table.partition_by).cast("string").isin(self.differing)
        )

    def _actions(self, actual: DataFrame, wanted: DataFrame) -> DataFrame:
        audit_cols = [self.version, self.table.partition_by]
        old_df = actual.withColumnsRenamed(
            {name: f"old_{name}" for name in (*audit_cols, "row_hash")}
        )
        conditions = (
            F.isnull("old_row_hash"),
            F.col("old_row_hash") != F.col("row_hash"),
            F.isnull("row_hash"),
        )
        action = first_matching_label(
            dict(zip(REPAIRS, conditions, strict=True)), "unchanged"
        ).alias("action")
        joined_df = old_df.join(wanted, self.keys, "full")
        return joined_df.select(
            *self.keys, action, *(f"old_{name}" for name in audit_cols), *audit_cols
        )

    def actions(self) -> DataFrame:
        """Return every key on either side with its ``action`` and its version and partition before and after repair."""
        return self._actions(self.held, self.wanted)

    def changes(self) -> DataFrame:
        """Return the insert, update and delete ``actions``, reading only the mismatched partitions."""
        actions_df = self._actions(
            self._where_differing(self.held), self._where_differing(self.wanted)
        )
        return actions_df.filter(F.col("action").isin(*REPAIRS))

    def tally(self) -> dict[str, dict[str, int]]:
        """Count a repair's inserts, updates and deletes by destination partition (old partition for deletes)."""
        partition = F.coalesce(
            self.table.partition_by, f"old_{self.table.partition_by}"
        ).cast("string")
        counts_df = (
            self.changes()
            .groupBy(partition)
            .agg(*(F.count_if(F.col("action") == name) for name in REPAIRS))
        )
        rows = sorted(counts_df.collect()) if self.differing else []
        return {
            value: dict(zip(REPAIRS, counts, strict=True)) for value, *counts in rows
        }

    def repair(self, state: dict | None = None) -> None:
        """Rewrite the mismatched partitions in one commit, then raise if their checksums still differ."""
        if not self.differing:
            return
        wanted = self._where_differing(self.wanted)
        join_keys = [*self.keys, self.version]
        df = self._where_differing(self.source).join(wanted, join_keys, "left_semi")
        self.table.write(
            first_per_key(df, join_keys, self.keys).select(*self.source.columns),
            self.differing,
            state,
        )
        actual = _hash_rows(
            self.table.read(self.differing), [*join_keys, self.table.partition_by]
        )
        if mismatched := _find_mismatched_partitions(
            actual, wanted, self.table.partition_by
        ):
            raise RuntimeError(
                f"the source changed during the repair, so these partitions still differ: {mismatched}"
            )

    def settle(
        self,
        report: Callable[[dict], None],
        repair_state: dict | None = None,
        final_state: dict | None = None,
    ) -> None:
        """Commit the repair with ``repair_state``, pass the ``tally`` counts to ``report``, and record ``final_state``.

        The counts are committed with the data, so the next reconciliation can finish an interrupted run's report.
        """
        self.repair((repair_state or {}) | {"unreported": self.tally()})
        report(self.table.state.get("unreported", {}))
        if (
            not self.table.state.items()
            >= (new_state := (final_state or {}) | {"unreported": {}}).items()
        ):
            self.table.record(new_state)
