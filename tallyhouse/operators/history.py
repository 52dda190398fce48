"""Slowly changing dimension (SCD) Type 2 history tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ids import content_hash
from tallyhouse.functions.logic import is_distinct_from, is_true
from tallyhouse.functions.times import month_label
from tallyhouse.sources.warehouse import Table, Warehouse

_OPEN = "open"


def is_valid_on(as_of_date: date | Column) -> Column:
    """Return whether a version was valid on ``as_of_date``; ``valid_to`` is exclusive."""
    return (F.col("valid_from") <= as_of_date) & ~is_true(
        F.col("valid_to") <= as_of_date
    )


@dataclass(frozen=True)
class SCD2History:
    """The definition and merge logic of an SCD Type 2 table.

    A new version opens when a key appears or a ``tracked`` column changes. Untracked columns keep the values
    they had when the version opened. Key matching is null-safe. Versions are partitioned by the month in which
    they closed, so a daily run reads and rewrites only the open partition and the current month's.
    """

    name: str
    keys: Sequence[str]
    tracked: Sequence[str]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, partition_by="closed_month", rebalance=False)

    def create_if_absent(self, table: Table, snapshot: DataFrame) -> None:
        """Create an empty history table for the snapshot's schema if none exists."""
        table.create_if_absent(self._opened(snapshot, None).schema)

    def from_observations(self, observations: DataFrame, date_col: str) -> DataFrame:
        """Build all versions in one pass from at most one row per key and day. Deletes are not detected."""
        window = Window.partitionBy(*self.keys).orderBy("valid_from")
        tracked = F.struct(*self.tracked)
        changes = (
            observations.withColumnRenamed(date_col, "valid_from")
            .withColumn(
                "_changed", is_distinct_from(tracked, F.lag(tracked).over(window))
            )
            .filter("_changed")
            .drop("_changed")
            .withColumn("row_hash", content_hash(*self.tracked))
        )
        return _with_valid_to(changes, F.lead("valid_from").over(window), F.lit(False))

    def apply(
        self,
        table: Table,
        snapshot: DataFrame,
        snapshot_date: date,
        state: dict | None = None,
    ) -> None:
        """Merge the full ``snapshot`` for ``snapshot_date``, closing and opening versions to match it.

        Changes from an earlier run for the same date are rolled back first, so a rerun replaces them.
        """
        if snapshot_date.isoformat() < table.state.get("day", ""):
            raise ValueError(
                f"{self.name} already holds {table.state['day']}; cannot apply {snapshot_date}"
            )
        incoming = self._opened(snapshot, snapshot_date)
        affected_partitions = [_OPEN, snapshot_date.isoformat()[:7]]
        existing = (
            table.create_if_absent(incoming.schema)
            .read(affected_partitions)
            .select(*incoming.columns)
        )
        existing = existing.filter(F.col("valid_from") < snapshot_date)
        is_expired = is_true(F.col("valid_to") < snapshot_date)
        merged = self._advance(existing.filter(~is_expired), incoming, snapshot_date)
        versions = existing.filter(is_expired).unionByName(merged)
        table.write(
            versions,
            replacing=affected_partitions,
            state={"day": snapshot_date.isoformat()} | (state or {}),
        )

    def _opened(self, snapshot: DataFrame, valid_from: date | None) -> DataFrame:
        hashed = snapshot.withColumns(
            {
                "valid_from": F.lit(valid_from).cast("date"),
                "row_hash": content_hash(*self.tracked),
            }
        )
        return _with_valid_to(hashed, F.lit(None).cast("date"), F.lit(False))

    def _advance(
        self, current: DataFrame, incoming: DataFrame, snapshot_date: date
    ) -> DataFrame:
        def pack_as_structs(versions: DataFrame, alias: str) -> DataFrame:
            return versions.select(
                F.struct(*self.keys).alias("key"),
                F.struct(*versions.columns).alias(alias),
            )

        is_changed = is_distinct_from("old.row_hash", "new.row_hash")
        candidate_versions = F.array(
            F.struct(F.col("old").alias("version"), is_changed.alias("_closes")),
            F.struct(
                F.when(is_changed, F.col("new")).alias("version"),
                F.lit(False).alias("_closes"),
            ),
        )
        versions = (
            pack_as_structs(current, "old")
            .join(pack_as_structs(incoming, "new"), "key", "full")
            .select(F.isnull("new").alias("_missing"), F.inline(candidate_versions))
            .filter(F.isnotnull("version"))
            .select("version.*", "_closes", "_missing")
        )
        return _with_valid_to(
            versions, F.when(F.col("_closes"), snapshot_date), F.col("_missing")
        ).drop("_closes", "_missing")


def _with_valid_to(
    versions: DataFrame, valid_to: Column, is_deleted: Column
) -> DataFrame:
    end_dated = versions.withColumns({"valid_to": valid_to, "is_deleted": is_deleted})
    return end_dated.withColumns(
        {
            "is_current": F.isnull("valid_to"),
            "closed_month": month_label("valid_to", missing=_OPEN),
        }
    )
