"""Mergeable aggregate tables that are updated incrementally without rescanning historical rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.merge import get_affected_partitions
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table


@dataclass(frozen=True)
class AggregateTable:
    """A partitioned table with one row per ``keys``; ``merges`` maps every other column to its aggregate function.

    The keys must include the partition column. The aggregate functions must be commutative and associative.
    """

    table: Table
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]

    def merged(self, aggregates_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Roll up partial aggregates to one row per ``keys``."""
        return aggregates_df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merges.items())
        )

    def fold(self, batch_df: DataFrame, state: dict) -> None:
        """Merge a new batch of aggregates into the affected partitions and write ``state`` in the same commit."""
        batch_df = stage(batch_df)
        partitions = (
            get_affected_partitions(batch_df, self.table) if self.table.folders else []
        )
        merged_df = (
            self.merged(self.table.read(partitions).unionByName(batch_df), *self.keys)
            if partitions
            else batch_df
        )
        self.table.write(merged_df, replacing=partitions, state=state)
