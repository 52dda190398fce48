"""Incremental merges that read and rewrite only the affected partitions of a table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.clock import from_micros, utc
from tallyhouse.functions.times import HOUR, MICROSECOND, in_time_range
from tallyhouse.operators.picks import first_per_key
from tallyhouse.sources.warehouse import Table

# Limits the size of the pushed-down predicate, however scattered a batch's timestamps are.
MAX_SPANS = 16


def get_affected_partitions(df: DataFrame, table: Table) -> list[str]:
    """Return the distinct partition values in ``df``. Partitions are daily or coarser, so this is safe to collect."""
    partitions_df = (
        df.select(table.partition_by)
        .distinct()
        .select(F.col(table.partition_by).cast("string"))
    )
    return [value for (value,) in partitions_df.collect()]


def get_high_watermark(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum timestamp in ``time_col``, or None if there is none."""
    micros = df.agg(F.unix_micros(F.max(time_col))).first()[0]
    return None if micros is None else from_micros(micros)


def iter_pending_batches(
    source_df: DataFrame, time_col: str, cutoffs: Sequence[datetime], table: Table
) -> Iterator[tuple[DataFrame, dict]]:
    """Split the source rows from the table's watermark onward into batches: one per cutoff, plus the remainder.

    Yields each non-empty batch with the state to commit alongside it. The watermark is inclusive, because
    more rows with that exact timestamp may have arrived since the previous run.
    """
    watermark = utc(table.state["watermark"]) if "watermark" in table.state else None
    pending_df = source_df.filter(in_time_range(time_col, watermark, None))
    spans = list(pairwise([None, *sorted(cutoffs), None]))
    max_times = [
        F.unix_micros(F.max(F.when(in_time_range(time_col, *span), F.col(time_col))))
        for span in spans
    ]
    for span, micros in zip(spans, pending_df.agg(*max_times).first(), strict=True):
        if micros is not None:
            yield pending_df.filter(in_time_range(time_col, *span)), {
                "watermark": from_micros(micros).isoformat()
            }


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Merge both inputs into one row per key, keeping the highest ``version`` and preferring updates on ties.

    Without a version, ``updates_df`` must be unique by key. Columns missing from either side are filled with nulls.
    """
    combined_df = updates_df.withColumn("_is_new", F.lit(True)).unionByName(
        target_df, allowMissingColumns=True
    )
    order = [F.desc(name) for name in (version, "_is_new") if name]
    return first_per_key(combined_df, keys, order).drop("_is_new")


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
    state: dict | None = None,
) -> None:
    """Idempotently upsert ``updates_df`` into a table using ``upsert_rows``.

    A row whose partition value changed is removed from its old partition. Including the partition column in
    ``keys`` declares it immutable and skips that lookup. ``updates_df`` is read twice and must not change in between.
    """
    table.create_if_absent(updates_df.schema)
    if table.partition_by:
        partitions = get_affected_partitions(
            _with_replaced_rows(table, updates_df, keys), table
        )
        if not partitions:
            return
    else:
        partitions = list(table.folders)
    table.write(
        upsert_rows(table.read(partitions), updates_df, keys, version),
        replacing=partitions,
        state=state,
    )


def _with_replaced_rows(
    table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if table.partition_by in keys:
        return updates_df
    replaced_df = table.read().join(
        updates_df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return updates_df.unionByName(replaced_df, allowMissingColumns=True)


@dataclass(frozen=True)
class TimeSpans:
    """The ``days`` a batch covers, and a few ``spans`` (inclusive epoch-microsecond ranges) containing all its rows.

    A late-arriving row gets its own span, so scans can skip the gap between it and the rest of the batch.
    """

    days: list[str]
    spans: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, time_col: str, lookahead: timedelta = timedelta(0)
    ) -> "TimeSpans":
        """Build spans covering each timestamp plus ``lookahead`` (must be under a day), split at the largest gaps."""
        bounds = F.min(time_col), F.max(time_col) + lookahead
        hourly_df = df.groupBy(F.date_trunc("hour", time_col).alias("hour")).agg(
            F.array(*map(F.unix_micros, bounds)).alias("span"),
            F.array(*(F.to_date(bound).cast("string") for bound in bounds)).alias(
                "days"
            ),
        )
        hours = sorted(hourly_df.drop("hour").collect())
        gaps = {
            i: curr.span[0] - prev.span[1]
            for i, (prev, curr) in enumerate(pairwise(hours), 1)
        }
        split_points = [
            i
            for i in nlargest(MAX_SPANS - 1, gaps, gaps.get)
            if gaps[i] > HOUR // MICROSECOND
        ]
        index_ranges = pairwise([0, *sorted(split_points), len(hours)] if hours else [])
        spans = [
            (hours[start].span[0], hours[stop - 1].span[1])
            for start, stop in index_ranges
        ]
        return cls(sorted({day for hour in hours for day in hour.days}), spans)

    def read(self, table: Table, time_col: str) -> DataFrame:
        """Read the rows within the spans from a table partitioned by the date of ``time_col``."""
        filters = (
            F.col(time_col).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in span)
            )
            for span in self.spans
        )
        return table.read(self.days).filter(reduce(or_, filters, F.lit(False)))


def filter_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], time_col: str | None = None
) -> DataFrame:
    """Return the deduplicated rows whose key is not yet in the table.

    Rows that share a key must be exact duplicates, and therefore in the same partition. If the table is
    partitioned by the date of a timestamp column, pass it as ``time_col`` to scan only the batch's time spans.
    """
    if not (table.partition_by and table.folders):
        existing_df = table.read()
    elif time_col:
        existing_df = TimeSpans.of(df, time_col).read(table, time_col)
    else:
        existing_df = table.read(get_affected_partitions(df, table))
    return (
        first_per_key(df, keys, keys)
        .join(existing_df, list(keys), "left_anti")
        .select(*df.columns)
    )


def append_new(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    state: dict | None = None,
    time_col: str | None = None,
) -> None:
    """Append the rows whose key is not yet in the table. See ``filter_new_rows``."""
    table.create_if_absent(df.schema).compact()
    table.write(filter_new_rows(table, df, keys, time_col), state=state)
