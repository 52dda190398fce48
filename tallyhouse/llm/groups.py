"""Group candidates by blocking key and partition them into size-bounded tiles for verification.

A *node* is a distinct text with a numeric id. Nodes that share a key form a bucket, and buckets with the same minimum
node form a *group*, so near-duplicates are compared once even if they share many keys. A large group is
hash-partitioned into *chunks*. A *tile* is the unit of comparison for a kernel: a chunk against itself or against a
batch of probes. Candidate pairs are only materialized within a tile.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_offsets, split_rows_by_size
from tallyhouse.llm.blocks import Columns, flatten_binary_array, map_batches
from tallyhouse.sources.scratch import stage

_CHUNK_BYTES = 2 << 20


def candidate_groups(indexed: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Build ``(group, node, hits)`` rows for all groups of two or more nodes from ``(key, node)`` rows.

    Each probe shares a group with all indexed nodes that have its key. ``probes`` must be a superset of ``indexed``
    and defaults to it. ``hits`` counts the keys that link the node to the group's minimum node.
    """
    buckets = indexed.groupBy("key").agg(
        F.min("node").alias("group"), F.count("*").alias("nodes")
    )
    if probes is None:
        probes, buckets = indexed, buckets.filter("nodes > 1")
    # AQE splits a skewed join key only if both sides come directly from a shuffle. Inverting the key bits hides that
    # ``buckets`` is already partitioned by key, at half the cost of the two shuffles ``join_dimension`` would add.
    probes, buckets = (
        df.withColumn("key", F.bitwise_not("key")) for df in (probes, buckets)
    )
    matches = probes.join(buckets, "key").filter("node != group")
    members = matches.select("group", F.explode(F.array("node", "group")).alias("node"))
    return members.groupBy("group", "node").agg(
        F.count_if(F.col("node") != F.col("group")).alias("hits")
    )


def _count_chunks(members: DataFrame, chunk_rows: int, output_col: str) -> DataFrame:
    weight = F.least(
        F.greatest(F.octet_length("text"), F.lit(_CHUNK_BYTES // chunk_rows)),
        F.lit(_CHUNK_BYTES // 2),
    )
    return members.groupBy("group").agg(
        F.ceil(F.sum(weight) / _CHUNK_BYTES).alias(output_col)
    )


def _chunk_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), count_col)


def explode_chunk_ids(count_col: str) -> Column:
    """Generate one row per chunk id, from 0 up to but excluding the value of ``count_col``."""
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def assign_chunks(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each member a ``chunk`` out of its group's ``chunks``, each up to about ``chunk_rows`` rows or 2 MB."""
    large_groups = stage(
        _count_chunks(members, chunk_rows, "chunks").filter("chunks > 1")
    )
    members_with_counts = members.join(large_groups, "group", "left").fillna(
        1, "chunks"
    )
    return members_with_counts.withColumn("chunk", _chunk_id("chunks"))


def build_self_join_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, in which every row is both a ``probe`` and a ``target``."""
    return members.withColumns(
        {
            "tile": F.xxhash64("group", "chunk"),
            "probe": F.lit(True),
            "target": F.lit(True),
        }
    )


def build_probe_tiles(
    probes: DataFrame, members: DataFrame, chunk_rows: int
) -> DataFrame:
    """Build tiles that pair each probe with every chunk of its group once. ``probes`` is a subset of ``members``."""
    batch_counts = stage(_count_chunks(probes, chunk_rows, "parties"))
    probe_rows = probes.join(batch_counts, "group").withColumn(
        "party", _chunk_id("parties")
    )
    probe_rows = probe_rows.withColumn("chunk", explode_chunk_ids("chunks")).withColumn(
        "probe", F.lit(True)
    )
    target_rows = (
        members.join(batch_counts, "group")
        .withColumn("party", explode_chunk_ids("parties"))
        .withColumn("probe", F.lit(False))
    )
    tiles = probe_rows.unionByName(target_rows)
    return tiles.withColumns(
        {"tile": F.xxhash64("group", "chunk", "party"), "target": ~F.col("probe")}
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans more than one batch."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_tile_start = run_offsets(combined["tile"].to_numpy())[-2]
        remainder = combined[last_tile_start:]
        if last_tile_start:
            yield combined[:last_tile_start]
    if remainder is not None:
        yield remainder


def map_tiles(
    tiles: DataFrame,
    order: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to blocks of whole tiles and their start offsets. Rows within a tile are sorted by ``order``.

    Most tiles have only two rows, so one Python call per tile would cost more than the comparisons themselves.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_tiles(batches):
            offsets = run_offsets(batch["tile"].to_numpy())
            for start, stop in split_rows_by_size(
                flatten_binary_array(batch["text"])[1][offsets], _CHUNK_BYTES
            ):
                yield from kernel(
                    batch[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", order)
    return map_batches(
        sorted_tiles.select("tile", "node", "probe", "target", "text"),
        process_partition,
        schema,
    )
