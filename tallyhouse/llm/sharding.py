"""Partition a corpus into size-bounded shards using extendible hashing.

A shard holds the documents that share a ``depth``-bit hash prefix. Only buckets over the size limit are split
on an additional bit, so as the corpus grows, all other shards keep their names and documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import configure_session
from tallyhouse.sources.scratch import stage

MAX_SHARD_BYTES = 16 << 20
_HASH_BITS = 62
# The low bits of the hash also depend on the text, so rows with duplicate ids can still be split.
_TEXT_BITS = 30
# Extra directory depth beyond what a uniform distribution needs, so that one level is almost always enough.
_SPARE_BITS = 3
_BITS_PER_OVERFLOW = 16


def _leading_bits(column: str, bit_width: str | int, count: str | int) -> Column:
    return F.expr(f"shiftright({column}, {bit_width} - {count})")


def _hash_documents(documents: DataFrame) -> DataFrame:
    key_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("bigint"))
    )
    high_bits = F.shiftleft(
        F.shiftrightunsigned(key_hash, 64 - _HASH_BITS + _TEXT_BITS), _TEXT_BITS
    )
    return documents.select(
        F.struct("*").alias("row"),
        (
            high_bits
            + F.shiftrightunsigned(F.xxhash64(key_hash, "text"), 64 - _TEXT_BITS)
        ).alias("hash"),
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
    )


def _build_hash_directory(
    entries: DataFrame, min_depth: int, global_depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``slot`` of ``global_depth`` bits to the shallowest enclosing bucket that needs no split.

    Top-down splitting would produce the same buckets, but requires one pass over the data per bit.
    A slot that exceeds the size limit and can still be split gets a null ``shard``.
    """
    aggregations = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    slots = entries.select(
        _leading_bits("hash", _HASH_BITS, global_depth).alias("slot"),
        "n_bytes",
        *(F.col("hash").alias(bound) for bound in ("low", "high")),
    )
    prefixes = slots.groupBy("slot").agg(*aggregations)
    prefixes = prefixes.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(global_depth)))
    )
    prefixes = prefixes.withColumn(
        "prefix", _leading_bits("slot", global_depth, "depth")
    )
    buckets = prefixes.groupBy("depth", "prefix").agg(*aggregations)

    needs_no_split = (F.col("n_bytes") <= max_bytes) | (F.col("low") == F.col("high"))
    candidates = join_dimension(
        prefixes.select("slot", "depth", "prefix"), buckets, ["depth", "prefix"]
    )
    shard_name = F.concat(
        F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    )
    return first_per_key(candidates, ["slot"], [needs_no_split.desc(), "depth"]).select(
        "slot",
        F.when(needs_no_split, shard_name).alias("shard"),
        "depth",
        F.col("n_bytes").alias("shard_bytes"),
    )


def _assign_buckets(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``row`` with its ``n_bytes`` and directory entry. Overflowing slots get a deeper directory."""
    if max_bytes < 1:
        raise ValueError("a shard must be able to hold at least one byte")
    configure_session(documents.sparkSession)

    def join_directory(
        df: DataFrame, directory: DataFrame, global_depth: int
    ) -> DataFrame:
        return df.withColumn(
            "slot", _leading_bits("hash", _HASH_BITS, global_depth)
        ).join(directory, "slot")

    hashed_rows = _hash_documents(documents)
    pending = stage(hashed_rows.select("hash", "n_bytes"))
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    depth = math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + _SPARE_BITS
    assignments = []
    while True:
        directory = stage(
            _build_hash_directory(pending, min_depth, depth, max_bytes).hint(
                "rebalance"
            )
        )
        assignments.append(
            join_directory(hashed_rows, directory.filter(F.isnotnull("shard")), depth)
        )
        overflow_slots = directory.filter(F.isnull("shard"))
        if overflow_slots.isEmpty():
            return union_all(assignments)
        pending = stage(
            join_directory(pending, overflow_slots, depth).select("hash", "n_bytes")
        )
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_OVERFLOW, _HASH_BITS)


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, UTF-8 ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes``.

    Shard names are ``s`` followed by the binary hash prefix. A shard holds at most ``max_bytes`` of text unless
    it cannot be split: a single oversized document, or rows with identical id and text. Null and empty texts
    count as zero bytes, rows with a null id are hashed by text, other columns are ignored, and empty input
    produces no shards. The hash directory is a DataFrame and is never collected to the driver.
    """
    return _assign_buckets(documents, max_bytes).select(
        "row.doc_id", "n_bytes", "shard", "depth", "shard_bytes"
    )


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the shards defined by ``assign_shards`` to ``<output_dir>/shard=<name>`` and read them back.

    ``output_dir`` must not exist. Each record holds the document's columns in the ``row`` struct, alongside
    ``n_bytes``, ``depth``, ``shard_bytes`` and ``shard``. An oversized shard is written by multiple tasks.
    """
    records = _assign_buckets(documents, max_bytes).select(
        "row", "n_bytes", "depth", "shard_bytes", "shard"
    )
    records.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(records.schema).parquet(output_dir)
