"""Corpus term counts and per-document sums of term values, designed for skewed (Zipfian) term frequencies."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import row_sums
from tallyhouse.llm.blocks import Columns, map_blocks
from tallyhouse.sources.scratch import stage

HOT_TERMS = 1 << 19
_MAX_HOT_TERM_LENGTH = 32
_SHORTLIST_FACTOR = 64
_BLOCK_BYTES = 8 << 20

# Splits a block of texts into one or more batches of terms, each with the offset of every text's first term.
Splitter = Callable[[pa.Array], Iterable[tuple[pa.Array, np.ndarray]]]


def count_terms(texts: DataFrame, splitter: Splitter, term_type: str) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in ``text``, both overall and within the ``marked`` rows.

    Counts are pre-aggregated per block, so frequent terms do not skew the shuffle.
    """

    def count_block(block: pa.RecordBatch) -> Iterator[Columns]:
        for is_marked in pc.unique(block["marked"]).to_pylist():
            for terms, _ in splitter(
                block["text"].filter(pc.equal(block["marked"], is_marked))
            ):
                distinct_terms, counts = pc.value_counts(terms).flatten()
                yield {
                    "term": distinct_terms,
                    "occurrences": counts,
                    "marked": pc.multiply(counts, int(is_marked)),
                }

    schema = f"term {term_type}, occurrences bigint, marked bigint"
    partial_counts = map_blocks(
        texts.select("text", "marked"), count_block, schema, _BLOCK_BYTES
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "marked"))
    )


def _collect_hot_terms(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short terms. A frequency threshold caps the sort input at a multiple of ``limit``."""
    total = lexicon.agg(F.sum("occurrences")).first()[0] or 0
    is_frequent = F.col("occurrences") >= total // (max(limit, 1) * _SHORTLIST_FACTOR)
    candidates = lexicon.filter(
        is_frequent & (F.octet_length("term") <= _MAX_HOT_TERM_LENGTH)
    )
    return (
        candidates.orderBy(F.desc("occurrences"))
        .limit(limit)
        .drop("occurrences")
        .toArrow()
    )


def sum_over_terms(
    texts: DataFrame,
    splitter: Splitter,
    lexicon: DataFrame,
    max_hot_terms: int = HOT_TERMS,
) -> DataFrame:
    """Sum the lexicon's value columns over each row's terms, passing through all columns except ``text``.

    ``lexicon`` must be a materialised table with every ``term`` in the texts, its ``occurrences``, and numeric values.
    This is a skew join. Up to ``max_hot_terms`` terms of at most 32 bytes are sent to every task and summed
    map-side. All other terms are aggregated to per-row frequencies and shuffle-joined to the lexicon. The
    hot/cold split affects performance only, not the result.
    """
    passthrough_schema = texts.drop("text").schema
    value_schema = lexicon.drop("term", "occurrences").schema
    passthrough_cols = passthrough_schema.names
    value_cols = value_schema.names
    hot_terms = _collect_hot_terms(lexicon, max_hot_terms)
    hot_keys = hot_terms["term"].combine_chunks()
    hot_values = {name: np.append(hot_terms[name].to_numpy(), 0) for name in value_cols}

    def aggregate_block(block: pa.RecordBatch) -> Iterator[Columns]:
        hot_sums = {
            name: np.zeros(len(block), column.dtype)
            for name, column in hot_values.items()
        }
        for terms, offsets in splitter(block["text"]):
            hot_indices = (
                pc.index_in(terms, hot_keys).fill_null(len(hot_keys)).to_numpy()
            )
            for name, column in hot_values.items():
                hot_sums[name] += row_sums(column[hot_indices], offsets)
            cold_positions = np.flatnonzero(hot_indices == len(hot_keys))
            row_ids = block["row_no"].take(
                np.searchsorted(offsets, cold_positions, "right") - 1
            )
            grouped = pa.table(
                {"row_no": row_ids, "term": terms.take(cold_positions)}
            ).group_by(["row_no", "term"], use_threads=False)
            for batch in grouped.aggregate([([], "count_all")]).to_batches():
                yield {
                    "row_no": batch["row_no"],
                    "term": batch["term"],
                    "frequency": batch["count_all"],
                }
        yield {name: block[name] for name in ("row_no", *passthrough_cols)} | hot_sums

    # Row ids are nondeterministic, but only link output of the same task and are staged before any join uses them.
    texts_with_ids = texts.withColumn("row_no", F.monotonically_increasing_id())
    schemas = lexicon.select("term").schema, passthrough_schema, value_schema
    schema = ", ".join(
        [
            "row_no bigint",
            "frequency bigint",
            *(struct.toNullable().toDDL() for struct in schemas),
        ]
    )
    partials = stage(map_blocks(texts_with_ids, aggregate_block, schema, _BLOCK_BYTES))

    frequencies = partials.filter(F.isnotnull("frequency")).select(
        "row_no", "term", "frequency"
    )
    cold_partials = frequencies.join(lexicon, "term").select(
        "row_no",
        *((F.col("frequency") * F.col(name)).alias(name) for name in value_cols),
    )
    hot_partials = partials.filter(F.isnull("frequency"))
    partial_sums = cold_partials.unionByName(hot_partials.select("row_no", *value_cols))
    sums = partial_sums.groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return (
        hot_partials.select("row_no", *passthrough_cols)
        .join(sums, "row_no")
        .drop("row_no")
    )
