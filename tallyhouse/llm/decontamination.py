"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_inlining
from tallyhouse.llm.arrays import salted_hash
from tallyhouse.llm.blocks import Columns, build_list_array, map_blocks
from tallyhouse.llm.documents import (
    DOCUMENT_KEY_FIELD,
    select_key_and_text,
    sanitize_text,
    exclude_documents,
)
from tallyhouse.llm.words import hash_windows, hash_words
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import stage

_MAX_FILTER_BITS = 22
_BITS_PER_SEED = 5
_BLOCK_BYTES = 1 << 20
_SEEDS_PER_BATCH = 1 << 16

# A (window size, mask) pair for items with that window size. The ``mask`` column is an index into a list of these.
SeedSpec = tuple[int, str]


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Check that, for every set of substituted positions, some mask fits in the window without covering any."""
    placements = [
        {shift + pos for pos in _mask_positions(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    mismatch_sets = combinations(range(window), substitutions)
    return all(
        any(placement.isdisjoint(mismatches) for placement in placements)
        for mismatches in mismatch_sets
    )


@cache
def _select_seed_mask(window: int, substitutions: int) -> str:
    """Return the lossless periodic mask that covers the most words, to minimize false-positive hits."""
    patterns = (
        ("1" * run + "0" * gap) * window
        for run in range(1, window + 1)
        for gap in range(substitutions + 1)
    )
    masks = {
        pattern[:span].rstrip("0")
        for pattern in patterns
        for span in range(1, window + 1)
    }
    masks_by_weight = sorted(masks, key=lambda mask: (-mask.count("1"), mask))
    return next(
        mask for mask in masks_by_weight if _is_lossless([mask], window, substitutions)
    )


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap where ``window`` consecutive words match with at most ``substitutions`` mismatches.

    A seed is the hash of the words selected by a mask's 1 bits, and the masks must be lossless as a set. A shorter
    benchmark item uses its length as the window, with its own mask and proportionally fewer substitutions: by default
    none up to five words, one up to eleven, and two beyond that. ``max_contexts`` caps the comparisons per seed hit
    and does not affect the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("11110111", "111101011", "11001001111")
    max_contexts: int = 64

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.substitutions < self.window <= 32:
            raise ValueError(
                "the window may have up to 32 words, most of which must agree"
            )
        if not _is_lossless(self.masks, self.window, self.substitutions):
            raise ValueError(
                "every mask misses some window with that many substitutions"
            )

    def tolerated(self, window: int) -> int:
        """Return the number of substitutions allowed for the given window size."""
        return self.substitutions * (window + 1) // self.window

    def masks_for(self, window: int) -> Sequence[str]:
        return (
            self.masks
            if window == self.window
            else [_select_seed_mask(window, self.tolerated(window))]
        )


DEFAULT_RULE = OverlapRule()


class SeedBloomFilter:
    """A blocked Bloom filter of benchmark seeds, capped at 32 MB regardless of the seed count.

    It only drops non-matching corpus seeds before the shuffle; a saturated filter just yields more false positives.
    """

    def __init__(self, seeds: DataFrame):
        self.bits = min((2 * seeds.count() + 1).bit_length(), _MAX_FILTER_BITS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))"
            for n in range(_BITS_PER_SEED)
        )
        slot = F.shiftrightunsigned("seed", 64 - self.bits).alias("slot")
        slot_bitmasks = (
            seeds.groupBy(slot)
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("marks"))
            .toArrow()
        )
        self.slots = np.zeros(1 << self.bits, np.uint64)
        self.slots[slot_bitmasks["slot"].to_numpy()] = (
            slot_bitmasks["marks"].to_numpy().view(np.uint64)
        )

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in the benchmark."""
        bitmasks = self.slots[(seeds >> 64 - self.bits).view(np.int64)]
        candidates = np.flatnonzero(bitmasks >> (seeds & 63) & 1 == 1)
        for n in range(1, _BITS_PER_SEED):
            candidates = candidates[
                bitmasks[candidates] >> (seeds[candidates] >> 6 * n & 63) & 1 == 1
            ]
        return candidates


def _extract_seeds(
    texts: DataFrame,
    key_field: str,
    seed_specs: Sequence[SeedSpec],
    window: int,
    wanted: SeedBloomFilter | None = None,
) -> DataFrame:
    """Extract each text's seeds, with the context ``words`` of all enclosing windows starting at position ``place``.

    Words are stored as hashes, padded with 0 outside the text. Including them avoids rereading the texts for
    verification. Each text also emits one row with a null ``seed``, so listing the keys needs no second read either.
    """
    key_col = key_field.split()[0]

    def extract_block_seeds(block: pa.RecordBatch) -> Iterator[Columns]:
        words, offsets = hash_words(block["text"], keep_punctuation=False)
        yield {key_col: block[key_col]}
        for mask_idx, (_, mask) in enumerate(seed_specs):
            seeds = hash_windows(words, _mask_positions(mask)) ^ salted_hash(
                np.zeros(1, np.uint64), mask_idx
            )
            starts = wanted.passing(seeds) if wanted else np.arange(len(seeds))
            starts = starts[
                starts + len(mask) <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            for batch_starts in np.split(
                starts, range(_SEEDS_PER_BATCH, len(starts), _SEEDS_PER_BATCH)
            ):
                row_idx = np.searchsorted(offsets, batch_starts, "right") - 1
                context_pos = batch_starts[:, None] + np.arange(
                    len(mask) - window, window
                )
                in_bounds = (context_pos >= offsets[row_idx, None]) & (
                    context_pos < offsets[row_idx + 1, None]
                )
                yield {
                    key_col: block[key_col].take(row_idx),
                    "mask": np.full(len(batch_starts), mask_idx),
                    "seed": seeds[batch_starts].view(np.int64),
                    "place": context_pos[:, 0] - offsets[row_idx],
                    "words": build_list_array(
                        np.where(
                            in_bounds, words.take(context_pos, mode="clip") | 1, 0
                        ).view(np.int64)
                    ),
                    "length": np.diff(offsets)[row_idx],
                }

    schema = f"{key_field}, mask int, seed bigint, place bigint, words array<bigint>, length bigint"
    return map_blocks(texts, extract_block_seeds, schema, _BLOCK_BYTES)


def _agreement(words: str, item_words: str, context_size: int) -> Column:
    """Return a bitmask of the positions where both texts have the same word, with position 0 as the lowest bit."""
    matches = [
        (F.get(words, pos) == F.get(item_words, pos)) & (F.get(words, pos) != 0)
        for pos in range(context_size)
    ]
    return sum(
        F.when(is_match, 1 << pos).otherwise(0).cast("bigint")
        for pos, is_match in enumerate(matches)
    )


def _verify_match_bits(match_bits: Column, min_matches: Column, window: int) -> Column:
    """Keep only the match bits that fall in a window with at least ``min_matches`` bits set."""
    windows = [
        match_bits.bitwiseAND((1 << window) - 1 << shift) for shift in range(window)
    ]
    return reduce(
        Column.bitwiseOR,
        (
            F.when(F.bit_count(bits) >= min_matches, bits).otherwise(0)
            for bits in windows
        ),
    )


def _build_seed_specs(items: DataFrame, rule: OverlapRule) -> list[SeedSpec]:
    """Build seed specs for the full window and each shorter item length. Each spec costs one hash per corpus word."""

    def find_short_windows(block: pa.RecordBatch) -> Iterator[Columns]:
        lengths = np.diff(hash_words(block["text"], keep_punctuation=False)[1])
        yield {"window": np.unique(lengths[(lengths > 0) & (lengths < rule.window)])}

    short_windows = [
        window
        for (window,) in map_blocks(items, find_short_windows, "window int")
        .distinct()
        .collect()
    ]
    return [
        (window, mask)
        for window in (rule.window, *sorted(short_windows))
        for mask in rule.masks_for(window)
    ]


def _build_benchmark_contexts(
    items: DataFrame, seed_specs: Sequence[SeedSpec], rule: OverlapRule
) -> DataFrame:
    """Return each item's distinct seed rows for its window size, with the minimum match count as ``needed``."""
    window = F.get(F.lit([window for window, _ in seed_specs]), "mask")
    min_matches = F.get(
        F.lit([window - rule.tolerated(window) for window, _ in seed_specs]), "mask"
    )
    seeds = _extract_seeds(items, "item_id bigint", seed_specs, rule.window)
    applicable_seeds = seeds.filter(window == F.least("length", F.lit(rule.window)))
    return stage(
        applicable_seeds.select(
            "item_id", "mask", "seed", "words", min_matches.alias("needed")
        ).distinct()
    )


def _overlap_bounds(bits_col: str) -> list[Column]:
    """Build the ``first_word`` and ``last_word`` aggregates from a bitmask whose lowest bit is position ``place``."""

    def highest_position(bits: Column) -> Column:
        return F.col("place") + F.length(F.bin(bits)) - 1

    bits = F.col(bits_col)
    return [
        F.min(highest_position(bits.bitwiseAND(-bits))).alias("first_word"),
        F.max(highest_position(bits)).alias("last_word"),
    ]


def _find_overlaps_by_comparison(
    seeds: DataFrame, contexts: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find overlaps by comparing the words around each seed hit with every benchmark context for that seed."""
    hits = seeds.join(
        contexts.withColumnRenamed("words", "item_words"), ["mask", "seed"]
    )
    hits = hits.withColumn(
        "agreement",
        prevent_inlining(_agreement("words", "item_words", 2 * rule.window - 1)),
    )
    hits = hits.withColumn(
        "bits",
        prevent_inlining(
            _verify_match_bits(F.col("agreement"), F.col("needed"), rule.window)
        ),
    )
    return (
        hits.filter("bits != 0")
        .groupBy("document", "item_id")
        .agg(*_overlap_bounds("bits"))
    )


def _seed_extension_masks(window: int, mask: str, rule: OverlapRule) -> list[int]:
    """Return each minimal extension of the mask for which a match proves an overlap, as a bitmask over ``words``."""
    seed_start = rule.window - len(mask)
    seed_positions = {seed_start + pos for pos in _mask_positions(mask)}
    spans = [
        set(range(start, start + window))
        for start in range(rule.window - window, seed_start + 1)
    ]
    extensions = (
        span - set(gaps)
        for span in spans
        for gaps in combinations(span - seed_positions, rule.tolerated(window))
    )
    return sorted({sum(1 << pos for pos in positions) for positions in extensions})


def _extend_seeds(
    seeds: DataFrame, seed_specs: Sequence[SeedSpec], rule: OverlapRule
) -> DataFrame:
    """Explode seeds into one row per extension mask (``bits``) within the text, hashing its words into a join key."""
    context_size = 2 * rule.window - 1
    extension_masks = F.lit(
        [_seed_extension_masks(*spec, rule) for spec in seed_specs]
    ).cast("array<array<bigint>>")
    extended = seeds.withColumn(
        "present", prevent_inlining(_agreement("words", "words", context_size))
    )
    extended = extended.withColumn(
        "bits", F.explode(F.get(extension_masks, "mask"))
    ).filter("bits & present = bits")
    selected_words = (
        F.when(F.getbit("bits", F.lit(pos)) == 1, F.get("words", pos))
        for pos in range(context_size)
    )
    return extended.withColumn("key", F.xxhash64("seed", "bits", *selected_words))


def _find_overlaps_by_key(
    seeds: DataFrame,
    contexts: DataFrame,
    seed_specs: Sequence[SeedSpec],
    rule: OverlapRule,
) -> DataFrame:
    """Find overlaps for hot seeds shared by many items, such as those from a question template.

    Seeds are extended until key equality proves an overlap, so the join produces no pairs that need to be discarded.
    Keys found in the same set of items share a ``holders`` hash, and a document is joined to each such set only once.
    """
    item_keys = stage(
        _extend_seeds(contexts, seed_specs, rule).select("key", "item_id").distinct()
    )
    keys = stage(
        item_keys.groupBy("key").agg(F.bit_xor(F.xxhash64("item_id")).alias("holders"))
    )
    items = (
        keys.groupBy("holders").agg(F.min("key").alias("key")).join(item_keys, "key")
    )
    matches = (
        _extend_seeds(seeds, seed_specs, rule)
        .join(keys, "key")
        .groupBy("document", "holders")
        .agg(*_overlap_bounds("bits"))
    )
    return matches.join(items, "holders").select(
        "document", "item_id", "first_word", "last_word"
    )


def _search(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``document`` key, and the overlaps as ``(document, item_id, first_word, last_word)`` rows."""
    items = stage(
        benchmark.select(
            F.col("item_id").cast("bigint"), sanitize_text().alias("text")
        ).distinct()
    )
    seed_specs = _build_seed_specs(items, rule)
    contexts = _build_benchmark_contexts(items, seed_specs, rule)
    seeds = stage(
        _extract_seeds(
            select_key_and_text(documents),
            DOCUMENT_KEY_FIELD,
            seed_specs,
            rule.window,
            SeedBloomFilter(contexts),
        )
    )
    doc_keys = seeds.filter(F.isnull("seed")).select("document")

    hot_seeds = stage(
        contexts.groupBy("seed")
        .count()
        .filter(F.col("count") > rule.max_contexts)
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return doc_keys, _find_overlaps_by_comparison(seeds, contexts, rule)

    regular_overlaps = _find_overlaps_by_comparison(
        seeds, contexts.join(hot_seeds, "seed", "left_anti"), rule
    )
    hot_overlaps = _find_overlaps_by_key(
        *(df.join(hot_seeds, "seed", "left_semi") for df in (seeds, contexts)),
        seed_specs,
        rule,
    )
    grouped = regular_overlaps.unionByName(hot_overlaps).groupBy("document", "item_id")
    return doc_keys, grouped.agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``overlaps`` with benchmark items.

    An overlap is ``(item_id, first_word, last_word)``, with zero-based word positions in the document. Words are
    lowercased runs of letters and digits, or single Chinese and Japanese characters. A window may extend past the end
    of either text, in which case the missing words count as substitutions. Seeds are matched with a join, so the
    benchmark can be any size, and a phrase common to many items and documents only pairs those that actually overlap.

    Every item with at least one word is searched for, so the item "yes" flags every text containing that word. Null
    and empty texts are clean, and null or empty items match nothing. Long texts are not truncated. Rows with null or
    duplicate ids are processed normally, and items are deduplicated. Other columns are ignored. An empty benchmark
    flags no rows, and an empty corpus returns no rows.
    """
    overlap = F.struct("item_id", "first_word", "last_word")
    doc_keys, overlaps = _search(documents, benchmark, rule)
    overlaps_by_doc = overlaps.groupBy("document").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )
    return join_dimension(doc_keys, overlaps_by_doc, "document").select(
        "document.doc_id",
        F.isnotnull("overlaps").alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    # The matching item is irrelevant here, so use a constant item id to get at most one overlap row per document.
    items = benchmark.select(F.lit(0).alias("item_id"), "text")
    _, overlaps = _search(documents, items, rule)
    return exclude_documents(documents, stage(overlaps))
