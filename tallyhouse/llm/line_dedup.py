"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a partition-based edit distance join (Pass-Join). A line that allows k edits is split
into k + 1 segments, so any near duplicate contains at least one segment unchanged, close to its original position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.functions.logic import prevent_inlining
from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    salted_hash,
    split_rows_by_size,
)
from tallyhouse.llm.blocks import Columns, build_list_array, map_blocks
from tallyhouse.llm.documents import (
    DOCUMENT_KEY_FIELD,
    select_key_and_text,
    sanitize_text,
    join_document_results,
)
from tallyhouse.llm.edit_distance import MAX_BAND, bounded_edit_distances
from tallyhouse.llm.groups import (
    candidate_groups,
    build_self_join_tiles,
    assign_chunks,
    map_tiles,
    build_probe_tiles,
)
from tallyhouse.llm.words import to_code_points
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage

_BLOCK_BYTES = 1 << 18
_BLANKS = " \t\r"
_HISTOGRAM_BINS = 32
_PAIRS_PER_BATCH = 1 << 19
_CODE_POINTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class LineDedupRule:
    """Settings for line deduplication.

    Near duplicates may differ by one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``.
    A fixed threshold would make all short lines match each other. ``chunk_rows`` limits the work per task, and
    ``keys_per_visit`` is the estimated cost, in hash keys, of comparing a line against one chunk. Neither affects
    the result.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    chunk_rows: int = 256
    keys_per_visit: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_BAND or self.chars_per_edit < 2:
            raise ValueError(
                f"max_edits must be between 0 and {MAX_BAND}, and chars_per_edit at least 2"
            )

    def edits(self, shorter_lengths: np.ndarray) -> np.ndarray:
        return np.minimum(shorter_lengths // self.chars_per_edit, self.max_edits)


DEFAULT_RULE = LineDedupRule()


def _probe_substring_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """Return ``(length_diff, shift, segment)`` for each substring to probe, with the line's own segments first.

    Each substring is offset by ``shift`` from a ``segment`` of a line that is ``length_diff`` characters shorter. The
    shift is bounded because at least one matching segment has no more edits on either side than segments on that side.
    """
    edit_range = range(max_edits + 1)
    specs = [
        (length_diff, shift, segment)
        for length_diff in edit_range
        for segment in edit_range
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(specs, key=lambda spec: spec[:2] != (0, 0))


def _probe_keys(lines: pa.Array, rule: LineDedupRule) -> pa.Array:
    """Return each line's probe keys, which hash the substring, its segment index and the indexed line's length."""
    code_points, offsets = to_code_points(lines)
    length_diff, shift, segment = np.array(_probe_substring_specs(rule.max_edits)).T
    length = np.diff(offsets)[:, None] - length_diff
    origin = offsets[:-1, None] + shift
    edits = rule.edits(np.maximum(length, 0))
    start, stop = (
        np.clip(origin + length * n // (edits + 1), 0, len(code_points))
        for n in (segment, segment + 1)
    )

    # Prefix sums of a polynomial hash. Scaling every substring to the same power makes its hash position-independent.
    powers = np.full(len(code_points) + 1, GOLDEN_GAMMA).cumprod()
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    scale = powers[len(code_points) - start] * np.uint64(
        pow(int(powers[-1]), -1, 1 << 64)
    )
    keys = salted_hash(
        (prefix_sums[stop] - prefix_sums[start]) * scale,
        length * (rule.max_edits + 1) + segment,
    )
    is_valid = np.abs(length_diff - shift) <= edits - segment
    return build_list_array(
        keys[is_valid].view(np.int64), lengths_to_offsets(is_valid.sum(axis=1))
    )


def _extract_lines(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return one row per non-blank line with its id (``node``), position (``place``), ``digest`` and ``keys``.

    ``keys`` holds two lists: the line's segment keys and its remaining probe keys. Storing them in one column lets
    the index and probe sides reuse the same shuffle. The text is left out, so most of it is never shuffled per line.
    """

    def hash_lines(block: pa.RecordBatch) -> Iterator[Columns]:
        line_lists = pc.split_pattern(block["text"], "\n")
        lines = pc.ascii_trim(line_lists.flatten(), _BLANKS)
        offsets = line_lists.offsets.to_numpy()
        non_blank = np.flatnonzero(pc.binary_length(lines))
        lines = lines.take(non_blank)
        row_indices = offsets_to_row_indices(offsets)[non_blank]
        yield {
            "document": block["document"].take(row_indices),
            "line_no": non_blank - offsets[row_indices],
            "digest": list(
                map(
                    xxh3_128_digest,
                    lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
                )
            ),
            "segments": rule.edits(pc.utf8_length(lines).to_numpy()) + 1,
            "keys": _probe_keys(lines, rule),
        }

    schema = f"{DOCUMENT_KEY_FIELD}, line_no int, digest binary, segments int, keys array<bigint>"
    lines = map_blocks(select_key_and_text(documents), hash_lines, schema, _BLOCK_BYTES)
    position = F.struct("document", "line_no").alias("place")
    node_id = F.monotonically_increasing_id().alias("node")
    keys = F.expr(
        "array(slice(keys, 1, segments), slice(keys, segments + 1, size(keys))) AS keys"
    )
    return stage(lines.select(node_id, position, "digest", keys))


def _find_candidate_lines(documents: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each line in a candidate pair, with its group and text.

    Two lines are candidates if one contains a segment of the other and is at least as long.
    """
    distinct_lines = first_per_key(occurrences, ["digest"], ["place", "node"])
    segments, probes = (
        F.explode(keys).alias("key") for keys in (F.col("keys")[0], F.flatten("keys"))
    )
    groups = stage(
        candidate_groups(
            distinct_lines.select("node", segments),
            distinct_lines.select("node", probes),
        )
    )

    by_document = groups.join(occurrences, "node").groupBy("place.document")
    by_document = by_document.agg(
        F.collect_list(F.struct("group", "node", "place")).alias("wanted")
    )
    source_docs = first_per_key(
        join_dimension(
            select_key_and_text(documents), by_document, "document", "inner"
        ),
        ["document"],
        ["document"],
    )
    source_docs = source_docs.select(
        "wanted", prevent_inlining(F.split("text", "\n")).alias("lines")
    )
    candidates = source_docs.select("lines", F.inline("wanted"))
    text = F.btrim(F.get("lines", "place.line_no"), F.lit(_BLANKS))
    return stage(candidates.select("group", "node", "place", text.alias("text")))


def _regroup_by_alphabet(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Split groups of lines that only share boilerplate, using a second pigeonhole filter.

    Characters are partitioned into ``2 * max_edits + 1`` classes. Each edit affects at most two classes, so near
    duplicates are identical when projected onto at least one of them.
    """
    num_classes = 2 * max_edits + 1
    projection = F.filter(
        F.split("text", ""), lambda char: F.ascii(char) % num_classes == F.col("kept")
    )
    exploded = candidates.withColumn("kept", F.explode(F.lit(list(range(num_classes)))))
    return exploded.withColumn("group", F.xxhash64("group", "kept", projection)).drop(
        "kept", "chunk", "chunks"
    )


def _deletion_keys(block: pa.RecordBatch, max_edits: int) -> Iterator[Columns]:
    """Yield ``(node, key)`` rows, hashing every variant of each line with up to ``max_edits`` characters deleted."""
    code_points, offsets = to_code_points(block["text"])
    lengths = np.diff(offsets)
    node_ids = block["node"].to_numpy()
    # Each deletion lowers the polynomial hash exponent of the characters after it by one.
    inverse_powers = np.array(
        [
            pow(int(GOLDEN_GAMMA), -num_deleted, 1 << 64)
            for num_deleted in range(max_edits + 1)
        ],
        np.uint64,
    )
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        terms = (
            code_points[offsets[rows, None] + np.arange(length)]
            * np.full(length, GOLDEN_GAMMA).cumprod()
        )
        prefix_sums = np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))
        for num_deleted in range(max_edits + 1):
            for batch in batched(
                combinations(range(length), num_deleted),
                _PAIRS_PER_BATCH // len(rows) + 1,
            ):
                boundaries = np.array([(-1, *positions, length) for positions in batch])
                segment_hashes = (
                    prefix_sums[:, boundaries[:, 1:]]
                    - prefix_sums[:, boundaries[:, :-1] + 1]
                )
                keys = salted_hash(
                    segment_hashes @ inverse_powers[: num_deleted + 1],
                    length - num_deleted,
                )
                yield {
                    "node": np.repeat(node_ids[rows], len(boundaries)),
                    "key": keys.ravel().view(np.int64),
                }


def _regroup_by_deletions(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Split oversized groups by deletion key where generating the keys is cheaper than probing every chunk.

    Near duplicates become equal after deleting at most ``max_edits`` characters from each. Lines that share a
    deletion key are all a few edits apart, so the work per line no longer grows with the number of lines that
    share its boilerplate.
    """
    estimated_keys = F.pow(F.max(F.length("text")), rule.max_edits) / factorial(
        rule.max_edits
    )
    costs = (
        candidates.filter("chunks > 1")
        .groupBy("group", "chunks")
        .agg(estimated_keys.alias("keys"))
    )
    groups_to_split = stage(
        costs.filter(F.col("keys") < F.col("chunks") * rule.keys_per_visit).select(
            "group"
        )
    )
    if groups_to_split.isEmpty():
        return candidates

    lines = stage(
        candidates.join(groups_to_split, "group", "left_semi")
        .select("node", "place", "text")
        .distinct()
    )
    kernel = partial(_deletion_keys, max_edits=rule.max_edits)
    groups = candidate_groups(
        map_blocks(lines, kernel, "node bigint, key bigint", _BLOCK_BYTES)
    )
    # Hash the new group ids to avoid collisions with the original ones, which are also derived from node ids.
    regrouped = stage(
        groups.select(F.xxhash64("group").alias("group"), "node").join(lines, "node")
    )
    return candidates.join(groups_to_split, "group", "left_anti").unionByName(
        assign_chunks(regrouped, rule.chunk_rows)
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with the preceding targets in its tile, yielding row indices in bounded batches."""
    probes, targets = (
        np.flatnonzero(tiles[role].to_numpy(zero_copy_only=False))
        for role in ("probe", "target")
    )
    starts = np.searchsorted(
        targets, tile_offsets[offsets_to_row_indices(tile_offsets)[probes]]
    )
    counts = np.searchsorted(targets, probes) - starts
    for span in split_rows_by_size(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
        batch = slice(*span)
        yield np.repeat(probes[batch], counts[batch]), targets[
            concat_ranges(starts[batch], counts[batch])
        ]


def _verify_candidates(
    tiles: pa.RecordBatch,
    tile_offsets: np.ndarray,
    rule: LineDedupRule,
    all_links: bool,
) -> Iterator[Columns]:
    code_points, offsets = to_code_points(tiles["text"])
    lengths = np.diff(offsets)
    node_ids = tiles["node"].to_numpy()
    bins = (
        offsets_to_row_indices(offsets) * _HISTOGRAM_BINS
        + code_points % _HISTOGRAM_BINS
    )
    histograms = (
        np.bincount(bins, minlength=len(tiles) * _HISTOGRAM_BINS)
        .astype(np.int8)
        .reshape(len(tiles), -1)
    )

    for later, earlier in _generate_candidate_pairs(tiles, tile_offsets):
        # An edit changes at most two bin counts by one. int8 overflow only makes lines look closer, so no match is lost.
        passes_filter = (
            np.abs(histograms[later] - histograms[earlier]).sum(axis=1, dtype=np.int16)
            <= 2 * rule.max_edits
        )
        later = later[passes_filter]
        earlier = earlier[passes_filter]
        for start, stop in split_rows_by_size(
            lengths_to_offsets(lengths[later]), _CODE_POINTS_PER_BATCH
        ):
            a, b = later[start:stop], earlier[start:stop]
            distances = bounded_edit_distances(
                code_points, offsets, a, b, rule.max_edits
            )
            matches = np.flatnonzero(
                distances <= rule.edits(np.minimum(lengths[a], lengths[b]))
            )
            matches = matches if all_links else matches[run_offsets(a[matches])[:-1]]
            yield {
                "node": node_ids[a[matches]],
                "earlier": node_ids[b[matches]],
                "distance": distances[matches],
            }


def _find_similar_pairs(
    candidates: DataFrame, rule: LineDedupRule, all_links: bool
) -> DataFrame:
    """Return near-duplicate pairs as ``(node, earlier, distance)``.

    Returns every pair if ``all_links`` is set, otherwise at least one for each line with an earlier near duplicate.

    Groups that exceed one chunk are split by character class, and the largest again by deletion key. In groups that
    are still oversized, lines are compared within their chunk first, and only those that still need a match probe
    the other chunks.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        kernel = partial(_verify_candidates, rule=rule, all_links=all_links)
        return stage(
            map_tiles(
                tiles, "place", kernel, "node bigint, earlier bigint, distance int"
            )
        )

    candidates = assign_chunks(candidates, rule.chunk_rows)
    oversized = candidates.filter("chunks > 1")
    if oversized.isEmpty():
        return verify_tiles(build_self_join_tiles(candidates))

    regrouped = assign_chunks(
        stage(_regroup_by_alphabet(oversized, rule.max_edits)), rule.chunk_rows
    )
    regrouped = _regroup_by_deletions(regrouped, rule)
    pairs = verify_tiles(
        build_self_join_tiles(candidates.filter("chunks = 1").unionByName(regrouped))
    )
    oversized = regrouped.filter("chunks > 1")
    if oversized.isEmpty():
        return pairs
    probes = oversized if all_links else oversized.join(pairs, "node", "left_anti")
    return pairs.unionByName(
        verify_tiles(build_probe_tiles(probes, oversized, rule.chunk_rows))
    )


def find_similar_lines(
    documents: DataFrame, rule: LineDedupRule = DEFAULT_RULE
) -> DataFrame:
    """Return every distinct ``line`` paired with each near-duplicate ``earlier_line`` and their edit ``distance``."""
    candidates = _find_candidate_lines(documents, _extract_lines(documents, rule))
    texts = candidates.select("node", "text").distinct()
    pairs = _find_similar_pairs(candidates, rule, all_links=True).distinct()
    text_pairs = pairs.join(texts.toDF("node", "line"), "node").join(
        texts.toDF("earlier", "earlier_line"), "earlier"
    )
    return text_pairs.select("line", "earlier_line", "distance")


def _rewrite_documents(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text`` and the line numbers that were removed."""
    occurrences = _extract_lines(documents, rule)
    candidates = _find_candidate_lines(documents, occurrences)
    near_dups = candidates.join(
        _find_similar_pairs(candidates, rule, all_links=False), "node", "left_semi"
    )

    line_stats = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    exact_dups = join_dimension(
        occurrences, line_stats.filter("copies > 1"), "digest", "inner"
    ).filter("place != first")
    exact_dups = exact_dups.selectExpr("place.document", "place.line_no AS exact")
    removals = union_all(
        [exact_dups, near_dups.selectExpr("place.document", "place.line_no AS near")]
    ).groupBy("document")
    removals = removals.agg(
        F.collect_set("exact").alias("exact_copies"),
        F.collect_set("near").alias("near_copies"),
    )
    rows = join_document_results(documents, stage(removals)).select(
        "row",
        prevent_inlining(F.split(sanitize_text("row.text"), "\n")).alias("lines"),
        *(
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("exact_copies", "near_copies")
        ),
    )
    removed_indices = F.concat("exact_copies", "near_copies")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return rows.withColumn(
        "text", F.when(F.size(removed_indices) > 0, text).otherwise(F.col("row.text"))
    )


def dedup_lines(documents: DataFrame, rule: LineDedupRule = DEFAULT_RULE) -> DataFrame:
    """Return every row's ``doc_id`` and ``text``, with exact and near duplicates of earlier lines removed.

    Lines are ordered by document id, then line number, so no two remaining lines are near duplicates. Also returns
    the original line count as ``n_lines``, and the zero-based removed line numbers as ``exact_copies`` and
    ``near_copies``.

    Blank lines are kept, and comparison ignores surrounding spaces, tabs and carriage returns. Texts with no removed
    lines, including null and empty ones, are returned unchanged. Long lines and texts are not truncated. Null ids sort
    first, texts that share an id are ordered by hash, and rows with the same id and text keep the same lines. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = _rewrite_documents(documents, rule)
    return rows.select(
        "row.doc_id",
        "text",
        F.size("lines").alias("n_lines"),
        "exact_copies",
        "near_copies",
    )


def drop_repeated_lines(
    documents: DataFrame,
    rule: LineDedupRule = DEFAULT_RULE,
    duplicate_threshold: float = 0.8,
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, keeping all input columns and dropping near-duplicate documents.

    A document is dropped if the fraction of its non-blank characters removed is at least ``duplicate_threshold``. The
    few edited lines that remain are not a usable document, and downstream steps could not detect them as a duplicate.
    """

    def count_non_blank_chars(text: Column | str) -> Column:
        return F.length(F.regexp_replace(sanitize_text(text), f"[{_BLANKS}\n]+", ""))

    has_removed_lines = F.size("exact_copies") + F.size("near_copies") > 0
    is_duplicate = F.when(
        has_removed_lines,
        F.round(
            1 - count_non_blank_chars("text") / count_non_blank_chars("row.text"), 9
        )
        >= duplicate_threshold,
    ).otherwise(False)
    rows = (
        _rewrite_documents(documents, rule)
        .withColumn("text", prevent_inlining(F.col("text")))
        .filter(~is_duplicate)
    )
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
