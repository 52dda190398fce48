"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Weighting shingles by frequency distinguishes a page from one that repeats part of it many times.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    salted_hash,
)
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.blocks import Columns, build_list_array, map_blocks
from tallyhouse.llm.crowds import split_skewed_group
from tallyhouse.llm.documents import (
    DOCUMENT_KEY_FIELD,
    select_key_and_text,
    join_document_results,
)
from tallyhouse.llm.groups import (
    candidate_groups,
    explode_chunk_ids,
    build_self_join_tiles,
    assign_chunks,
    map_tiles,
    build_probe_tiles,
)
from tallyhouse.llm.words import hash_windows, hash_words
from tallyhouse.operators.components import connected_components, find_component_roots
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key, most_frequent_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage

_BLOCK_BYTES = 1 << 20
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupRule:
    """Settings for near-duplicate matching.

    Two texts match if their multisets of ``shingle_words``-word shingles have a weighted Jaccard similarity of at
    least ``threshold``. Only texts whose signatures collide in one of the ``bands`` are guaranteed to be compared.
    With the defaults, the false negative rate at the threshold is (1 - 0.8**4)**32, or one in 20 million.
    ``chunk_rows`` bounds the work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    chunk_rows: int = 256


DEFAULT_RULE = NearDedupRule()


def _sorted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle hashes in ascending order, with offsets. Short texts are padded to one shingle."""
    words, offsets = hash_words(texts, keep_punctuation=True)
    padding = np.maximum(shingle_words - np.diff(offsets), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    offsets = offsets + lengths_to_offsets(padding)
    sizes = np.diff(offsets) - shingle_words + 1
    shingles = hash_windows(words, range(shingle_words))[
        concat_ranges(offsets[:-1], sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    return shingles, offsets


def _numbered_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Salt each shingle with its occurrence number, reducing multiset intersection to set intersection."""
    shingles, offsets = _sorted_shingles(texts, shingle_words)
    return (
        salted_hash(
            shingles,
            concat_ranges(
                0, np.diff(run_offsets(shingles, offsets_to_row_indices(offsets)))
            ),
        ),
        offsets,
    )


def _compute_sketches(block: pa.RecordBatch, rule: NearDedupRule) -> Iterator[Columns]:
    shingles, offsets = _sorted_shingles(block["text"], rule.shingle_words)
    runs = run_offsets(shingles, offsets_to_row_indices(offsets))
    signatures = compute_signatures(
        shingles[runs[:-1]],
        np.diff(runs),
        np.searchsorted(runs, offsets),
        rule.bands * rule.band_size,
    )
    band_keys = (
        salted_hash(signatures, np.arange(signatures.shape[1]))
        .reshape(len(block), rule.bands, -1)
        .sum(axis=2)
    )
    yield {
        "document": block["document"],
        "bag": [
            hashlib.sha1(shingles[start:stop]).digest()
            for start, stop in pairwise(offsets)
        ],
        "keys": build_list_array(band_keys.view(np.int64)),
    }


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each probe-target pair by multiplying incidence matrices in column slices."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    rows = offsets_to_row_indices(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = offsets_to_row_indices(column_offsets)

    overlaps = np.zeros((len(probes), len(targets)))
    num_texts = len(offsets) - 1
    num_shared = len(column_offsets) - 1
    for start, stop in pairwise(
        [*range(0, num_shared, max(_MATRIX_CELLS // num_texts, 1)), num_shared]
    ):
        cells = slice(column_offsets[start], column_offsets[stop])
        incidence = np.zeros((num_texts, stop - start), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += incidence[probes] @ incidence[targets].T
    return overlaps


def _verify_candidates(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray, rule: NearDedupRule
) -> Iterator[Columns]:
    """Check exact Jaccard similarity and yield each matched node with its tile-local root, rather than all pairs."""
    shingles, offsets = _numbered_shingles(tiles["text"], rule.shingle_words)
    is_probe, is_target = (
        tiles[role].to_numpy(zero_copy_only=False) for role in ("probe", "target")
    )
    roots = np.arange(len(tiles))
    for start, stop in pairwise(tile_offsets):
        probes = np.flatnonzero(is_probe[start:stop])
        targets = np.flatnonzero(is_target[start:stop])
        bounds = offsets[start : stop + 1]
        overlaps = _count_shared_shingles(
            shingles[bounds[0] : bounds[-1]], bounds - bounds[0], probes, targets
        )
        sizes = np.diff(bounds)
        a, b = np.nonzero(
            overlaps + _ROUNDING_TOLERANCE
            >= rule.threshold * (sizes[probes, None] + sizes[targets] - overlaps)
        )
        roots[start:stop] = start + find_component_roots(
            probes[a], targets[b], stop - start
        )
    nodes = tiles["node"].to_numpy()
    has_match = np.bincount(roots)[roots] > 1
    yield {"node": nodes[has_match], "root": nodes[roots[has_match]]}


def _roots(tiles: DataFrame, rule: NearDedupRule) -> DataFrame:
    return stage(
        map_tiles(
            tiles,
            "node",
            partial(_verify_candidates, rule=rule),
            "node bigint, root bigint",
        )
    )


def _find_components(roots: DataFrame) -> DataFrame:
    """Assign each node a ``component``. Tiles are already resolved, so only roots that share a node need merging."""
    min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = roots.join(min_roots, "node").filter("root != component")
    merged = connected_components(
        root_edges.selectExpr("string(root) AS a", "string(component) AS b").distinct()
    )
    merged = merged.selectExpr(
        "bigint(node) AS component", "bigint(component) AS merged"
    )
    labels = min_roots.join(merged, "component", "left")
    return stage(
        labels.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_isolated_nodes(members: DataFrame, rule: NearDedupRule) -> DataFrame:
    """Find nodes with too many unique shingles to match any other member.

    This prunes groups that only share boilerplate in linear time. Each block's distinct shingles are partitioned
    into bounded-size shards as packed lists. A shingle that occurs in only one of the block's texts is weighted by
    its fraction of that text's shingles; all others have weight 0.
    """
    texts = first_per_key(members, ["node"], ["node"]).select("node", "text")
    num_shards = (
        members.agg(F.sum(F.octet_length("text"))).first()[0] // _BLOCK_BYTES + 1
    )

    def partition_shingles(block: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = _numbered_shingles(block["text"], rule.shingle_words)
        distinct, first_idx, doc_freqs = np.unique(
            shingles, return_index=True, return_counts=True
        )
        row = offsets_to_row_indices(offsets)[first_idx]
        shard = ((distinct >> 32) * num_shards >> 32).view(np.int64)
        weights = np.where(doc_freqs == 1, 1 / np.diff(offsets)[row], 0)
        list_columns = {
            "shingles": distinct.view(np.int64),
            "nodes": block["node"].to_numpy()[row],
            "shares": weights,
        }
        runs = run_offsets(shard)
        yield {"shard": shard[runs[:-1]]} | {
            name: build_list_array(values, runs)
            for name, values in list_columns.items()
        }

    def sum_unique_weights(shard: pa.Table) -> pa.Table:
        shingles, nodes, weights = (
            pc.list_flatten(shard[name]).to_numpy()
            for name in ("shingles", "nodes", "shares")
        )
        _, first_idx, block_counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        node_ids, node_idx = np.unique(nodes[first_idx], return_inverse=True)
        return pa.table(
            {
                "node": node_ids,
                "share": np.bincount(
                    node_idx, weights[first_idx] * (block_counts == 1)
                ),
            }
        )

    sharded = map_blocks(
        texts,
        partition_shingles,
        "shard bigint, shingles array<bigint>, nodes array<bigint>, shares array<double>",
    )
    by_node = (
        sharded.groupBy("shard")
        .applyInArrow(sum_unique_weights, "node bigint, share double")
        .groupBy("node")
    )
    return (
        by_node.agg(F.sum("share").alias("share"))
        .filter(F.col("share") > 1 - rule.threshold + _ROUNDING_TOLERANCE)
        .select("node")
    )


def _merge_skewed_groups(skewed: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge groups by their largest component. Any undiscovered edge involves a node outside it (``is_stray``)."""
    labelled = _with_component(skewed, labels)
    largest = most_frequent_per_key(labelled, ["group"], "component", 1).selectExpr(
        "group", "component AS largest"
    )
    merged = join_dimension(labelled, largest, "group").selectExpr(
        "largest AS group", "node", "text", "component"
    )
    return first_per_key(merged, ["group", "node"], ["node"]).withColumn(
        "is_stray", F.expr("component != group")
    )


def _shingle_sets(block: pa.RecordBatch, rule: NearDedupRule) -> Iterator[Columns]:
    shingles, offsets = _numbered_shingles(block["text"], rule.shingle_words)
    shingle_sets = build_list_array(shingles.view(np.int64), offsets)
    yield {
        "node": block["node"],
        "component": block["component"],
        "shingles": shingle_sets,
    }


def _link_unmatched_nodes(skewed_groups: DataFrame, rule: NearDedupRule) -> DataFrame:
    """Find edges for nodes outside their group's largest component.

    If a group has few such nodes, each is compared with the whole group. Groups with many are split first.
    """

    def probe_groups(members: DataFrame) -> DataFrame:
        targets = assign_chunks(members, rule.chunk_rows)
        return _roots(
            build_probe_tiles(targets.filter("visits"), targets, rule.chunk_rows), rule
        )

    all_members = skewed_groups.selectExpr(
        "group", "node", "is_stray AS visits", "text"
    )
    num_unmatched = F.count_if("is_stray")
    group_stats = skewed_groups.groupBy("group").agg(
        num_unmatched.alias("strays"), (num_unmatched * F.count("*")).alias("work")
    )
    groups_to_split = stage(group_stats.filter(F.col("strays") > rule.chunk_rows))
    if num_comparisons := groups_to_split.agg(F.sum("work")).first()[0]:
        nodes = stage(
            first_per_key(
                skewed_groups.join(groups_to_split, "group", "left_semi"),
                ["node"],
                ["node"],
            )
        )
        schema = "node bigint, component bigint, shingles array<bigint>"
        shingle_sets = stage(
            map_blocks(nodes, partial(_shingle_sets, rule=rule), schema)
        )
        if split := split_skewed_group(
            shingle_sets, rule.threshold, num_comparisons, few=rule.chunk_rows // 8
        ):
            regrouped = split.members.join(
                nodes.select("node", "text").hint("merge"), "node"
            )
            members = stage(
                all_members.join(groups_to_split, "group", "left_anti").unionByName(
                    regrouped
                )
            )
            return probe_groups(members).unionByName(stage(split.links))
    return probe_groups(all_members)


def _label_nodes(members: DataFrame, rule: NearDedupRule) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one match.

    Rows in each chunk are compared with each other and with the group's most representative member, which connects
    a large cluster of near-duplicates in linear time. A node in several skewed groups is only compared in its
    best-matching one in this pass. A second pass checks members outside each group's largest component, so that no
    match is missed.
    """
    skewed = members.filter("chunks > 1")
    representatives = first_per_key(
        skewed, ["group"], [F.desc("hits"), "node"]
    ).withColumn("chunk", explode_chunk_ids("chunks"))
    best_memberships = first_per_key(skewed, ["node"], [F.desc("hits"), "group"])
    roots = _roots(
        build_self_join_tiles(
            union_all([members.filter("chunks = 1"), best_memberships, representatives])
        ),
        rule,
    )
    labels = _find_components(roots)
    if (
        skewed.isEmpty()
        or (merged_groups := stage(_merge_skewed_groups(skewed, labels)))
        .filter("is_stray")
        .isEmpty()
    ):
        return labels

    candidates = stage(
        merged_groups.join(
            _find_isolated_nodes(merged_groups, rule), "node", "left_anti"
        )
    )
    return _find_components(roots.unionByName(_link_unmatched_nodes(candidates, rule)))


def _assign_duplicate_classes(documents: DataFrame, rule: NearDedupRule) -> DataFrame:
    """Return each row's ``document`` key, the smallest key in its class (``first``) and the ``class_size``."""
    schema = f"{DOCUMENT_KEY_FIELD}, bag binary, keys array<bigint>"
    sketches = stage(
        map_blocks(
            select_key_and_text(documents),
            partial(_compute_sketches, rule=rule),
            schema,
            _BLOCK_BYTES,
        )
    )
    bags = stage(
        first_per_key(sketches, ["bag"], ["document"]).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    groups = candidate_groups(bags.select("node", F.explode("keys").alias("key")))
    memberships = groups.groupBy("node").agg(
        F.collect_list(F.struct("group", "hits")).alias("memberships")
    )
    candidates = stage(memberships.join(bags.select("node", "document"), "node"))
    # Candidates grow with the corpus, so use a sort-merge join, never a broadcast. A node has at most one group per band.
    texts = first_per_key(
        select_key_and_text(documents).join(candidates.hint("merge"), "document"),
        ["document"],
        ["document"],
    )
    members = assign_chunks(
        stage(texts.select("node", "text", F.inline("memberships"))), rule.chunk_rows
    )

    components = _with_component(
        bags.select("node", "bag"), _label_nodes(members, rule)
    )
    labelled = stage(sketches.join(components, "bag").select("document", "component"))
    classes = labelled.groupBy("component").agg(
        F.min("document").alias("first"), F.count("*").alias("class_size")
    )
    return join_dimension(labelled, classes, "component")


def near_duplicate_classes(
    documents: DataFrame, rule: NearDedupRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` for every row.

    A class is a connected component of matching documents, identified by its smallest id. Text is lowercased and
    split on whitespace. Identical shingle multisets are deduplicated first, BagMinHash signatures are banded to find
    candidates among the rest, and every match is verified against the full multisets.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one class. Null ids sort
    first, and ties on id go to the smaller text hash. Rows with the same id and text are all counted and share the
    same ``is_representative`` value. Very long texts are hashed and compared in full, each in its own block. Other
    columns are ignored. Empty input returns no rows.
    """
    is_representative = (F.col("document") == F.col("first")).alias("is_representative")
    classes = _assign_duplicate_classes(documents, rule)
    return classes.select(
        "document.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        is_representative,
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDedupRule = DEFAULT_RULE
) -> DataFrame:
    """Keep one representative row, with all its columns, from each of the ``near_duplicate_classes``.

    If several rows share the representative's id and text, keep the one whose other columns sort first as a string.
    """
    duplicates = stage(
        _assign_duplicate_classes(documents, rule)
        .filter("document != first")
        .select("document")
        .distinct()
    )
    representatives = join_document_results(documents, duplicates, "left_anti")
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return first_per_key(representatives, ["document"], [tiebreaker]).select("row.*")
