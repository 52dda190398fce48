"""Mine (anchor, positive, hard negative) triplets for contrastive training.

The search is exact, so every anchor is scored against every row. Candidates are hash-partitioned into shards and
anchors into blocks, both of bounded size. A *tile* pairs one block with one shard and emits only its top-k candidates
per anchor. Duplicate vectors are pruned to a few rows per group before tiling, regardless of group size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.llm.groups import explode_chunk_ids
from tallyhouse.llm.packed_products import (
    MAX_SQUARED_LENGTH,
    PackedCandidates,
    score_bound,
)
from tallyhouse.llm.vectors import is_finite, to_padded_matrix, quantise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key, collect_ordered_list, top_per_key
from tallyhouse.session import configure_session
from tallyhouse.sources.scratch import stage

_SCORES_PER_BATCH = 1 << 19
_MASKED_SCORE = np.iinfo(np.int64).min
_MATCH_COLUMNS = "anchor_id", "slot", "vec_id", "score"
_CONTENT_COLUMNS = ["label", "vector"]

# Takes a batch of anchors, their scores and a same-label mask. Yields (slot, anchor indices, candidate indices).
CandidateSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class MiningRule:
    """Settings for hard negative mining.

    Each of an anchor's top ``positives`` is paired with the top ``negatives`` in a score band, which runs from
    ``lowest_percent`` to ``highest_percent`` of the positive's score. Negatives below the band are too easy to be
    useful, and those above it are often mislabelled positives. Vector components are multiplied by ``scale`` and
    floored, so scores are integers and ties are deterministic across machines. ``tile_cells`` limits the number of
    components per shard and per block, and does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256
    tile_cells: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, and the percentages must rise from 0 to 100"
            )


DEFAULT_RULE = MiningRule()


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Return the row and column indices of each row's top ``count`` allowed scores. Ties go to the first column.

    Uses repeated argmax instead of sorting, so the cost stays the same when a score band covers most candidates,
    as happens when vectors are similar.
    """
    masked_scores = np.where(allowed, scores, _MASKED_SCORE)
    row_indices = np.arange(len(scores))
    selected = []
    for _ in range(min(count, scores.shape[1])):
        col_indices = masked_scores.argmax(axis=1)
        selected.append(
            np.stack((row_indices, col_indices))[
                :, masked_scores[row_indices, col_indices] > _MASKED_SCORE
            ]
        )
        masked_scores[row_indices, col_indices] = _MASKED_SCORE
    return np.hstack(selected)


def _choose_positives(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray, count: int
) -> Iterator[tuple]:
    """Select the top positives in a single-label tile, plus one extra because an anchor may match itself."""
    yield 0, *_best(scores, same_label, count + 1)


def _choose_negatives(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray, count: int
) -> Iterator[tuple]:
    """Select the top negatives per slot (one positive's score band). Unused slots are padded with empty bands."""
    num_slots = pc.max(pc.list_value_length(anchors["lowest"])).as_py()
    lower_bounds = to_padded_matrix(
        anchors["lowest"].combine_chunks(), np.ones(num_slots, np.int64)
    )
    upper_bounds = to_padded_matrix(
        anchors["highest"].combine_chunks(), np.zeros(num_slots, np.int64)
    )
    for slot in range(num_slots):
        in_band = (scores >= lower_bounds[:, slot, None]) & (
            scores <= upper_bounds[:, slot, None]
        )
        yield slot, *_best(scores, in_band > same_label, count)


def _search_tile(tile: pa.Table, choose: CandidateSelector) -> pa.Table:
    tile = tile.sort_by([("asks", "ascending"), ("vec_id", "ascending")])
    vector_lists = tile["vector"].combine_chunks()
    ids = tile["vec_id"].to_numpy()
    vectors = to_padded_matrix(
        vector_lists,
        np.zeros(pc.max(pc.list_value_length(vector_lists)).as_py(), np.int64),
    )
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()

    matches = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
    if num_candidates := len(tile) - pc.sum(tile["asks"]).as_py():
        packed = PackedCandidates(
            vectors[:num_candidates],
            score_bound(vectors[num_candidates:], vectors[:num_candidates]),
        )
        for start in range(
            num_candidates,
            len(tile),
            batch_size := _SCORES_PER_BATCH // num_candidates + 1,
        ):
            batch = slice(start, start + batch_size)
            scores = packed.scores(vectors[batch])
            for slot, rows, columns in choose(
                tile[batch], scores, labels[batch, None] == labels[:num_candidates]
            ):
                matches.append(
                    [
                        ids[start + rows],
                        np.full(len(rows), slot),
                        ids[columns],
                        scores[rows, columns],
                    ]
                )
    return pa.table(list(np.hstack(matches)), _MATCH_COLUMNS)


def _search(
    rows: DataFrame, anchors: DataFrame, scope: Column, choose: CandidateSelector
) -> DataFrame:
    """Score anchors against the rows in the same ``scope`` and return the matches selected in each tile.

    The ``shards`` and ``blocks`` columns hold each scope's partition counts.
    """

    def hash_partition(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count_col)

    candidates = rows.withColumn("shard", hash_partition("shards")).withColumn(
        "block", explode_chunk_ids("blocks")
    )
    queries = anchors.withColumn("block", hash_partition("blocks")).withColumn(
        "shard", explode_chunk_ids("shards")
    )
    candidates = candidates.withColumn("asks", F.lit(False))
    queries = queries.withColumn("asks", F.lit(True))
    tiles = candidates.unionByName(queries, allowMissingColumns=True).drop(
        "shards", "blocks", "is_anchor"
    )
    tiles = tiles.withColumn("scope", scope).groupBy("scope", "shard", "block")
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, choose),
        ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
    )


def _partition_counts(rule: MiningRule) -> list[Column]:
    """Return aggregate expressions for the number of candidate ``shards`` and anchor ``blocks`` required."""
    cells = F.size("vector") + 1
    weights = {"shards": cells, "blocks": F.when(F.col("is_anchor"), cells)}
    return [
        F.ceil(F.sum(weight) / rule.tile_cells).alias(name)
        for name, weight in weights.items()
    ]


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule
) -> DataFrame:
    rows = embeddings.filter(is_finite("embedding")).select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        quantise("embedding", rule.scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = rows.dropna(subset=["vec_id", "label"]).filter(
        squared_norm < MAX_SQUARED_LENGTH
    )
    return stage(
        first_per_key(rows, ["vec_id"], ["label", "vector", F.desc("is_anchor")])
    )


def _prune_duplicate_vectors(
    rows: DataFrame, rule: MiningRule
) -> tuple[DataFrame, DataFrame]:
    """Return the pruned candidates and a mapping from each ``anchor_id`` to its representative's ``asker_id``.

    Ties go to the smaller id, so only the first few rows with the same label and vector can be selected. The last of
    these ranks too low to be a positive, so it has the same triplets as all later duplicates and can represent them.
    """
    max_duplicates = max(rule.positives + 1, rule.negatives)
    anchors = rows.filter("is_anchor")
    last_anchors = anchors.groupBy(*_CONTENT_COLUMNS).agg(
        F.max("vec_id").alias("last_anchor")
    )
    ranked = top_per_key(rows, _CONTENT_COLUMNS, ["vec_id"], max_duplicates).join(
        last_anchors, _CONTENT_COLUMNS, "left"
    )
    is_representative = is_true(
        (F.col("rank") == max_duplicates) & (F.col("last_anchor") > F.col("vec_id"))
    )
    pruned = stage(ranked.select(*rows.columns, is_representative.alias("stands_in")))

    representatives = pruned.filter("stands_in").select(
        *_CONTENT_COLUMNS, F.col("vec_id").alias("stand_in")
    )
    anchor_map = join_dimension(anchors, representatives, _CONTENT_COLUMNS)
    anchor_map = anchor_map.select(
        F.col("vec_id").alias("anchor_id"),
        F.least("vec_id", "stand_in").alias("asker_id"),
    )
    return (
        pruned.withColumn("is_anchor", F.col("is_anchor") | F.col("stands_in")).drop(
            "stands_in"
        ),
        anchor_map,
    )


def _find_positives(rows: DataFrame, rule: MiningRule) -> DataFrame:
    """Return each anchor's positives with a zero-based ``slot``. The tile count per label scales with its size."""
    partition_counts = (
        rows.groupBy("label").agg(*_partition_counts(rule)).filter("blocks > 0")
    )
    candidates = join_dimension(rows, stage(partition_counts), "label", "inner")
    matches = _search(
        candidates,
        candidates.filter("is_anchor"),
        F.col("label"),
        partial(_choose_positives, count=rule.positives),
    )
    top_k = top_per_key(
        matches.filter("vec_id != anchor_id"),
        ["anchor_id"],
        [F.desc("score"), "vec_id"],
        rule.positives,
    )
    return stage(
        top_k.selectExpr(
            "anchor_id",
            "rank - 1L AS slot",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )


def _find_negatives(
    rows: DataFrame, positives: DataFrame, rule: MiningRule
) -> DataFrame:
    """Return the top negatives per score band with their ``rank``. Each anchor is scored once for all its bands."""
    one_percent = F.col("positive_score").cast("decimal(20,0)") / 100
    bounds = {
        "lowest": F.ceil(one_percent * rule.lowest_percent),
        "highest": F.floor(one_percent * rule.highest_percent),
    }
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id"))
    bands = bands.agg(
        *(
            collect_ordered_list(bound.cast("bigint"), "slot").alias(name)
            for name, bound in bounds.items()
        )
    )

    partition_counts = rows.agg(*_partition_counts(rule)).first().asDict()
    candidates = rows.withColumns(
        {name: F.lit(count or 1) for name, count in partition_counts.items()}
    )
    matches = _search(
        candidates,
        candidates.join(bands, "vec_id"),
        F.lit(""),
        partial(_choose_negatives, count=rule.negatives),
    )
    top_k = top_per_key(
        matches, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], rule.negatives
    )
    return top_k.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule = DEFAULT_RULE
) -> DataFrame:
    """Return triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. Scores are inner products with the anchor.
    Positives are other rows with the anchor's label, and negatives have a different label. Ranks start at 1 in
    descending score order, and ties go to the smaller id. Positives with no negative in their band are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. So are vectors whose norm
    reaches 2**31 after scaling, as their scores could overflow a long. Vectors with fewer dimensions, including empty
    ones, are zero-padded. Rows are deduplicated by id, keeping the first ordered by label (as a string), then vector.
    Other columns are read only by ``is_anchor``, and empty input returns no rows.
    """
    configure_session(embeddings.sparkSession)
    rows, anchor_map = _prune_duplicate_vectors(
        _prepare_embeddings(embeddings, is_anchor, rule), rule
    )
    positives = _find_positives(rows, rule)
    matches = _find_negatives(rows, positives, rule).join(
        positives, ["anchor_id", "slot"]
    )
    triplets = join_dimension(
        anchor_map,
        matches.withColumnRenamed("anchor_id", "asker_id"),
        "asker_id",
        "inner",
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
