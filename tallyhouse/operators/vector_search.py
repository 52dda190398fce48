"""Scalable approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

One vector in ``cell_size`` is sampled as a pivot, so cell size stays constant as the data grows. Each vector is
indexed in the cell of its nearest pivot, and probes the cells of its few nearest. The probe count depends on how
clustered the data is, so it is calibrated on a sample whose true neighbours are found by exact search. Finding the
nearest pivots is the same problem on fewer vectors, so the pivots are indexed recursively until they fit in a task.

The less clustered the data, the more cells a query probes. Each task therefore processes a bundle of many cells, and
a query vector is shuffled to it only once, with the list of cells to probe there.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_inlining
from tallyhouse.operators.picks import top_per_key
from tallyhouse.sources.scratch import stage

MIN_CELLS = 32

# Limits on data collected and sent to every task: the sample's ground-truth pairs, and the pivot matrix's elements.
SAMPLED_PAIRS = 5120
MAX_IN_MEMORY_VALUES = 1 << 18

# Limits on the query side and the candidate side of a bundle, in vectors and in total elements.
BUNDLE_VECTORS = 1 << 16
BUNDLE_VALUES = 1 << 22

# Similarities are rounded so that equal vectors tie exactly, whatever the order of summation.
_DECIMALS = 12

# Vectors are parallel if they agree to one part in this many of their largest entry, about the precision of floats.
_DIRECTION_STEPS = 1 << 20


def _to_unit_matrix(vectors: Sequence, dim: int) -> np.ndarray:
    """Stack vectors into a matrix of L2-normalised rows, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _approx_top_k_threshold(count: int, matrix: np.ndarray) -> np.ndarray:
    """Return a close lower bound on each row's ``count``-th largest value, which is cheaper than the exact value."""
    num_groups = min(16 * count, matrix.shape[1])
    truncated = matrix[:, : matrix.shape[1] // num_groups * num_groups]
    maxima = truncated.reshape(len(matrix), -1, num_groups).max(axis=1)
    return np.sort(maxima, axis=1)[:, [-min(count, num_groups)]]


def _find_top_k_candidates(
    similarities: np.ndarray, limit: int, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's possible top-k entries, allowing one extra for a self-match."""
    is_candidate = similarities >= floor - 10**-_DECIMALS
    exceeds_limit = np.count_nonzero(is_candidate, axis=1) > limit + 1
    if exceeds_limit.any():
        to_prune = similarities[exceeds_limit]
        is_candidate[exceeds_limit] &= (
            to_prune >= _approx_top_k_threshold(limit + 1, to_prune) - 10**-_DECIMALS
        )
    return np.divmod(np.flatnonzero(is_candidate), similarities.shape[1])


def _select_top_pairs(
    pairs: pd.DataFrame, limit: int, floor: float, finds_itself: bool
) -> pd.DataFrame:
    """Return the most similar pairs per query. The index identifies the query, and ties keep their input order."""
    is_eligible = (pairs["id"] != pairs["neighbour_id"]) | finds_itself
    pairs = pairs[is_eligible & (pairs["similarity"] >= floor)]
    return (
        pairs.sort_values("similarity", ascending=False, kind="stable")
        .groupby(level=0)
        .head(limit)
    )


def _find_top_matches(
    queries: pd.DataFrame,
    candidates: pd.DataFrame,
    limit: int,
    floor: float,
    finds_itself: bool,
    tile_size: int,
) -> Iterator[pd.DataFrame]:
    """Yield each query's most similar candidates of the same dimension, breaking ties by the smaller id."""
    for (length, _), query_batch in queries.groupby(
        ["length", np.arange(len(queries)) // tile_size]
    ):
        eligible = candidates[candidates["length"] == length].sort_values("id")
        if eligible.empty:
            continue
        similarities = (
            _to_unit_matrix(query_batch["vector"], length)
            @ _to_unit_matrix(eligible["vector"], length).T
        )
        rows, columns = _find_top_k_candidates(similarities, limit, floor)
        ids = {
            "id": query_batch["id"].to_numpy()[rows],
            "neighbour_id": eligible["id"].to_numpy()[columns],
        }
        pairs = pd.DataFrame(
            ids | {"similarity": similarities[rows, columns].round(_DECIMALS)},
            index=rows,
        )
        yield _select_top_pairs(pairs, limit, floor, finds_itself)


def _group_rows_by_shard(rows: pd.DataFrame) -> dict[int, np.ndarray]:
    """Map each subcell id in ``pieces`` to the positions of the rows that reference it."""
    positions = np.repeat(np.arange(len(rows)), rows["pieces"].map(len))
    groups = (
        pd.Series(positions).groupby(np.concatenate(rows["pieces"].tolist())).indices
    )
    return {subcell: positions[indices] for subcell, indices in groups.items()}


def _find_bundle_matches(
    bundle: pd.DataFrame, limit: int, floor: float, finds_itself: bool
) -> Iterator[pd.DataFrame]:
    """Yield each query's top same-dimension matches in the subcells it probes, breaking ties by the smaller id."""
    for length, group in bundle.groupby("length"):
        queries, candidates = group[group["asks"]], group[~group["asks"]].sort_values(
            "id"
        )
        if queries.empty or candidates.empty:
            continue
        vectors = candidates["vector"].to_numpy()
        subcells = {
            subcell: (idx, _to_unit_matrix(vectors[idx], length))
            for subcell, idx in _group_rows_by_shard(candidates).items()
        }
        for _, query_batch in queries.groupby(
            np.concatenate(queries["parties"].tolist())
        ):
            query_matrix = _to_unit_matrix(query_batch["vector"], length)
            matches = []
            for subcell, query_idx in _group_rows_by_shard(query_batch).items():
                if subcell in subcells:
                    candidate_idx, candidate_matrix = subcells[subcell]
                    tile = query_matrix[query_idx] @ candidate_matrix.T
                    rows, columns = _find_top_k_candidates(tile, limit, floor)
                    matches.append(
                        (
                            query_idx[rows],
                            candidate_idx[columns],
                            tile[rows, columns].round(_DECIMALS),
                        )
                    )
            if matches:
                rows, columns, similarities = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                ids = {
                    "id": query_batch["id"].to_numpy()[rows],
                    "neighbour_id": candidates["id"].to_numpy()[columns],
                }
                pairs = pd.DataFrame(ids | {"similarity": similarities}, index=rows)
                yield _select_top_pairs(
                    pairs.iloc[np.argsort(columns)], limit, floor, finds_itself
                )


def _assign_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets_col)


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _pair_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbour_id {id_type}, similarity double"


def _collect_vectors(vectors: DataFrame) -> pd.DataFrame:
    return vectors.select("id", "vector", "length").toArrow().to_pandas()


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds up to ``limit`` neighbours with a similarity of at least ``floor``.

    ``recall`` is the target minimum fraction of true neighbours found. Reported similarities are exact. No task
    computes a similarity matrix larger than about ``tile_size`` by ``tile_size`` at a time.
    """

    limit: int = 10
    floor: float = -1.0
    recall: float = 0.92
    cell_size: int = 256
    tile_size: int = 2000
    finds_itself: bool = False

    def run(self, vectors: DataFrame) -> DataFrame:
        """Search rows of ``id, vector`` and return rows of ``id, neighbour_id, similarity, neighbour_rank``.

        Null, all-zero and non-finite vectors are excluded both as queries and as candidates.
        """
        return self._search(self.bundles(vectors))

    def tiles(self, vectors: DataFrame) -> DataFrame:
        """Return the search plan: in each ``tile``, query rows (``asks`` is true) are compared with candidate rows."""
        exploded = self.bundles(vectors).withColumn("piece", F.explode("pieces"))
        exploded = exploded.withColumn("party", F.explode("parties"))
        return exploded.select(
            F.xxhash64("piece", "party").alias("tile"), "id", "vector", "length", "asks"
        )

    def bundles(self, vectors: DataFrame) -> DataFrame:
        """Return rows to shuffle by ``bundle``, with their subcells (``pieces``) and query batches (``parties``)."""
        valid = vectors.where(_is_valid_vector(F.col("vector")))
        # Among parallel vectors, only the first few by id can be neighbours. Hashes sort far faster than arrays.
        scale = F.greatest(F.array_max("vector"), -F.array_min("vector"))
        direction = F.transform(
            "vector",
            lambda value: F.rint(value / F.col("scale") * _DIRECTION_STEPS).cast("int"),
        )
        directions = valid.withColumn("scale", prevent_inlining(scale)).select(
            "id", direction.alias("direction")
        )
        hashed = directions.select(
            "id",
            F.xxhash64("direction").alias("high"),
            F.hash("direction").alias("low"),
        )
        candidate_ids = top_per_key(
            hashed, ["high", "low"], ["id"], self.limit + 1
        ).select("id", "rank")
        ranked = stage(
            valid.join(candidate_ids, "id", "left").withColumn(
                "length", F.array_size("vector")
            )
        )
        return self._bundles(
            ranked.drop("rank"), ranked.where(F.isnotnull("rank")).drop("rank")
        )

    def _matcher(
        self,
    ) -> Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]]:
        return partial(
            _find_top_matches,
            limit=self.limit,
            floor=self.floor,
            finds_itself=self.finds_itself,
            tile_size=self.tile_size,
        )

    def _ranked(self, pairs: DataFrame) -> DataFrame:
        return top_per_key(
            pairs,
            ["id"],
            [F.desc("similarity"), "neighbour_id"],
            self.limit,
            "neighbour_rank",
        )

    def _search(self, bundles: DataFrame) -> DataFrame:
        find_matches = partial(
            _find_bundle_matches,
            limit=self.limit,
            floor=self.floor,
            finds_itself=self.finds_itself,
        )

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from find_matches(pd.concat(batches, ignore_index=True))

        return self._ranked(
            bundles.groupBy("bundle").applyInPandas(search, _pair_schema(bundles))
        )

    def _nearest_cells(
        self, vectors: DataFrame, pivots: DataFrame, count: int, dim: int
    ) -> DataFrame:
        """Return rows of ``id, cell`` for each vector's ``count`` nearest pivots. Shorter vectors are zero-padded."""
        pivot_search = replace(
            self, limit=count, floor=-1.0, recall=0.99, finds_itself=True
        )
        vectors, pivots = (
            df.withColumn("length", F.lit(dim)) for df in (vectors, pivots)
        )
        max_local_pivots = max(
            min(self.tile_size, MAX_IN_MEMORY_VALUES // dim), 2 * MIN_CELLS
        )
        local_pivots = _collect_vectors(pivots.limit(max_local_pivots + 1))
        find_matches = pivot_search._matcher()

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (
                pairs
                for batch in batches
                for pairs in find_matches(batch, local_pivots)
            )

        if len(local_pivots) <= max_local_pivots:
            pairs = vectors.mapInPandas(search, _pair_schema(vectors))
        else:
            pairs = pivot_search._search(pivot_search._bundles(vectors, pivots))
        return pairs.select("id", F.col("neighbour_id").alias("cell"))

    def _cells_to_ask(
        self, sample: pd.DataFrame, indexed: DataFrame, pivots: DataFrame, dim: int
    ) -> int:
        """Estimate the probe count that reaches the target recall on the sample, with a two-standard-error margin."""
        find_matches = self._matcher()
        tile_size = self.tile_size

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (pairs for batch in batches for pairs in find_matches(sample, batch))

        ground_truth = self._ranked(indexed.mapInPandas(search, _pair_schema(indexed)))
        target_cells = ground_truth.join(
            indexed.selectExpr("id AS neighbour_id", "cell"), "neighbour_id"
        )
        target_cells = _collect_vectors(
            target_cells.join(pivots.withColumnRenamed("id", "cell"), "cell")
        )
        query_matrix = _to_unit_matrix(
            sample.set_index("id")["vector"].loc[target_cells["id"]], dim
        )
        thresholds = (query_matrix * _to_unit_matrix(target_cells["vector"], dim)).sum(
            axis=1, keepdims=True
        ) - 10**-_DECIMALS

        def count_nearer_pivots(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                chunks = np.array_split(
                    _to_unit_matrix(batch["vector"], dim), len(batch) // tile_size + 1
                )
                num_nearer = sum(
                    (query_matrix @ chunk.T >= thresholds).sum(axis=1)
                    for chunk in chunks
                )
                yield pd.DataFrame(
                    {"pair": np.arange(len(num_nearer)), "nearer": num_nearer}
                )

        counts = pivots.mapInPandas(count_nearer_pivots, "pair long, nearer long")
        ranks = counts.groupBy("pair").agg(F.sum("nearer").alias("rank"))
        quantile = min(
            self.recall
            + 2 * sqrt(self.recall * (1 - self.recall) / max(len(target_cells), 1)),
            1.0,
        )
        return max(ranks.agg(F.ceil(F.percentile("rank", quantile))).first()[0] or 0, 2)

    def _bundles(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        count, dim = (
            max(value or 0, 1)
            for value in candidates.agg(F.count("*"), F.max("length")).first()
        )
        sample_size = max(min(count // 4, SAMPLED_PAIRS // self.limit), MIN_CELLS)
        sample = _collect_vectors(
            candidates.orderBy(F.xxhash64("id"), "id").limit(sample_size)
        )
        is_pivot = F.pmod(F.xxhash64("id", F.lit(count)), F.lit(count)) < max(
            ceil(count / self.cell_size), MIN_CELLS
        )
        pivots = stage(
            candidates.where(is_pivot | F.col("id").isin(sample["id"][:1].tolist()))
        )

        indexed = stage(
            candidates.join(self._nearest_cells(candidates, pivots, 1, dim), "id")
        )
        probes = self._nearest_cells(
            queries, pivots, self._cells_to_ask(sample, indexed, pivots, dim), dim
        )
        if self.floor <= -1:
            # Move a few vectors to a fallback cell that every query probes, so that each gets enough neighbours.
            is_fallback = F.col("id").isin(sample["id"][: self.limit + 1].tolist())
            indexed = indexed.withColumn("cell", F.when(~is_fallback, F.col("cell")))
            probes = probes.unionByName(queries.select("id"), allowMissingColumns=True)
        return self._packed(probes, queries, indexed, count, dim)

    def _packed(
        self,
        probes: DataFrame,
        queries: DataFrame,
        indexed: DataFrame,
        count: int,
        dim: int,
    ) -> DataFrame:
        """Split large cells into subcells (``pieces``), hash those to shards, and batch shard queries (``parties``).

        A bundle pairs a shard with a block of its query batches. Each side is as large as a task can hold, or smaller
        where that would leave cores idle.
        """
        splits_per_side = ceil(
            sqrt(2 * indexed.sparkSession.sparkContext.defaultParallelism)
        )
        side_size = max(
            min(ceil(count / splits_per_side), BUNDLE_VECTORS, BUNDLE_VALUES // dim),
            self.tile_size,
        )
        probes, indexed = (
            df.withColumn("cell", F.xxhash64("cell")) for df in (probes, indexed)
        )
        cells = stage(
            indexed.groupBy("cell").agg(
                F.ceil(F.count("*") / self.tile_size).alias("shares")
            )
        )

        def assign_shards(df: DataFrame, salt: Column) -> DataFrame:
            salted = (
                df.join(cells, "cell")
                .withColumn("share", salt)
                .withColumn("piece", F.xxhash64("cell", "share"))
            )
            return salted.withColumn(
                "shard", F.pmod("piece", F.lit(ceil(count / side_size)))
            )

        shard_probes = assign_shards(probes, _explode_buckets("shares")).groupBy(
            "id", "shard"
        )
        shard_probes = stage(
            shard_probes.agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        )
        splits = {
            "blocks": F.ceil(F.col("count") / side_size),
            "party_count": F.ceil(F.col("count") / self.tile_size),
        }
        shard_splits = stage(shard_probes.groupBy("shard").count().withColumns(splits))

        batch_id = _assign_bucket("party_count")
        query_rows = shard_probes.join(queries, "id").join(shard_splits, "shard")
        query_rows = query_rows.withColumns(
            {"block": batch_id % F.col("blocks"), "parties": F.array(batch_id)}
        )
        candidate_rows = (
            assign_shards(indexed, _assign_bucket("shares"))
            .join(shard_splits, "shard")
            .withColumn("block", _explode_buckets("blocks"))
        )
        block_batch_ids = F.sequence("block", F.col("party_count") - 1, "blocks")
        candidate_rows = candidate_rows.withColumns(
            {"pieces": F.array("piece"), "parties": block_batch_ids}
        )

        columns = [
            F.xxhash64("shard", "block").alias("bundle"),
            "id",
            "vector",
            "length",
            "pieces",
            "parties",
        ]
        return query_rows.select(*columns, F.lit(True).alias("asks")).union(
            candidate_rows.select(*columns, F.lit(False))
        )
