"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest.

The top levels of a few trees define the Spark partitions: a query is routed only to rows that share its hash prefix in
at least one tree. The prefix length and number of trees are tuned on a sample. Clustered vectors allow long prefixes
and near-linear scaling, while random vectors allow no prefix pruning. Rows with the same prefix are hash-partitioned
into bounded-size shards to prevent task skew. Each shard builds its own forest and processes its queries in blocks,
and Spark merges the per-shard top-k results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, split_rows_by_size
from tallyhouse.llm.blocks import build_list_array
from tallyhouse.operators.picks import first_per_key
from tallyhouse.session import configure_session
from tallyhouse.sources.scratch import stage

SIGNATURE_BITS = 32
_MIN_SHARDS = 4
_MAX_ROUTING_TREES = 64
_ROWS_PER_BATCH = 256
_ENTRIES_PER_BATCH = 1 << 21
_TILE_KEYS = ["prefix", "shard", "block"]
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "reach": pa.int64(),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and recall settings. Each shard holds about ``shard_rows`` rows, indexed by ``trees`` trees.

    The candidate count is the smallest that achieves ``recall`` on a sample of ``probes`` rows, whose exact
    neighbours are computed by brute force over all rows. Clustered vectors need few candidates, while random vectors
    need many. Query routing is tuned to the same recall target on the same sample.
    """

    trees: int = 128
    shard_rows: int = 16_384
    recall: float = 0.97
    probes: int = 128
    seed: int = 0


DEFAULT_SETTINGS = ForestSettings()


def _common_prefix_length(xor: np.ndarray) -> np.ndarray:
    """Return the common prefix length of two signatures, given their XOR. It is negative for different trees."""
    return SIGNATURE_BITS - np.frexp(xor)[1]


def _random_hyperplanes(width: int, trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, trees * SIGNATURE_BITS))


def _compute_signatures(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute each vector's signature in each tree, with the tree index in the high bits."""
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    signatures = np.concatenate(
        [np.packbits(batch @ planes > 0, axis=1) for batch in batches]
    ).view(">u4")
    return signatures + (np.arange(signatures.shape[1]) << SIGNATURE_BITS)


class LSHForest:
    """LSH index stored as one sorted signature array. The tree index in the high bits keeps each tree contiguous."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self.size = len(vectors)
        self.trees = settings.trees
        self.planes = _random_hyperplanes(vectors.shape[1], self.trees, settings.seed)
        self.strings = self.strings_of(vectors)
        order = np.argsort(self.strings, axis=None)
        self.sorted, self.rows = self.strings.ravel()[order], order // self.trees

    def strings_of(self, vectors: np.ndarray) -> np.ndarray:
        return _compute_signatures(vectors, self.planes)

    def candidates(self, signatures: np.ndarray, wanted: int) -> np.ndarray:
        """Return a per-query mask of the rows with the longest matching prefixes: at least ``wanted``, if available.

        Each tree is descended to its longest match. All trees are then ascended in sync, one bit at a time, with each
        tree becoming active when the level reaches its match length.
        """
        # Transpose to one row per tree, so all queries search one tree before the next. This improves cache locality.
        mask = np.zeros((len(signatures), self.size), bool)
        counts = np.zeros(len(signatures), int)
        signatures = signatures.T
        low = np.searchsorted(self.sorted, signatures)
        high = low.copy()
        longest = self._longest_beyond(signatures, low, low)
        for level in range(longest.max(), -1, -1):
            active = np.nonzero((longest >= level) & (counts < min(wanted, self.size)))
            suffix_mask = (1 << SIGNATURE_BITS - level) - 1
            new_low = np.searchsorted(self.sorted, signatures[active] & ~suffix_mask)
            new_high = np.searchsorted(
                self.sorted, signatures[active] | suffix_mask, "right"
            )
            for starts, stops in ((new_low, low[active]), (high[active], new_high)):
                counts += self._mark(mask, active[1], starts, stops - starts)
            low[active], high[active] = new_low, new_high
            longest[active] = self._longest_beyond(
                signatures[active], new_low, new_high
            )
        return mask

    def _longest_beyond(
        self, signatures: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each signature's longest prefix match outside ``[low, high)``. Only the adjacent entries need checking."""
        before, after = (
            self.sorted.take(idx, mode="wrap") ^ signatures for idx in (low - 1, high)
        )
        return _common_prefix_length(np.minimum(before, after))

    def _mark(
        self,
        mask: np.ndarray,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Set ``mask`` for the rows in the given sorted-array ranges and return the number of new candidates per query."""
        new_counts = np.zeros(len(mask), int)
        for bounds in split_rows_by_size(
            lengths_to_offsets(lengths), _ENTRIES_PER_BATCH
        ):
            batch = slice(*bounds)
            cells = (
                np.repeat(queries[batch] * self.size, lengths[batch])
                + self.rows[concat_ranges(starts[batch], lengths[batch])]
            )
            cells = np.sort(cells[~mask.ravel()[cells]])
            mask.ravel()[cells] = True
            new_counts += np.bincount(
                cells[np.diff(cells, prepend=-1) > 0] // self.size, minlength=len(mask)
            )
        return new_counts


class _Vectors:
    """The indexed vectors or query vectors of a tile, sorted by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def nearest(
        self, rows: np.ndarray, queries: "_Vectors", query_idx: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` and their cosine similarities. Row-wise sums make duplicates tie exactly."""
        rows = rows[self.ids[rows] != queries.ids[query_idx]]
        scores = (self.values[rows] * queries.values[query_idx]).sum(axis=1) / (
            self.norms[rows] * queries.norms[query_idx]
        )
        top_with_ties = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = top_with_ties[np.argsort(-scores[top_with_ties], kind="stable")[:k]]
        return rows[top_k], scores[top_k]


_Matches = Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]


def _search(
    forest: LSHForest, shard: _Vectors, queries: _Vectors, k: int, wanted: int
) -> _Matches:
    """Yield each query's approximate top ``k``. Here ``reach`` is the number of candidates retrieved for the query."""
    for start in range(0, len(queries.ids), _ROWS_PER_BATCH):
        signatures = forest.strings_of(queries.values[start : start + _ROWS_PER_BATCH])
        for query_idx, mask in enumerate(forest.candidates(signatures, wanted), start):
            rows, scores = shard.nearest(
                candidates := np.flatnonzero(mask), queries, query_idx, k
            )
            yield query_idx, rows, scores, np.full(len(rows), len(candidates))


def _probe_exact_neighbours(
    forest: LSHForest, shard: _Vectors, queries: _Vectors, k: int
) -> _Matches:
    """Yield each query's exact top ``k``. Here ``reach`` is the candidate count needed to retrieve each neighbour."""
    for query_idx, signatures in enumerate(forest.strings_of(queries.values)):
        rows, scores = shard.nearest(np.arange(forest.size), queries, query_idx, k)
        prefix_lengths = _common_prefix_length(
            (forest.strings ^ signatures).min(axis=1)
        )
        yield query_idx, rows, scores, (
            prefix_lengths > prefix_lengths[rows, None]
        ).sum(axis=1) + 1


def _compute_routing_signatures(
    embeddings: pa.ListArray, trees: int, seed: int
) -> np.ndarray:
    """Hash vectors of any dimension with the first ``trees`` routing trees, which are separate from the shards' trees."""
    widths = embeddings.value_lengths().to_numpy()
    signatures = np.empty((len(embeddings), trees), np.int64)
    for width in np.unique(widths):
        vectors = (
            embeddings.filter(widths == width)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, width)
        )
        planes = _random_hyperplanes(width, _MAX_ROUTING_TREES, seed + 1)[
            :, : trees * SIGNATURE_BITS
        ]
        signatures[widths == width] = _compute_signatures(vectors, planes)
    return signatures


@dataclass(frozen=True)
class Routing:
    """Routes a query to rows sharing its first ``bits`` in any of the first ``trees``, or to all rows if ``bits`` is 0."""

    trees: int = 1
    bits: int = 0

    @classmethod
    def cheapest(
        cls, true_pairs: pa.Table, rows: int, queries: int, settings: ForestSettings
    ) -> "Routing":
        """Choose the routing that shuffles the fewest rows while meeting the recall target.

        Recall is measured on the ground-truth ``(query, embedding)`` pairs in ``true_pairs``.
        """
        query_signatures, neighbour_signatures = (
            _compute_routing_signatures(
                true_pairs[side].combine_chunks(), _MAX_ROUTING_TREES, settings.seed
            )
            for side in ("query", "embedding")
        )
        longest = np.maximum.accumulate(
            _common_prefix_length(query_signatures ^ neighbour_signatures), axis=1
        )

        def estimate_shuffle_rows(routing: Routing) -> int:
            num_blocks, num_shards = (
                -(-count // (settings.shard_rows << routing.bits))
                for count in (queries, rows)
            )
            return routing.trees * (rows * num_blocks + queries * num_shards)

        choices = [cls()]
        for bits in range(
            1, min((rows // settings.shard_rows).bit_length() + 1, SIGNATURE_BITS) + 1
        ):
            feasible = np.flatnonzero(
                (longest >= bits).sum(axis=0) >= max(settings.recall * len(longest), 1)
            )
            choices += [cls(int(last_tree) + 1, bits) for last_tree in feasible[:1]]
        return min(choices, key=estimate_shuffle_rows)

    def with_prefixes(self, rows: DataFrame, seed: int) -> DataFrame:
        """Explode each row into one row per routing tree, with its ``prefix`` in that tree."""

        @F.arrow_udf("array<bigint>")
        def compute_prefixes(embeddings: pa.Array) -> pa.Array:
            return build_list_array(
                _compute_routing_signatures(embeddings, self.trees, seed)
                >> SIGNATURE_BITS - self.bits
            )

        return rows.withColumn(
            "prefix",
            F.explode(compute_prefixes("embedding")) if self.bits else F.lit(0),
        )


def _tiles(
    vectors: DataFrame, queries: DataFrame, routing: Routing, settings: ForestSettings
) -> DataFrame:
    """Pair every vector shard with every query block of the same prefix, and repartition so each tile gets its own task."""
    combined = vectors.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True))
    )
    routed = routing.with_prefixes(combined, settings.seed)
    is_query = F.col("asks")
    num_shards, num_blocks = (
        F.ceil(F.count_if(side) / settings.shard_rows) for side in (~is_query, is_query)
    )
    size_exprs = F.greatest(num_shards, F.lit(_MIN_SHARDS >> routing.bits)).alias(
        "shards"
    ), num_blocks.alias("blocks")
    grid_sizes = stage(
        routed.groupBy("prefix").agg(*size_exprs).where("shards * blocks > 0")
    )

    bucket_id = F.expr("pmod(hash(vec_id), if(asks, blocks, shards)) AS own")
    replica_id = F.expr("explode(sequence(0, if(asks, shards, blocks) - 1)) AS other")
    tile_columns = {
        "shard": F.expr("if(asks, other, own)"),
        "block": F.expr("if(asks, own, other)"),
    }
    tiles = (
        routed.join(grid_sizes, "prefix")
        .select("*", bucket_id, replica_id)
        .withColumns(tile_columns)
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = 2 * (
        grid_sizes.agg(F.sum(F.expr("shards * blocks"))).first()[0] or 1
    )
    return tiles.select(*_TILE_KEYS, "vec_id", "embedding", "asks").repartition(
        num_partitions, *_TILE_KEYS
    )


def _search_tiles(
    tiles: DataFrame,
    k: int,
    settings: ForestSettings,
    search_fn: Callable[..., _Matches],
) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        shard_rows = tile.filter(pc.invert(tile["asks"]))
        query_rows = tile.filter(tile["asks"])
        if not len(shard_rows) or not len(query_rows):
            return _MATCH_SCHEMA.empty_table()
        shard = _Vectors(shard_rows)
        block = _Vectors(query_rows)
        query_indices, rows, scores, candidate_counts = zip(
            *search_fn(LSHForest(shard.values, settings), shard, block, k), strict=True
        )
        query_ids = np.repeat(
            block.ids[list(query_indices)], [len(neighbours) for neighbours in rows]
        )
        return pa.table(
            [
                query_ids,
                shard.ids[np.concatenate(rows)],
                *map(np.concatenate, (scores, candidate_counts)),
            ],
            _MATCH_SCHEMA,
        )

    grouped = tiles.withColumn("width", F.size("embedding")).groupBy(
        *_TILE_KEYS, "width"
    )
    matches = grouped.applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    # A pair found under several prefixes gets a single rank. Ranking before deduplicating enables map-side top-k pruning.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = matches.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k.groupBy("query_id", "rank", "vec_id", "score").agg(
        F.min("reach").alias("reach")
    )


def _prepare_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query")
    )
    df = df.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return first_per_key(df, ["vec_id"], ["embedding", F.desc("is_query")])


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``(vec_id, embedding)`` row that matches ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the double-precision cosine similarity as ``score``, and
    the number of ``candidates`` retrieved for the query in that neighbour's shard. Self-matches are excluded and ties
    go to the smaller id. If a query has fewer than ``k`` other rows to match, all of them are returned.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Rows are deduplicated by id, keeping the smallest vector. Vectors of different dimensions are never
    compared. Other columns are only used to evaluate ``is_query``. Empty input returns no rows.
    """
    configure_session(embeddings.sparkSession)
    vectors = stage(_prepare_embeddings(embeddings, is_query))
    sample = stage(
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.probes)
    )
    queries = vectors.where("is_query")

    def find_sample_neighbours(routing: Routing) -> DataFrame:
        return _search_tiles(
            _tiles(vectors, sample, routing, settings),
            k,
            settings,
            _probe_exact_neighbours,
        )

    ground_truth = stage(find_sample_neighbours(Routing()))
    sample_queries = sample.selectExpr("vec_id AS query_id", "embedding AS query")
    true_pairs = ground_truth.join(sample_queries, "query_id").join(vectors, "vec_id")
    counts = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    routing = Routing.cheapest(
        true_pairs.select("query", "embedding").toArrow(), *counts, settings
    )
    sample_matches = find_sample_neighbours(routing) if routing.bits else ground_truth
    min_candidates = (
        sample_matches.agg(F.ceil(F.percentile("reach", settings.recall))).first()[0]
        or 0
    )

    search_fn = partial(_search, wanted=max(min_candidates, k + 1))
    neighbours = _search_tiles(
        _tiles(vectors, queries, routing, settings), k, settings, search_fn
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", "score", F.col("reach").alias("candidates")
    )
