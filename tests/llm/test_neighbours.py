import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours
from tallyhouse.llm.documents import SCHEMAS
from tallyhouse.llm.neighbours import (
    SIGNATURE_BITS,
    LSHForest,
    ForestSettings,
    find_nearest_neighbours,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_dicts, collect_tuples

IS_QUERY = "vec_id % 50 = 0"


def search(spark, rows, k=5, **settings):
    embeddings_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["embeddings"], rows)
    )
    return find_nearest_neighbours(
        embeddings_df, F.expr(IS_QUERY), k, ForestSettings(**settings)
    )


def generate_vectors(kind, count=6000):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((count, 32)).astype(np.float32)
    if kind == "clustered":
        return vectors / 4 + vectors[rng.integers(200, size=count)]
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    return vectors


def test_candidates_have_longest_common_prefixes():
    vectors = generate_vectors("random", 520).astype(float)
    forest = LSHForest(vectors[:500], ForestSettings(trees=6))
    query_signatures = forest.strings_of(vectors[490:])
    for signatures, candidate_mask in zip(
        query_signatures, forest.candidates(query_signatures, 25), strict=True
    ):
        prefix_lengths = np.array(
            [
                SIGNATURE_BITS - int(min(row_signatures ^ signatures)).bit_length()
                for row_signatures in forest.strings
            ]
        )
        assert (
            candidate_mask == (prefix_lengths >= np.sort(prefix_lengths)[-25])
        ).all()


@pytest.mark.parametrize("kind", ["random", "clustered", "a third are copies"])
def test_recall_and_scores_against_brute_force(spark, side_by_side, kind):
    def check(kind):
        vectors = generate_vectors(kind)
        actual = collect_dicts(
            search(spark, enumerate(vectors.tolist()), shard_rows=1500)
        )
        unit_vectors = vectors.astype(float) / np.linalg.norm(
            vectors.astype(float), axis=1, keepdims=True
        )
        cosines = {
            query: (unit_vectors * unit_vectors[query]).sum(axis=1)
            for query in range(0, len(vectors), 50)
        }
        ground_truth = {
            q: [n for n in np.argsort(-row, kind="stable")[:6] if n != q][:5]
            for q, row in cosines.items()
        }

        assert len(actual) == 5 * len(ground_truth)
        assert all(
            row["score"]
            == pytest.approx(cosines[row["query_id"]][row["vec_id"]], abs=1e-12)
            for row in actual
        )
        assert (
            np.mean([row["vec_id"] in ground_truth[row["query_id"]] for row in actual])
            >= 0.9
        )
        assert np.mean([row["candidates"] for row in actual]) < 1500 * (
            0.03 if kind == "clustered" else 0.5
        )

    side_by_side(check)


def test_prefix_routing_keeps_shuffle_size_near_linear_for_clustered_vectors(
    spark, monkeypatch
):
    def tiles_spy(*args):
        tiles_by_count[count] = original_tiles(*args)
        return tiles_by_count[count]

    tiles_by_count = {}
    original_tiles = neighbours._tiles
    monkeypatch.setattr(neighbours, "_tiles", tiles_spy)
    for count in (2000, 8000):
        rng = np.random.default_rng(1)
        centres = np.tile(rng.normal(size=(count // 10, 32)), (10, 1))
        vectors = (centres + rng.normal(size=centres.shape) / 16).astype(np.float32)
        embeddings_df = make_df(
            spark, SCHEMAS["embeddings"], enumerate(vectors.tolist())
        )
        neighbours_df = find_nearest_neighbours(
            embeddings_df, F.lit(True), 5, ForestSettings(trees=16, shard_rows=250)
        )
        query_ids, neighbour_ids = np.array(
            collect_tuples(neighbours_df, "query_id", "vec_id")
        ).T
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        sixth_best_scores = np.array(
            [np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors]
        )
        assert (
            (unit_vectors[query_ids] * unit_vectors[neighbour_ids]).sum(axis=1)
            >= sixth_best_scores[query_ids] - 1e-6
        ).sum() >= 0.9 * 5 * count
        assert (
            len(set(zip(query_ids, neighbour_ids, strict=True)))
            == len(query_ids)
            == 5 * count
        )
    all_to_all_rows = 2 * 8000 * (8000 // 250)
    assert tiles_by_count[8000].count() < min(
        7 * tiles_by_count[2000].count(), all_to_all_rows / 5
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [3e38, 0.0]),
        (2, [3e38, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (5, [1.0, 0.0, 0.0]),
        (500, [1.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    assert collect_tuples(
        search(spark, rows), "query_id", "rank", "vec_id", "score"
    ) == [
        (0, 1, 2, 1),
        (0, 2, 3, 1),
        (0, 3, 4, -1),
    ]


def test_empty_table(spark):
    assert search(spark, []).collect() == []
