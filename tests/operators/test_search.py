"""Check graph and similarity searches against brute force, using small task sizes to exercise all splitting logic."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.trigram_search import iter_search_rounds, find_similar_entries
from tallyhouse.operators.vector_search import NeighbourSearch
from tests.brute_force import find_exact_neighbours
from tests.support import make_df, get_physical_plan, collect_tuples


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [f"chain-{n:03d}" for n in range(150)]
    star = [f"star-{n}" for n in range(100)]
    edges = [
        *pairwise(chain),
        *((star[50], leaf) for leaf in star),
        ("a", "b"),
        ("b", "ü"),
        ("ü", "a"),
        ("a", "b"),
    ]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(
            make_df(spark, "a string, b string", edges), edges_per_task=60
        )
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [{"a", "b", "ü"}, set(star), set(chain)]


def brute_force_top_matches(texts, entries, limit):
    trigrams = {
        text: {f" {text} "[start : start + 3] for start in range(len(text))}
        for text in (*texts, *entries)
    }

    def rank_matches(text):
        cosines = (
            len(trigrams[text] & trigrams[entry])
            / (len(trigrams[text]) * len(trigrams[entry])) ** 0.5
            for entry in entries
        )
        top_k = sorted(
            (-round(cosine, 9), entry)
            for cosine, entry in zip(cosines, entries, strict=True)
        )[:limit]
        return [
            (text, rank, entry)
            for rank, (neg_cosine, entry) in enumerate(top_k, start=1)
            if -neg_cosine >= 0.35
        ]

    return sorted(match for text in texts for match in rank_matches(text))


def make_texts_df(spark, texts):
    return make_df(spark, "text string", [(text,) for text in texts])


def test_trigram_search_is_exact_without_python_udfs_or_cross_joins(spark):
    rng = random.Random(1)
    names = sorted(
        {
            " ".join(
                rng.choices(["tap", "swap", "taps", "cut", "🌱"], k=rng.randint(1, 4))
            )
            for _ in range(150)
        }
    )
    texts = [*names[::3], "zzz", "cutlery", "tap dance lesson"]
    entries = names[1::3] + names[2::3]
    matches = find_similar_entries(
        make_texts_df(spark, texts), make_texts_df(spark, entries), limit=3, floor=0.35
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches)
    )
    assert collect_tuples(matches, "text", "rank", "match") == brute_force_top_matches(
        texts, entries, 3
    )


def test_trigram_search_prunes_candidates_when_all_names_share_a_phrase(spark):
    rng = random.Random(1)
    prefixes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(300)
    ]
    entries = [f"{prefix} service call {i}" for prefix in prefixes for i in range(5)]
    texts = [*(f"big {prefix} service call" for prefix in prefixes), "service call"]
    rounds = list(
        iter_search_rounds(
            make_texts_df(spark, texts),
            make_texts_df(spark, entries),
            limit=3,
            floor=0.35,
        )
    )
    matches = sorted(
        match
        for search_round in rounds
        for match in collect_tuples(search_round.matches, "text", "rank", "match")
    )
    assert matches == brute_force_top_matches(texts, entries, 3)
    assert sum(search_round.candidates.count() for search_round in rounds) < 0.02 * len(
        texts
    ) * len(entries)


def search(spark, vectors, **settings):
    neighbours = NeighbourSearch(**settings).run(
        make_df(spark, "id bigint, vector array<double>", vectors.items())
    )
    return {
        (query_id, neighbour_id): similarity
        for query_id, neighbour_id, similarity, _ in collect_tuples(neighbours)
    }


def count_comparisons(spark, vectors, **settings):
    tiles = NeighbourSearch(**settings).tiles(
        make_df(spark, "id bigint, vector array<double>", vectors.items())
    )
    pairs_per_tile = [
        n_pairs
        for (n_pairs,) in tiles.groupBy("tile")
        .agg(F.expr("count_if(asks) * count_if(NOT asks)"))
        .drop("tile")
        .collect()
    ]
    assert len(pairs_per_tile) > 10
    return sum(pairs_per_tile)


def generate_vectors(count, dim=64, clustered=False):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dim))
    return dict(
        enumerate(
            (
                vectors / 8 + vectors[rng.integers(count // 40, size=count)]
                if clustered
                else vectors
            ).tolist()
        )
    )


SEARCH_CASES = {
    "few": (500, 64, {"floor": 0.35}),
    "more": (2000, 64, {"floor": 0.35}),
    "many": (8000, 64, {"floor": 0.35}),
    "two levels of pivots": (
        2500,
        6,
        {"floor": -1.0, "cell_size": 10, "tile_size": 50},
    ),
}


@pytest.mark.parametrize("case", SEARCH_CASES)
def test_indexed_search_meets_recall_target_with_exact_similarities(
    spark, side_by_side, case
):
    def check(case):
        count, dim, settings = SEARCH_CASES[case]
        vectors = generate_vectors(count, dim)
        actual = search(spark, vectors, **settings)
        expected = find_exact_neighbours(vectors, 10, settings["floor"])
        common_pairs = actual.keys() & expected.keys()
        assert len(common_pairs) >= 0.9 * len(expected)
        assert all(abs(actual[pair] - expected[pair]) < 1e-9 for pair in common_pairs)
        assert settings["floor"] > 0 or len(actual) == len(expected)

    side_by_side(check)


def test_random_vectors_need_fewer_comparisons_than_brute_force(spark):
    assert count_comparisons(spark, generate_vectors(2000), floor=0.35) < 0.85 * 2000**2


def test_comparisons_grow_almost_linearly_on_clustered_vectors(spark):
    small_cost, large_cost = (
        count_comparisons(spark, generate_vectors(count, 16, clustered=True))
        for count in (8000, 32_000)
    )
    assert large_cost < 6 * small_cost and large_cost < 0.03 * 32_000**2


def test_search_handles_duplicate_invalid_and_mixed_dimension_vectors(spark):
    valid_vectors = {vec_id: [1.0, 2.0] for vec_id in range(300)} | {
        300: [1.0, 1.9],
        301: [1.0, 2.0, 0.0],
        302: [2.0, 2.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    actual = search(
        spark,
        valid_vectors | dict(enumerate(invalid_vectors, start=400)),
        limit=3,
        tile_size=50,
    )
    assert actual == pytest.approx(find_exact_neighbours(valid_vectors, 3, -1.0))


@pytest.mark.parametrize("noise", [0, 1e-4])
def test_tile_sizes_stay_bounded_for_parallel_and_near_parallel_vectors(
    spark, side_by_side, noise
):
    def check(noise):
        rng = np.random.default_rng(1)
        vectors = (
            rng.normal(size=16) + noise * rng.normal(size=(3000, 16))
        ) * rng.uniform(1, 99, size=(3000, 1))
        df = make_df(spark, "id int, vector array<float>", enumerate(vectors.tolist()))
        tiles = NeighbourSearch(tile_size=50).tiles(df).groupBy("tile")
        tile_shapes = np.array(
            tiles.agg(F.count_if("asks"), F.expr("count_if(NOT asks)"))
            .drop("tile")
            .collect()
        )
        assert tile_shapes.max() < 100
        assert noise or tile_shapes.prod(axis=1).sum() < 0.05 * 3000**2

    side_by_side(check)


def test_query_vector_is_shuffled_once_per_bundle_of_probed_cells(spark):
    df = make_df(
        spark, "id bigint, vector array<double>", generate_vectors(1000).items()
    )
    bundles = NeighbourSearch(floor=0.35, cell_size=8).bundles(df)
    [(n_shuffled_rows, n_assignments)] = collect_tuples(
        bundles.agg(F.count("*"), F.sum(F.size("pieces")))
    )
    assert n_shuffled_rows == 2 * 1000 and n_assignments > 20 * 1000
