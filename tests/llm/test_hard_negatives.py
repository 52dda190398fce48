import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import hard_negatives
from tallyhouse.llm.hard_negatives import MiningRule, mine_hard_negatives
from tallyhouse.llm.packed_products import PackedCandidates, score_bound
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )


def generate_skewed_rows(count):
    """Generate coarsely quantized vectors to force score ties. A third are duplicates, and about half share a label."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (count, 6)) / 8
    vectors[::3] = vectors[0]
    return [
        (n, vectors[n].tolist(), max(int(rng.integers(-4, 5)), 0)) for n in range(count)
    ]


def brute_force_triplets(rows, anchors, rule):
    vectors = {
        n: ([math.floor(rule.scale * x) for x in vector], label)
        for n, vector, label in rows
    }
    triplets = []
    for anchor in anchors:
        anchor_vector, anchor_label = vectors[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, other, strict=False))
            for n, (other, _) in vectors.items()
        }
        ranked = sorted(
            (n for n in scores if n != anchor),
            key=lambda n, scores=scores: (-scores[n], n),
        )
        for positive in [n for n in ranked if vectors[n][1] == anchor_label][
            : rule.positives
        ]:
            low, high = (
                rule.lowest_percent * scores[positive],
                rule.highest_percent * scores[positive],
            )
            negatives = [
                n
                for n in ranked
                if vectors[n][1] != anchor_label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negatives[: rule.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@settings(deadline=None, database=None)
@given(st.integers(0, 29), st.integers(0, 9), st.integers(1, 70), st.integers(0, 1000))
def test_packed_products_are_exact(bits, dimensions, count, seed):
    vectors = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits, (count, dimensions), endpoint=True
    )
    anchors = np.vstack((vectors[:3], -vectors[:3]))
    assert (
        PackedCandidates(vectors, score_bound(anchors, vectors)).scores(anchors)
        == anchors @ vectors.T
    ).all()


def test_packs_three_unit_vectors_per_word():
    vectors = np.random.default_rng(2).standard_normal((300, 768))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    assert PackedCandidates(vectors, score_bound(vectors, vectors)).words.shape == (
        100,
        768,
    )


@pytest.mark.parametrize(
    "rule",
    [MiningRule(), MiningRule(tile_cells=150), MiningRule(2, 7, 0, 100, scale=10**9)],
)
def test_triplets_match_brute_force(spark, side_by_side, rule):
    def check(rule):
        rows = generate_skewed_rows(300)
        triplets = collect_tuples(
            mine_hard_negatives(
                make_embeddings_df(spark, rows), F.col("vec_id") % 5 == 0, rule
            )
        )
        assert len(triplets) > 500 and triplets == brute_force_triplets(
            rows, range(0, 300, 5), rule
        )

    side_by_side(check)


def test_tile_size_is_bounded_under_label_and_vector_skew(spark, monkeypatch):
    original_search = hard_negatives._search_tile
    max_tile_rows = 2 * 2 * 700 // 7

    def search_with_size_limit(tile, selector):
        if len(tile) > max_tile_rows:
            raise MemoryError(len(tile))
        return original_search(tile, selector)

    monkeypatch.setattr(hard_negatives, "_search_tile", search_with_size_limit)
    assert mine_hard_negatives(
        make_embeddings_df(spark, generate_skewed_rows(1200)),
        F.lit(True),
        MiningRule(tile_cells=700),
    ).count()


def test_deduplicates_vectors_before_search_without_losing_triplets(spark, monkeypatch):
    original_search = hard_negatives._search_tile
    base_rows = generate_skewed_rows(60)

    def search_with_size_limit(tile, selector):
        if len(tile) > 2 * len(base_rows):
            raise MemoryError(len(tile))
        return original_search(tile, selector)

    monkeypatch.setattr(hard_negatives, "_search_tile", search_with_size_limit)
    rows = base_rows + [(n, [0.5, 0.25 * (n % 3), 0.0], n % 3) for n in range(60, 3000)]
    triplets = collect_tuples(
        mine_hard_negatives(make_embeddings_df(spark, rows), F.col("vec_id") % 31 == 0)
    )
    assert len(triplets) > 400 and triplets == brute_force_triplets(
        rows, range(0, 3000, 31), MiningRule()
    )


def test_handles_score_band_boundaries_ties_and_edge_case_rows(spark):
    candidates = [
        (1, 100, 0),
        (2, 96, 1),
        (3, 95, 1),
        (4, 50, 2),
        (5, 50, 1),
        (6, 49, 1),
        (7, 0, 0),
        (9, -4, 0),
    ]
    rows = [
        (0, [1.0, 0.0], 0),
        *((n, [float(score), 9.0], label) for n, score, label in candidates),
        (8, [], 1),
    ]
    rows += [
        (3, [95.0, 9.0], 1),
        (3, [99.0, 9.0], 1),
        (10, [-3.0], 1),
        (None, [90.0], 1),
        (11, [90.0], None),
    ]
    rows += [
        (12, None, 1),
        (13, [90.0, None], 1),
        (14, [90.0, math.nan], 1),
        (15, [90.0, math.inf], 1),
    ]
    rows += [(16, [90.0, 1e300], 1), (20, [1.0, 1.0], 7)]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 20 == 0, MiningRule(scale=1)
    )
    assert collect_tuples(triplets_df) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (0, 1, 3, 5, 100, 50),
        (0, 7, 1, 8, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_returns_no_triplets_without_rows_anchors_or_negatives(
    spark, side_by_side, rows
):
    def check(rows):
        assert (
            collect_tuples(
                mine_hard_negatives(
                    make_embeddings_df(spark, rows), F.col("vec_id") == 0
                )
            )
            == []
        )

    side_by_side(check)
