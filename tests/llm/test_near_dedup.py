from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import near_dedup
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.crowds import split_skewed_group
from tallyhouse.llm.near_dedup import (
    NearDedupRule,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.operators.components import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    words,
)
from tests.support import make_df, collect_tuples


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def brute_force_classes(texts):
    tokenized = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, label, labels.count(label), n == label) for n, label in enumerate(labels)
    ]


def generate_edge_case_corpus():
    """Generate a near-threshold cluster, a transitive chain, shared boilerplate, repeats, and a pair at exactly 0.8."""
    rng = Random(1)
    base_words = words(1, 120)
    chain_words = words(2, 200)
    texts = []
    for variant in range(50):
        edit_positions = rng.sample(range(120), rng.randrange(5))
        texts.append(
            " ".join(
                f"w{variant % 25}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 10 + 2 * n)}"
        for n in range(20)
    ]
    texts += [" ".join(words(4, 10) * repeats) for repeats in (2, 10, 11, 40)]
    texts += [" ".join(words(5, 44)[:count]) for count in (44, 36)] + [
        " ".join(words(6, 44)[:n]) for n in (44, 35)
    ]
    texts += [
        "Too short",
        "too  SHORT",
        "too",
        generate_text(7),
        generate_text(7).upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([1, 2, 3, 50], [4, 2, 1, 37]),
        ([3], [7]),
        ([10**6, 5], [700_001, 9]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    def make_signatures(weights):
        nonzero_indices = np.flatnonzero(weights)
        elements = mix64(
            (np.arange(300)[:, None] * 1000 + nonzero_indices + 1).astype(np.uint64)
        ).ravel()
        return compute_signatures(
            elements,
            np.tile(np.array(weights)[nonzero_indices], 300),
            np.arange(301) * len(nonzero_indices),
            128,
        )

    match_rates = (make_signatures(first) == make_signatures(second)).mean(axis=1)
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(jaccard * (1 - jaccard) / 128), rel=0.2
    )


@pytest.mark.parametrize("chunk_rows", [1024, 4])
def test_classes_match_brute_force_regardless_of_chunk_size(
    spark, side_by_side, chunk_rows
):
    def check(chunk_rows):
        texts = generate_edge_case_corpus()
        classes_df = near_duplicate_classes(
            make_documents_df(spark, enumerate(texts)),
            NearDedupRule(chunk_rows=chunk_rows),
        )
        assert collect_tuples(classes_df) == brute_force_classes(texts)

    side_by_side(check)


def test_templated_pages_scale_near_linearly_without_missing_duplicates(
    spark, monkeypatch
):
    def roots_spy(tiles_df, rule):
        pair_counts_df = tiles_df.groupBy("tile").agg(
            (F.count_if("probe") * F.count_if("target")).alias("pairs")
        )
        comparisons[num_pages] += pair_counts_df.agg(F.sum("pairs")).first()[0] or 0
        return original_roots(tiles_df, rule)

    comparisons = Counter()
    original_roots = near_dedup._roots
    template = np.array([f"w{n}" for n in range(200)], object)
    monkeypatch.setattr(near_dedup, "_roots", roots_spy)
    for num_pages in (1000, 4000):
        # Synthetic pages have eight slots of thirty values each. Matching in four slots gives a similarity of 176 / 216.
        slots, pages = np.random.default_rng(1).integers(
            30, size=(num_pages, 8)
        ), np.tile(template, (num_pages, 1))
        pages[:, 12::24] = slots.astype(str)
        classes_df = near_duplicate_classes(
            make_documents_df(spark, enumerate(map(" ".join, pages)))
        )
        edges = np.nonzero(
            sum((slot[:, None] == slot).astype(np.int8) for slot in slots.T) >= 4
        )
        assert collect_tuples(classes_df, "doc_id", "class_id") == list(
            enumerate(find_component_roots(*edges, num_pages))
        )
    assert comparisons[4000] < 6 * comparisons[1000], comparisons


def test_splitting_skewed_group_with_varying_set_sizes_covers_all_similar_pairs(spark):
    rng = Random(1)
    values = [
        [100 * value + n for n in range(rng.randint(2, 9))] for value in range(45)
    ]
    slots = [values[slot::5] for slot in range(5)]
    shingle_sets = [
        {
            *range(-60, 0),
            *(
                shingle
                for slot in rng.sample(slots, rng.randint(3, 5))
                for shingle in rng.choice(slot)
            ),
        }
        for _ in range(500)
    ]
    rows = [
        (node, node // 2, list(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    split = split_skewed_group(
        make_df(spark, "node bigint, component bigint, shingles array<bigint>", rows),
        0.8,
        10**9,
        few=1,
    )

    def is_similar(a, b):
        return 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        )

    confirmed_edges = collect_tuples(split.links)
    groups = [{} for _ in shingle_sets]
    for group, node, is_probe in collect_tuples(split.members):
        groups[node][group] = is_probe
    assert confirmed_edges and all(is_similar(*pair) for pair in confirmed_edges)
    roots = find_component_roots(*np.array(confirmed_edges).T, len(shingle_sets))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if a // 2 != b // 2 and is_similar(a, b) and roots[a] != roots[b]:
            assert any(
                groups[a][group] or groups[b][group]
                for group in groups[a].keys() & groups[b].keys()
            )


def test_breaks_id_and_text_ties_by_remaining_columns(spark):
    corpus_df = make_df(
        spark,
        "doc_id bigint, text string, source string",
        [(1, generate_text(1), source) for source in "bac"],
    )
    assert collect_tuples(drop_near_duplicates(corpus_df), "source") == [("a",)]


def test_handles_edge_case_rows(spark):
    long_near_duplicate = (9010, generate_text(9005, 60_000) + " and one more")
    empty_docs = [
        (None, None, 4, True),
        (9001, None, 4, False),
        (9002, None, 4, False),
        (9003, None, 4, False),
    ]
    singletons = [
        (None, None, 1, True),
        (9004, 9004, 1, True),
        (9006, 9006, 1, True),
        (9007, 9007, 1, True),
    ]
    pairs = [
        (9005, 9005, 2, True),
        (9010, 9005, 2, False),
        (9007, 9007, 2, True),
        (9007, 9007, 2, True),
    ]
    assert collect_tuples(
        near_duplicate_classes(
            make_documents_df(spark, [*EDGE_CASE_ROWS, long_near_duplicate])
        )
    ) == sort_rows(empty_docs + singletons + pairs)


@pytest.mark.parametrize("ids", [(), (3, 1, 1, 2)])
def test_filter_keeps_one_row_per_class_and_preserves_columns(spark, side_by_side, ids):
    def check(ids):
        corpus_df = make_documents_df(
            spark, [(n, f"{generate_text(1)} {n}") for n in ids]
        )
        assert drop_near_duplicates(corpus_df).collect() == corpus_df.filter(
            "doc_id = 1"
        ).take(1)

    side_by_side(check)
