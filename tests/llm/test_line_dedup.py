from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import line_dedup
from tallyhouse.llm.edit_distance import bounded_edit_distances
from tallyhouse.llm.line_dedup import (
    LineDedupRule,
    dedup_lines,
    drop_repeated_lines,
    find_similar_lines,
)
from tallyhouse.llm.words import to_code_points
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.support import collect_tuples


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀", "a"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def generate_near_duplicate_lines():
    """Generate groups of similar lines: edited copies, a numbered template, and lines at each length threshold."""
    rng = Random(1)
    base_lines = [
        generate_text(1, 5),
        generate_text(2, 6),
        "ab" * 11,
        generate_text(3, 9)[:20],
        generate_text(4, 9)[:10],
        "ababa",
    ]
    lines = [
        apply_random_edits(base, rng.randrange(5), rng).strip()
        for base in base_lines
        for _ in range(22)
    ]
    lines += [f"Page {rng.randrange(10**5)} of the archive" for _ in range(40)]
    rng.shuffle(lines)
    return [line or "x" for line in lines]


def find_near_duplicate_pairs(lines, rule):
    candidates = (
        (a, b)
        for a, b in combinations(dict.fromkeys(lines), 2)
        if abs(len(a) - len(b)) <= rule.max_edits
    )
    pairs = ((b, a, levenshtein(a, b)) for a, b in candidates)
    return [
        (b, a, distance)
        for b, a, distance in pairs
        if distance <= min(rule.max_edits, len(a) // 10, len(b) // 10)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab😀", max_size=9), min_size=1, max_size=8), st.integers(0, 4))
def test_banded_distance_is_exact_up_to_its_bound(texts, bound):
    left, right = (indices.ravel() for indices in np.indices((len(texts), len(texts))))
    distances = bounded_edit_distances(
        *to_code_points(pa.array(texts)), left, right, bound
    )
    expected = [
        min(levenshtein(texts[a], texts[b]), bound + 1)
        for a, b in zip(left, right, strict=True)
    ]
    assert np.minimum(distances, bound + 1).tolist() == expected


RULES = [
    LineDedupRule(),
    LineDedupRule(chunk_rows=4),
    LineDedupRule(max_edits=3, chunk_rows=30),
    LineDedupRule(chunk_rows=4, keys_per_visit=100),
    LineDedupRule(max_edits=3, chunk_rows=2, keys_per_visit=10**6),
]


@pytest.mark.parametrize("rule", RULES)
def test_similarity_join_matches_brute_force(spark, side_by_side, rule):
    def check(rule):
        lines = generate_near_duplicate_lines()
        assert collect_tuples(
            find_similar_lines(make_documents_df(spark, enumerate(lines)), rule)
        ) == sorted(find_near_duplicate_pairs(lines, rule))

    side_by_side(check)


@pytest.mark.parametrize("rule", RULES)
def test_drops_only_exact_and_near_duplicates_of_earlier_lines(
    spark, side_by_side, rule
):
    def check(rule):
        lines = generate_near_duplicate_lines()
        near_duplicates = {
            later for later, _, _ in find_near_duplicate_pairs(lines, rule)
        }
        keep_mask = [
            line not in near_duplicates and line not in lines[:i]
            for i, line in enumerate(lines)
        ]
        doc_offsets = range(0, len(lines), 4)
        result_df = dedup_lines(
            make_documents_df(
                spark, [(n, "\n".join(lines[n : n + 4])) for n in doc_offsets]
            ),
            rule,
        )
        expected = [
            (n, "\n".join(lines[i] for i in range(n, n + 4) if keep_mask[i]))
            for n in doc_offsets
        ]
        assert collect_tuples(result_df, "doc_id", "text") == expected

    side_by_side(check)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_map_tiles = line_dedup.map_tiles

    def map_tiles_spy(tiles_df, *args):
        comparison_counts.extend(
            size**2
            for (size,) in collect_tuples(tiles_df.groupBy("tile").count(), "count")
        )
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", map_tiles_spy)
    rng = Random(2)
    lines = [f"Your ticket is {rng.randrange(10**11, 10**12)}" for _ in range(1000)]
    corpus_df = make_documents_df(spark, enumerate([*lines, lines[0] + "!"]))
    pairs = collect_tuples(
        find_similar_lines(corpus_df, LineDedupRule(chunk_rows=4, keys_per_visit=200))
    )
    assert (lines[0] + "!", lines[0], 1) in pairs
    assert all(
        levenshtein(line, earlier) == distance for line, earlier, distance in pairs
    )
    assert sum(comparison_counts) < 20 * len(lines)


def test_handles_edge_case_rows_blank_lines_and_short_lines(spark):
    line = generate_text(1, 8)
    long_line = generate_text(2, 3000)
    rows = [
        (None, "Yes."),
        (1, f"{line}\n\nYes.\nYet.\n{long_line}"),
        (2, f"  {line}\r\n\n{line}!\nown\n!{long_line[:-1]}"),
    ]
    result_df = dedup_lines(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    assert collect_tuples(
        result_df, "doc_id", "text", "exact_copies", "near_copies"
    ) == sort_rows(
        [
            (None, "Yes.", [], []),
            (1, f"{line}\n\nYet.\n{long_line}", [2], []),
            (2, "\nown", [0], [2, 4]),
            *((doc_id, text, [], []) for doc_id, text in EDGE_CASE_ROWS),
        ]
    )


def test_short_lines_have_lower_edit_distance_threshold(spark):
    lines = [
        "All rights reserved.",
        "All rights reserved..",
        "All rights reserved",
        "Read more >",
        "Read more >>",
    ]
    lines += ["Read less >", "Page 1", "Page 2"]
    assert collect_tuples(
        dedup_lines(make_documents_df(spark, [(1, "\n".join(lines))])), "near_copies"
    ) == [([1, 2, 4],)]


def test_filter_preserves_columns_and_drops_only_emptied_documents(spark):
    corpus_df = make_documents_df(
        spark, [(1, "one"), (2, "one\n"), (3, "one\ntwo"), (4, ""), (5, None)]
    )
    deduped_df = drop_repeated_lines(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert collect_tuples(deduped_df, "doc_id", "text", "row") == [
        (1, "one", "row"),
        (3, "two", "row"),
        (4, "", "row"),
        (5, None, "row"),
    ]


def test_filter_drops_mostly_duplicated_documents(spark):
    lines = [generate_text(n, 30).replace(" ", "")[:50] for n in range(20)]
    doc_lines = [
        lines[:10],
        lines[:9] + lines[10:11],
        lines[:8] + lines[11:13],
        lines[:7] + lines[13:16],
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, enumerate(map("\n".join, doc_lines)))
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (0, "\n".join(lines[:10])),
        (3, "\n".join(lines[13:16])),
    ]


def test_deduplicates_document_with_many_lines(spark):
    lines = [str(number) for number in range(50_000)]
    assert collect_tuples(
        drop_repeated_lines(make_documents_df(spark, [(1, "\n".join(lines * 2))])),
        "text",
    ) == [("\n".join(lines),)]


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
