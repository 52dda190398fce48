import re
from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tallyhouse.llm.documents import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_dicts, collect_tuples

# Rules under which none, some and all of the seeds exceed max_contexts.
RULES = [OverlapRule(), OverlapRule(max_contexts=1), OverlapRule(max_contexts=0)]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))


def replace_words(passage, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(passage)
    )


def brute_force_overlap(text, item):
    """Return the first and last matching word positions across all qualifying aligned windows, or None.

    A window qualifies if at least 11 of its 13 words match. Shorter items require fewer matches.
    """
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    positions = set()
    min_matches = [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10, 11][
        min(len(item_words), 13)
    ]
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            n + offset
            for n, word in enumerate(item_words)
            if 0 <= n + offset < len(doc_words) and doc_words[n + offset] == word
        ]
        for start in matches:
            if (
                len(window := [pos for pos in matches if start <= pos < start + 13])
                >= min_matches
            ):
                positions.update(window)
    return (
        {"first_word": min(positions), "last_word": max(positions)}
        if positions
        else None
    )


@pytest.mark.parametrize("rule", RULES)
def test_overlaps_match_brute_force(spark, rule):
    rng = Random(1)
    items = [
        (1, generate_text(1, 13)),
        (2, generate_text(2, 50)),
        (3, f"{generate_text(3, 9)} {generate_text(2, 20)}"),
    ]
    edits = [
        *combinations(range(13), 2),
        *rng.sample(list(combinations(range(13), 3)), 20),
    ]
    passages = [replace_words(words(1, 13), positions) for positions in edits]
    passages += [
        replace_words(words(2, 50)[: rng.randint(9, 50)], rng.sample(range(50), 10))
        for _ in range(40)
    ]
    texts = [
        f"{generate_text(100 + n, n % 4)} {passage} {generate_text(300 + n, n % 3)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        generate_text(1, 13).upper().replace(" ", ",\n"),
        generate_text(1, 7),
        " ".join(words(1, 13)[7:]),
    ]

    result = collect_dicts(
        flag_contamination(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, items),
            rule,
        )
    )
    assert len(result) == len(texts)
    for row in result:
        overlaps = [
            (item_id, brute_force_overlap(texts[row["doc_id"]], item))
            for item_id, item in items
        ]
        assert row["overlaps"] == [
            {"item_id": item_id} | overlap for item_id, overlap in overlaps if overlap
        ]
        assert row["contaminated"] == bool(row["overlaps"])
        assert row["contaminated"] or row["doc_id"] >= 78


@pytest.mark.parametrize("rule", RULES[::2])
def test_handles_short_items_and_edge_case_inputs(spark, rule):
    tail = " ".join(words(9005, 60_000)[-13:])
    items = [
        (1, generate_text(1, 7)),
        (1, generate_text(1, 7)),
        (2, "too few words"),
        (3, None),
        (4, ""),
        (None, tail),
    ]
    rows = [
        (1, f"so {generate_text(1, 7)} ends"),
        (2, replace_words(words(1, 7), [0, 6])),
        (3, "too few words"),
        *EDGE_CASE_ROWS,
    ]
    flags_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
    )
    assert collect_tuples(flags_df, "doc_id", "contaminated") == sort_rows(
        (n, n in (1, 3, 9005)) for n, _ in rows
    )


@pytest.mark.parametrize("rule", RULES[::2])
def test_overlaps_match_brute_force_for_each_item_length(spark, rule):
    items = {
        length: [f"w{length}x{pos}" for pos in range(length)] for length in range(1, 15)
    }
    edits = [
        (length, positions)
        for length in items
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    texts = [
        f"{generate_text(n, n % 3)} {replace_words(items[length], positions)}"
        for n, (length, positions) in enumerate(edits)
    ]
    benchmark_df = make_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    flags_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df, rule
    )
    for doc_id, overlaps in collect_tuples(flags_df, "doc_id", "overlaps"):
        overlap = brute_force_overlap(texts[doc_id], " ".join(items[edits[doc_id][0]]))
        assert overlaps == (
            [{"item_id": edits[doc_id][0]} | overlap] if overlap else []
        )


def test_matches_short_questions_and_unsegmented_text(spark):
    chinese = "一辆火车从甲地开往乙地每小时行驶六十千米请问五小时后它离𠮷田还有多远"
    texts = [
        "So, who painted the Mona Lisa?",
        f"题目{chinese[:9]}丙{chinese[10:18]}",
        chinese[-13:],
    ]
    texts += ["Who painted the fence? Lisa.", chinese[:10]]
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who painted the Mona Lisa?"), (2, chinese)]
    )
    flags_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_tuples(flags_df, "doc_id", "overlaps.item_id") == [
        (0, [1]),
        (1, [2]),
        (2, [2]),
        (3, []),
        (4, []),
    ]


def test_common_phrase_does_not_cause_false_positives(spark):
    def wrap_common_phrase(prefix):
        return f"{prefix}a {prefix}b {prefix}c {generate_text(1, 10)} {prefix}d {prefix}e {prefix}f"

    benchmark_df = make_benchmark_df(
        spark, [(n, wrap_common_phrase(f"item{n}")) for n in range(2000)]
    )
    corpus_df = make_documents_df(
        spark,
        [
            (n, wrap_common_phrase(f"item{n}" if n == 7 else f"text{n}"))
            for n in range(2000)
        ],
    )
    (flagged,) = collect_dicts(
        flag_contamination(corpus_df, benchmark_df).filter("contaminated")
    )
    assert (flagged["doc_id"], flagged["overlaps"]) == (
        7,
        [{"item_id": 7, "first_word": 0, "last_word": 15}],
    )
    assert collect_tuples(drop_contaminated(corpus_df, benchmark_df), "doc_id") == [
        (n,) for n in range(2000) if n != 7
    ]


@pytest.mark.parametrize(("ids", "items"), [((1, 2), (2,)), ((1,), ()), ((), (2,))])
def test_drop_contaminated_preserves_clean_rows_and_columns(
    spark, side_by_side, ids, items
):
    def check(ids, items):
        corpus_df = make_documents_df(spark, [(n, generate_text(n)) for n in ids])
        clean_df = drop_contaminated(
            corpus_df,
            make_benchmark_df(spark, [(n, generate_text(n, 20)) for n in items]),
        )
        assert clean_df.collect() == corpus_df.filter("doc_id = 1").collect()

    side_by_side(check)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="misses"):
        OverlapRule(masks=["1111111"])
