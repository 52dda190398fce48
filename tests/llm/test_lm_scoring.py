import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import lm_scoring
from tallyhouse.llm.lm_scoring import BOUNDARY_BYTE, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_dicts

ROWS = [
    *((n, generate_text(n).title()) for n in range(30)),
    (40, "Qqq ☃ unseen\x0bbytes"),
    (50, None),
    *EDGE_CASE_ROWS,
]


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def get_context_symbol_pairs(text, order):
    padded = (
        bytes([BOUNDARY_BYTE]) * order
        + to_lowercase_bytes(text)
        + bytes([BOUNDARY_BYTE])
    )
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def train_trie(texts, order):
    trie = defaultdict(Counter)
    for (context, symbol), count in Counter(
        pair for text in texts for pair in get_context_symbol_pairs(text, order)
    ).items():
        for start in range(order + 1):
            trie[context[start:]][symbol] += count
    return trie


def ppm_probability(trie, context, symbol):
    """Return the symbol's probability under standard PPM with escape method C and exclusion."""
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            candidate: count
            for candidate, count in trie[context[start:]].items()
            if candidate not in excluded
        }
        if symbol in counts:
            return probability * counts[symbol] / (sum(counts.values()) + len(counts))
        if counts:
            probability *= len(counts) / (sum(counts.values()) + len(counts))
        excluded |= set(counts)
    return probability / (256 - len(excluded))


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text)), None]


def expected_rows(rows, order):
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 10]
    trie = train_trie(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        score = sum(
            count * math.log10(ppm_probability(trie, *pair))
            for pair, count in Counter(get_context_symbol_pairs(text, order)).items()
        )
        yield {
            "doc_id": doc_id,
            "n_tokens": len(reference_tokenize(text)),
            "n_known": sum(token in counts for token in reference_tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in reference_tokenize(text)
            ),
            "score": score,
            "bits_per_byte": -score
            / math.log10(2)
            / (len(to_lowercase_bytes(text)) + 1),
        }


CASES = {
    "odd rows": (ROWS, 4, 100_000),
    "mostly joined": (ROWS, 2, 25),
    "nothing to learn from": ([(10, "ab"), (20, None)], 4, 100),
    "empty table": ([], 4, 100),
}


@pytest.mark.parametrize("case", CASES)
def test_scores_match_reference_model(spark, side_by_side, case):
    def check(case):
        rows, order, num_hot_terms = CASES[case]
        scores_df = score_documents(
            make_documents_df(spark, rows),
            F.col("doc_id") % 10 != 0,
            order,
            num_hot_terms,
        )
        assert_same_rows(collect_dicts(scores_df), list(expected_rows(rows, order)))

    side_by_side(check)


def test_reference_model_probabilities_sum_to_one():
    trie = train_trie([generate_text(1)], 3)
    for context in (b"ba ", b"xyz", b"xne"):
        assert sum(
            ppm_probability(trie, context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_chunking_long_text_preserves_all_ngrams(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_PORTION", 7)
    texts = ["", generate_text(1, 9), "x", generate_text(2, 3)]
    actual = [[] for _ in texts]
    for ngrams, offsets in lm_scoring._extract_ngrams(pa.array(texts), 3):
        for row, row_ngrams in enumerate(actual):
            row_ngrams += ngrams[offsets[row] : offsets[row + 1]].to_pylist()
    assert actual == [
        [
            int.from_bytes(context + bytes([byte]))
            for context, byte in get_context_symbol_pairs(text, 3)
        ]
        for text in texts
    ]
