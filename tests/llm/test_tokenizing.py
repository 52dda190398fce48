import hashlib
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.bpe import (
    STRIP_BYTES,
    Vocabulary,
    decode_documents,
    encode_documents,
    round_trip,
)
from tallyhouse.llm.pretokens import SPLIT_PATTERN, pre_tokenize, resolve_tokenizer_path
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.support import make_df, collect_tuples

ROWS = [
    *((n, generate_text(n)) for n in range(20)),
    (20, "a <|endoftext|><|endoftext|> b<|endoftext"),
    *EDGE_CASE_ROWS,
]
TRICKY_TEXTS = st.lists(
    st.text(" \n\t'stremvld a1.é　\xa0\x85\x1c😀中²", max_size=14), max_size=30
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_encoding_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode


@settings(deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_pre_tokenize_matches_split_pattern(texts):
    pre_tokens, offsets = pre_tokenize(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
        assert [
            token.decode() for token in pre_tokens[start:stop].to_pylist()
        ] == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, database=None)
@given(texts=TRICKY_TEXTS | st.lists(st.text(), max_size=10))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, encode, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_single_and_multi_strip_pre_tokens_match_tiktoken(vocabulary, encode):
    runs = "a" * 2000, "-" * 2000, generate_text(1, 600).replace(" ", "")
    texts = [
        run[:length]
        for run in runs
        for length in (100, STRIP_BYTES, STRIP_BYTES + 1, 2000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encode(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
    st.integers(1, 7),
)
def test_strip_boundaries_do_not_affect_encoding_for_any_merge_ranks(
    tokens, text, strip_bytes
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    expected = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "STRIP_BYTES", strip_bytes)
        assert Vocabulary(ranks).encode(pa.array([text])).to_pylist() == [expected]


def test_equal_rank_pairs_merge_leftmost_first():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"ab": 257}
    )
    assert vocabulary.encode(pa.array(["aaa", "aaab"])).to_pylist() == [
        [256, 97],
        [256, 257],
    ]


def test_documents_round_trip(spark, vocabulary, encode):
    encoded = encode_documents(make_documents_df(spark, ROWS), vocabulary)
    assert collect_tuples(encoded) == sort_rows(
        (doc_id, encode(text or "")) for doc_id, text in ROWS
    )
    assert collect_tuples(decode_documents(encoded, vocabulary)) == sort_rows(
        (n, (text or "").encode()) for n, text in ROWS
    )


def test_null_token_ids_decode_to_empty_bytes(spark, vocabulary, encode):
    encoded = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, None), (2, [None, *encode("hi")])],
    )
    assert collect_tuples(decode_documents(encoded, vocabulary)) == [
        (1, b""),
        (2, b"hi"),
    ]


def test_checksums(spark, vocabulary, encode):
    def expected_row(doc_id, text):
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests, ids

    assert collect_tuples(
        round_trip(make_documents_df(spark, ROWS), vocabulary)
    ) == sort_rows(expected_row(n, t or "") for n, t in ROWS)
    assert round_trip(make_documents_df(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("hot_terms", [0, 40, 100_000])
def test_token_counts_match_huggingface_regardless_of_hot_terms(
    spark, side_by_side, hot_terms
):
    def check(hot_terms):
        path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
        tokenizer = Tokenizer.from_file(str(path))
        texts = [(n, text or "") for n, text in ROWS]
        expected = [
            (
                n,
                len(text.encode()),
                len(tokenizer.encode(text, add_special_tokens=False)),
            )
            for n, text in texts
        ]
        assert collect_tuples(
            count_tokens(make_documents_df(spark, ROWS), path, hot_terms)
        ) == sort_rows(expected)

    side_by_side(check)


def test_count_tokens_on_empty_table(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []),
            resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        ).collect()
        == []
    )


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
