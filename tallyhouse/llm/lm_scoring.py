"""Language-model scores: prediction by partial matching (PPM) over bytes, and a word-unigram baseline.

The PPM context trie is stored as a table, so it can hold every context of a corpus of any size. Each row is an edge
``(depth, context, symbol, count)``: how often the byte ``symbol`` followed the ``depth`` bytes packed into the
integer ``context``, with the most recent byte in the lowest bits. An *n-gram* packs a full-length context and the
byte that follows it into one integer.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sliding_uint64_view
from tallyhouse.llm.blocks import flatten_binary_array
from tallyhouse.llm.documents import document_key, sanitize_text
from tallyhouse.llm.terms import HOT_TERMS, count_terms, sum_over_terms
from tallyhouse.llm.words import extract_words
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import run_concurrently, stage

ORDER = 4
SMOOTHING = 0.1
_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text symbol.
BOUNDARY_BYTE = 0xFF
_GRAMS_PER_PORTION = 1 << 21


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of n-grams and offsets for the lowercased texts: one n-gram per byte and end-of-text symbol."""
    data, offsets = flatten_binary_array(pc.ascii_lower(texts))
    pad_positions = np.concatenate((np.repeat(offsets[:-1], order), offsets[1:]))
    padded = np.insert(data, np.sort(pad_positions), BOUNDARY_BYTE)
    padded_offsets = offsets + np.arange(len(offsets)) * (order + 1)
    is_ngram_start = np.ones(len(padded), bool)
    is_ngram_start[padded_offsets[1:, None] - np.arange(1, order + 1)] = False

    windows = sliding_uint64_view(padded, ">")
    ngram_offsets = offsets + np.arange(len(offsets))
    num_emitted = 0
    for start in range(0, len(padded), _GRAMS_PER_PORTION):
        batch = slice(start, start + _GRAMS_PER_PORTION)
        ngrams = (windows[batch] >> 8 * (7 - order))[is_ngram_start[batch]]
        yield pa.array(ngrams.view(np.int64)), np.clip(
            ngram_offsets - num_emitted, 0, len(ngrams)
        )
        num_emitted += len(ngrams)


def _last_bytes(packed: str, count: str) -> Column:
    return F.expr(f"{packed} & (shiftleft(1L, 8 * ({count})) - 1)")


def _explode_by_depth(ngrams: DataFrame, depths: Column) -> DataFrame:
    """Explode each n-gram into its trie edge at each of the given depths."""
    return ngrams.withColumn("depth", F.explode(depths)).withColumns(
        {
            "context": _last_bytes("shiftright(term, 8)", "depth"),
            "symbol": _last_bytes("term", "1"),
        }
    )


def _build_trie_edges(ngrams: DataFrame, order: int) -> DataFrame:
    edges = _explode_by_depth(
        ngrams.filter("marked > 0"), F.sequence(F.lit(0), F.lit(order))
    )
    return edges.groupBy("depth", "context", "symbol").agg(
        F.sum("marked").alias("count")
    )


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    """Aggregate edges per context: ``total`` count, distinct symbols (``kinds``) and their count in the parent context."""
    parent_edges = edges.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("suffix"),
        "symbol",
        F.col("count").alias("above"),
    )
    with_suffix = edges.withColumn(
        "suffix", _last_bytes("context", "greatest(depth - 1, 0)")
    )
    return (
        with_suffix.join(parent_edges, ["depth", "suffix", "symbol"], "left")
        .groupBy("depth", "context")
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("above").alias("total_above"),
        )
    )


def _ngram_scores(ngrams: DataFrame, edges: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte, using escape method C and full exclusion.

    Starting at the longest context, either the symbol is coded with its count, or an escape is coded with the
    number of distinct symbols as its count. After an escape, that context's symbols are excluded from shorter
    contexts. The empty context backs off to a uniform distribution over unseen bytes.
    """
    depths = F.sequence(F.when(F.col("marked") > 0, order).otherwise(0), F.lit(order))
    steps = _explode_by_depth(ngrams, depths).join(
        edges, ["depth", "context", "symbol"], "left"
    )
    steps = join_dimension(
        steps, _build_trie_nodes(edges), ["depth", "context"]
    ).fillna(0)

    backoff_window = Window.partitionBy("term").orderBy(F.desc("depth"))
    prev = {
        name: F.lag(name, default=0).over(backoff_window)
        for name in ("count", "kinds", "total_above")
    }
    escape_count = F.col("kinds") - prev["kinds"]
    denom = F.col("total") - prev["total_above"] + escape_count
    p_escape = F.when(escape_count > 0, escape_count / denom).otherwise(1.0)
    p_unseen = F.when(
        F.col("depth") == 0, F.try_divide(F.lit(1.0), _ALPHABET_SIZE - F.col("kinds"))
    ).otherwise(1.0)
    prob = (
        F.when(prev["count"] > 0, 1.0)
        .when(F.col("count") > 0, F.col("count") / denom)
        .otherwise(p_escape * p_unseen)
    )
    scored = steps.select("term", "occurrences", F.log10(prob).alias("score"))
    return scored.groupBy("term", "occurrences").agg(F.sum("score").alias("score"))


def _ppm_scores(texts: DataFrame, order: int, hot_terms: int) -> DataFrame:
    tokenize = partial(_extract_ngrams, order=order)
    ngrams = stage(count_terms(texts, tokenize, "bigint"))
    lexicon = stage(
        _ngram_scores(ngrams, stage(_build_trie_edges(ngrams, order)), order)
    )
    with_length = texts.select(
        "document", "text", F.octet_length("text").alias("n_bytes")
    )
    scores = sum_over_terms(with_length, tokenize, lexicon, hot_terms)
    bits_per_byte = -F.col("score") / np.log10(2) / (F.col("n_bytes") + 1)
    return scores.groupBy("document").agg(
        F.min("score").alias("score"), F.min(bits_per_byte).alias("bits_per_byte")
    )


def _split_words(texts: pa.Array) -> list[tuple[pa.Array, np.ndarray]]:
    data, offsets = flatten_binary_array(pc.ascii_lower(texts))
    return [
        extract_words(
            data,
            offsets,
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))),
        )
    ]


def _unigram_scores(texts: DataFrame, hot_terms: int) -> DataFrame:
    words = stage(count_terms(texts, _split_words, "binary"))
    num_end_tokens = texts.filter("marked").count()
    num_words, num_distinct_words = words.agg(
        F.sum("marked"), F.count_if(F.col("marked") > 0)
    ).first()
    num_tokens = (num_words or 0) + num_end_tokens
    vocab_size = num_distinct_words + (num_end_tokens > 0)

    def log_prob(count: Column) -> Column:
        return F.log10(
            (count + SMOOTHING) / (num_tokens + SMOOTHING * (vocab_size + 1))
        )

    lexicon = words.select(
        "term",
        "occurrences",
        F.lit(1).cast("bigint").alias("words"),
        (F.col("marked") > 0).cast("bigint").alias("known_words"),
        log_prob(F.col("marked")).alias("word_score"),
    )
    return sum_over_terms(
        texts.select("document", "text"), _split_words, lexicon, hot_terms
    ).select(
        "document",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known_words") + int(num_end_tokens > 0)).alias("n_known"),
        F.lit(num_tokens).cast("bigint").alias("train_tokens"),
        (F.col("word_score") + log_prob(F.lit(num_end_tokens))).alias("base_score"),
    )


def score_documents(
    documents: DataFrame, trains: Column, order: int = ORDER, hot_terms: int = HOT_TERMS
) -> DataFrame:
    """Score every row with PPM and unigram models trained on the rows that match the ``trains`` predicate.

    ASCII letters are lowercased first. Returns ``doc_id`` and:

    * ``score``: the log10 probability of the text's bytes and end-of-text symbol under PPM with contexts of up to
      ``order`` bytes, and ``bits_per_byte``, the equivalent code length. The trie is not pruned.
    * ``base_score``: the log10 probability under a unigram model with add-0.1 smoothing, over words split on ASCII
      whitespace plus one end token. ``n_tokens`` is the text's token count, ``n_known`` is how many of those were
      seen in training, and ``train_tokens`` is the total number of training tokens.

    Null or empty text consists of the end token only, and long texts are not truncated. Rows with a null predicate
    are excluded from training. Duplicate rows and rows with null ids are each used for training and scored like any
    other. Without training rows, every byte has probability 1/256. Other columns are only used to evaluate
    ``trains``. Empty input returns no rows.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")
    is_training = F.coalesce(trains, F.lit(False)).alias("marked")
    texts = documents.select(document_key(), sanitize_text().alias("text"), is_training)
    scorers = partial(_unigram_scores, texts, hot_terms), partial(
        _ppm_scores, texts, order, hot_terms
    )
    unigram, ppm = run_concurrently(documents.sparkSession, *scorers)
    return (
        join_dimension(unigram, ppm, "document")
        .select("document.doc_id", "*")
        .drop("document")
    )
