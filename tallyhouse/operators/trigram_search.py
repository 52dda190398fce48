"""Exact top-k search of a dictionary by trigram similarity.

Uses a prefix-filter join: two texts join on a trigram only if both have enough more frequent trigrams remaining
to reach the similarity threshold. A higher threshold joins on fewer, rarer trigrams, so the search starts high
and only queries that still need matches are retried at the next threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_inlining
from tallyhouse.functions.text import trigrams
from tallyhouse.operators.picks import collect_ordered_list, top_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage, stage_all

THRESHOLDS = (0.75, 0.55)
_DECIMALS = 9


class SearchRound(NamedTuple):
    """The candidate ID pairs scored in one search round, and the final matches for the queries it resolves."""

    candidates: DataFrame
    matches: DataFrame


def _explode_trigrams(texts_df: DataFrame) -> DataFrame:
    trigrams_df = texts_df.select(
        "text", prevent_inlining(trigrams("text")).alias("grams")
    )
    return trigrams_df.select(
        "text", F.size("grams").alias("size"), F.explode("grams").alias("gram")
    )


def _index_texts(texts_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Assign each text an ID (``number``) and list the IDs of its in-vocabulary trigrams, rarest first."""
    sorted_grams = collect_ordered_list("gram_no", "count").alias("grams")
    encoded_df = (
        _explode_trigrams(texts_df)
        .join(vocab_df, "gram")
        .groupBy("text", "size")
        .agg(sorted_grams)
    )
    return encoded_df.withColumns(
        {
            "size": F.col("size").cast("bigint"),
            "number": F.monotonically_increasing_id(),
        }
    )


def _generate_candidate_pairs(
    queries_df: DataFrame, entries_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs of query ID (``number``) and dictionary ID (``entry``) that could reach ``threshold``.

    ``left`` counts a text's trigrams from the joined one onward. For a pair's rarest shared trigram, it is an
    upper bound on their overlap.
    """

    def explode_prefixes(indexed_df: DataFrame) -> DataFrame:
        grams_df = indexed_df.selectExpr(
            "number",
            "size",
            "size(grams) AS known",
            "posexplode(grams) AS (place, gram)",
        )
        return grams_df.withColumn("left", F.expr("known - place")).filter(
            F.col("left") >= min_score**2 * F.col("size")
        )

    min_score = threshold - 10**-_DECIMALS
    joined_df = (
        explode_prefixes(queries_df)
        .alias("a")
        .join(explode_prefixes(entries_df).alias("b"), "gram")
    )
    candidates_df = joined_df.filter(
        F.least("a.left", "b.left") >= min_score * F.sqrt(F.expr("a.size * b.size"))
    )
    return candidates_df.selectExpr("a.number", "b.number AS entry").distinct()


def iter_search_rounds(
    texts_df: DataFrame, dictionary_df: DataFrame, limit: int, floor: float
) -> Iterator[SearchRound]:
    """Yield the search rounds of ``find_similar_entries``, from the highest threshold down to ``floor``.

    A query is resolved once it has ``limit`` matches, since a lower threshold cannot produce better ones.
    """
    vocab_df = stage(
        _explode_trigrams(dictionary_df)
        .groupBy("gram")
        .count()
        .withColumn("gram_no", F.monotonically_increasing_id())
    )
    queries_df, entries_df = stage_all(
        _index_texts(texts_df, vocab_df), _index_texts(dictionary_df, vocab_df)
    )
    lookup_df = entries_df.selectExpr(
        "number AS entry", "text AS match", "size AS match_size", "grams AS match_grams"
    )
    similarity = F.round(
        F.expr("size(array_intersect(grams, match_grams)) / sqrt(size * match_size)"),
        _DECIMALS,
    )
    for threshold in [
        *(threshold for threshold in THRESHOLDS if threshold > floor),
        floor,
    ]:
        candidates_df = _generate_candidate_pairs(queries_df, entries_df, threshold)
        pairs_df = candidates_df.join(lookup_df, "entry").join(queries_df, "number")
        scored_df = pairs_df.select(
            "text", "match", prevent_inlining(similarity).alias("similarity")
        )
        matches_df = scored_df.filter(F.col("similarity") >= threshold)
        top_df = top_per_key(
            matches_df, ["text"], [F.desc("similarity"), "match"], limit
        )
        if threshold > floor:
            top_df = stage(top_df)
            resolved_df = top_df.filter(F.col("rank") == limit).select("text")
            top_df = top_df.join(resolved_df, "text", "left_semi")
            queries_df = queries_df.join(resolved_df, "text", "left_anti")
        yield SearchRound(candidates_df, top_df)


def find_similar_entries(
    texts_df: DataFrame, dictionary_df: DataFrame, limit: int, floor: float
) -> DataFrame:
    """Return the top ``limit`` dictionary entries per distinct ``text``, as ``match``, ``similarity`` and ``rank``.

    Uses the cosine similarity of trigram sets. ``floor`` is the minimum similarity and must be positive.
    """
    return union_all(
        search_round.matches
        for search_round in iter_search_rounds(texts_df, dictionary_df, limit, floor)
    )
