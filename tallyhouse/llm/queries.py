"""Queries that run each operator with its production settings on a full table in ``source_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Vocabulary, round_trip
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.documents import is_held_out, read_corpus
from tallyhouse.llm.license_templates import BASE_PHRASES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.near_dedup import near_duplicate_classes
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.pii import BASE_RECOGNISERS, find_pii
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.sharding import MAX_SHARD_BYTES, write_shards
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity,
)
from tallyhouse.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line in the corpus."""
    return dedup_lines(read_corpus(spark, source_dir))


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(read_corpus(spark, source_dir))


def lm_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the corpus."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_documents(read_corpus(spark, source_dir), trains=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, source_dir, "embeddings")
    is_query = F.col("vec_id") % QUERY_STRIDE == 0
    return find_nearest_neighbours(
        embeddings, is_query, NUM_NEIGHBOURS
    ).sortWithinPartitions("query_id", "rank")


def decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each document with the benchmark items it matches on at least 11 of 13 consecutive words."""
    return flag_contamination(
        read_corpus(spark, source_dir), read_corpus(spark, source_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_corpus(spark, source_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document counts and a span checksum for the four base PII kinds, plus all spans and their scores."""
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_corpus(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("span_scores"),
    )


def sharding(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB of text, and read back each document's shard assignment."""
    records = write_shards(
        read_corpus(spark, source_dir),
        output_dir or new_scratch_path(spark, "shards").uri,
    )
    limit = F.lit(MAX_SHARD_BYTES).cast("bigint").alias("max_shard_bytes")
    return records.select(
        "row.doc_id", "n_bytes", "shard", "depth", "shard_bytes", limit
    )


def build_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus(spark, source_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return train_toxicity(sample_labelled_texts(read_corpus(spark, source_dir), labels))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scores = score_toxicity(
        read_corpus(spark, source_dir), build_toxicity_model(spark, source_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", predicted
    )


def load_encoding_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary."""
    return Vocabulary.from_rank_file(
        resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    return round_trip(
        read_corpus(spark, source_dir),
        load_encoding_vocabulary(tokenizer_dir),
        keep_ids=False,
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, with match counts and positions for the three most common licenses."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_corpus(spark, source_dir)).select(
        "doc_id",
        "n_words",
        F.aggregate(
            base_matches["places"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["last_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
