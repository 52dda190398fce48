"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes
long texts without truncation and supports empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import read_corpus
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import load_encoding_vocabulary, build_toxicity_model
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import stage_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the source labels.

    Null text is treated as empty. Classification depends only on the text, so duplicate rows get the same result.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents with too little text remaining, such as near duplicates.

    Keeps the first occurrence of each line, ordered by id and position. Null and empty texts are unchanged.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the source's benchmark table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are each encoded, and extra columns are dropped.
    """
    return round_trip(docs, load_encoding_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory and read back, and its intermediate tables are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage_and_clean_up(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
