"""Corpus table schemas and helpers for joining operator results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import configure_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENT_KEY_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` with its stored schema; ``SCHEMAS`` lists the typical columns."""
    return configure_session(spark).read.parquet(f"{source_dir}/{table}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and repair invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Build the composite key that identifies and orders documents, even with duplicate or null ids."""
    fields = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return F.struct(*fields).alias("document")


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and sanitized ``text`` of each row."""
    configure_session(documents.sparkSession)
    return documents.select(document_key(), sanitize_text().alias("text"))


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results (at most one per ``document``) to the input rows, whose columns are nested in the ``row`` struct."""
    return join_dimension(
        documents.select(document_key(), F.struct("*").alias("row")),
        results,
        "document",
        how,
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``document`` key appears in ``rejected``, preserving all input columns."""
    return join_document_results(
        documents, rejected.select("document").distinct(), "left_anti"
    ).select("row.*")


def is_held_out(num_folds: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id, cast to string, falls in fold 0. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % num_folds == 0, F.lit(False)
    )
