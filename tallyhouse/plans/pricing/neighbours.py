"""Estimate prices for out-of-vocabulary (OOV) item names from their nearest neighbours in the vocabulary."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.trigram_search import find_similar_entries
from tallyhouse.operators.vector_search import NeighbourSearch
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import load_usable_lines
from tallyhouse.plans.pricing.vocabulary import vocabulary
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

NUM_NEIGHBOURS = 10

# Minimum similarities for two names to count as related, and as rewordings of each other.
RELATED, REWORDED = 0.35, 0.7


def find_nearest_names(oov_names: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Find related unsuppressed vocabulary names per ``name_norm``, as ``match`` with ``similarity`` and ``rank``."""
    candidates = vocabulary_df.filter(~F.col("suppress")).select(
        F.col("name_norm").alias("text")
    )
    return find_similar_entries(
        oov_names.toDF("text"), candidates, NUM_NEIGHBOURS, RELATED
    ).withColumnRenamed("text", "name_norm")


def choose_route(similarity_col: str) -> Column:
    """Choose the pricing route for an OOV name based on its nearest neighbour's similarity."""
    return first_matching_label(
        {
            "silent": F.isnull(similarity_col),
            "neighbour": F.col(similarity_col) >= REWORDED,
        },
        "model",
    )


def compute_weighted_medians(
    neighbours: DataFrame, keys: list[str], price_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return, per key and price column, the lowest price whose cumulative ``similarity`` reaches half the total."""
    # Sum the weights as decimals so floating-point error cannot affect the comparison at exactly one half.
    weight_sum = F.sum(F.col("similarity").cast("decimal(10,9)"))
    window = Window.partitionBy(*keys)
    upper_half = {
        name: F.when(
            2 * weight_sum.over(window.orderBy(name)) >= weight_sum.over(window),
            F.col(name),
        )
        for name in price_cols
    }
    return (
        neighbours.withColumns(upper_half)
        .groupBy(*keys)
        .agg(*extra_aggs, *(F.min(name).alias(name) for name in price_cols))
    )


def estimate_neighbour_prices(
    oov_names: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Estimate each ``name_norm``'s price as the similarity-weighted median of its neighbours' prices."""
    prices = vocabulary_df.select(
        F.col("name_norm").alias("match"),
        F.col("median_price").alias("suggested_price"),
    )
    suggestions = compute_weighted_medians(
        find_nearest_names(oov_names, vocabulary_df).join(prices, "match"),
        ["name_norm"],
        ["suggested_price"],
        F.count("*").cast("int").alias("neighbours"),
        F.min_by("match", "rank").alias("nearest_name"),
        F.max("similarity").alias("similarity"),
    )
    joined = oov_names.join(suggestions, "name_norm", "left").fillna({"neighbours": 0})
    return joined.withColumn("route", choose_route("similarity"))


def price_neighbour_fallback(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Estimate each OOV name's price from its neighbours, and indicate whether to use that estimate or the model."""
    export = Export.open(spark, source_dir, warehouse_dir)
    lines = stage(
        load_usable_lines(export, as_of).select("account_id", "name_norm", "unit_price")
    )
    vocabulary_df = stage(vocabulary(lines))
    return estimate_neighbour_prices(
        stage(
            lines.select("name_norm")
            .distinct()
            .join(vocabulary_df, "name_norm", "left_anti")
        ),
        vocabulary_df,
    )


def nearest_vector_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each name embedding's nearest related neighbours by cosine similarity, without an all-pairs comparison."""
    embeddings = read_raw(spark, source_dir, "embeddings").toDF("id", "vector")
    return (
        NeighbourSearch(limit=NUM_NEIGHBOURS, floor=RELATED)
        .run(embeddings)
        .withColumnRenamed("id", "vec_id")
    )
