"""Classify an account's industry from the words in its business name and item names.

The model is complement naive Bayes (Rennie et al., 2003), which avoids standard naive Bayes' bias toward
large classes. It is stored as a table with one row per word, trained by aggregation and applied with a join,
so the vocabulary needs no feature hashing or size limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ids import percent_bucket
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.text import words
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.evaluation.classifiers import (
    get_latest_human_labels,
    filter_valid_cases,
)
from tallyhouse.plans.evaluation.tuning import TRAINING_PERCENT
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage, stage_all
from tallyhouse.sources.warehouse import Table

MODEL_PATH = "models/industry"

# Weights are stored as integer millionths. Integer sums are order-independent, so predictions are deterministic.
_SCALE = 1_000_000


def extract_account_words(export: Export) -> DataFrame:
    """Return each account's distinct words, treating business name and item name words as separate features."""
    items = (
        export.invoices()
        .select("account_id", F.explode("item_names").alias("text"))
        .distinct()
    )
    names = export.accounts().select("account_id", F.col("business_name").alias("text"))
    texts = items.withColumn("field", F.lit("item")).unionByName(
        names.withColumn("field", F.lit("name"))
    )
    return texts.select(
        "account_id", "field", F.explode(words("text")).alias("word")
    ).distinct()


def train(model: Table, features: DataFrame, examples: DataFrame) -> None:
    """Fit and store each word's per-label ``weights``. A weight is high if the word is rare in all other labels."""
    word_counts = stage(
        features.join(examples, "account_id").groupBy("field", "word", "label").count()
    )
    class_sizes = examples.groupBy("label").agg(F.count("*").alias("accounts"))
    totals = class_sizes.join(
        word_counts.groupBy("label").agg(F.sum("count").alias("words")), "label", "left"
    ).fillna(0)
    sorted_totals = sorted(totals.collect(), key=lambda row: (-row.accounts, row.label))
    smoothed_total = (
        sum(row.words for row in sorted_totals)
        + word_counts.select("field", "word").distinct().count()
    )

    weights = []
    for label, _, label_word_count in sorted_totals:
        complement_count = F.sum(
            F.when(F.col("label") != label, F.col("count")).otherwise(0)
        )
        weights.append(
            -F.log((complement_count + 1) / (smoothed_total - label_word_count))
            * _SCALE
        )
    word_weights = word_counts.groupBy("field", "word").agg(
        F.array(*weights).cast("array<bigint>").alias("weights")
    )
    model.replace(word_weights, {"labels": [row.label for row in sorted_totals]})


def predict_industry(
    model: Table, features: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``predicted`` and ``confidence``. Accounts with no in-vocabulary words get the most frequent label."""
    labels = model.state["labels"]
    if not labels:
        return accounts.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    weight_sums = F.array(*(F.sum(F.col("weights")[i]) for i in range(len(labels))))
    scores = (
        features.join(model.read(), ["field", "word"])
        .groupBy("account_id")
        .agg(weight_sums.alias("scores"))
    )
    softmax_denominator = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.exp((score - F.col("best")) / _SCALE),
    )
    return (
        accounts.join(scores, "account_id", "left")
        .withColumn(
            "scores", F.coalesce("scores", F.array_repeat(F.lit(0), len(labels)))
        )
        .withColumn("best", F.array_max("scores"))
        .select(
            *accounts.columns,
            F.element_at(
                F.lit(labels), F.array_position("scores", F.col("best")).cast("int")
            ).alias("predicted"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )


def industry_text_classifier(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the model on the training split of human labels, classify every account, and report holdout accuracy."""
    export = Export.open(spark, source_dir, warehouse_dir)
    cases = filter_valid_cases(
        get_latest_human_labels(read_raw(spark, source_dir, "fit_verdicts"))
    )
    splits = {
        "unlabelled": F.isnull("industry"),
        "train": percent_bucket("account_id") < TRAINING_PERCENT,
    }
    labelled = export.accounts().join(cases, "account_id", "left")
    features, accounts = stage_all(
        extract_account_words(export),
        labelled.select(
            "account_id",
            first_matching_label(splits, "holdout").alias("split"),
            F.col("industry").alias("label"),
        ),
    )
    train(
        export.warehouse.table(MODEL_PATH),
        features,
        accounts.filter(F.col("split") == "train"),
    )

    predictions = export.store(
        "mart_account_industries",
        predict_industry(export.warehouse.table(MODEL_PATH), features, accounts),
    )
    holdout = predictions.filter(F.col("split") == "holdout")
    metrics = holdout.selectExpr(
        "count(*) AS holdout_accounts",
        "avg(int(predicted = label)) AS holdout_accuracy",
    )
    export.warehouse.report("industry_text_classifier", metrics.first().asDict())
    return predictions
