"""Price lookup baselines, evaluated on held-out accounts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import share_where
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.extract import get_current_training_data, is_in_split
from tallyhouse.sources.scratch import stage

RELATIVE_ERROR_TOLERANCE = 0.25
_ROUNDING_EPSILON = 1e-8


def lookup_with_backoff(
    train_df: DataFrame,
    query_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Add quantiles to each ``query_df`` row from the ``train_df`` rows matching the longest prefix of ``keys``.

    ``keys_matched`` is the prefix length, where 0 means a fallback to global quantiles. The result is empty if
    ``train_df`` is empty.
    """
    keys_matched = F.col("keys_matched")
    value_counts = train_df.groupBy(*keys, value_col).count()
    levels = value_counts.withColumn(
        "keys_matched", F.explode(F.sequence(F.lit(0), F.lit(len(keys))))
    )
    levels = levels.withColumns(
        {
            key: F.when(keys_matched > index, F.col(key))
            for index, key in enumerate(keys)
        }
    )
    lookup_df = stage(
        exact_quantiles(
            levels, ["keys_matched", *keys], value_col, quantiles, weight="count"
        )
    )

    joined = query_df
    prefix_lengths = range(len(keys), -1, -1)
    for length in prefix_lengths:
        level = lookup_df.filter(keys_matched == length).select(
            *keys[:length], F.struct(keys_matched, *quantiles).alias(f"_{length}")
        )
        joined = (
            joined.join(level, list(keys[:length]), "left")
            if length
            else joined.withColumn("_0", level.scalar())
        )
    best_matches = joined.withColumn(
        "_best", F.coalesce(*(f"_{length}" for length in prefix_lengths))
    )
    return best_matches.filter(F.isnotnull("_best")).select(
        *query_df.columns, "_best.*"
    )


def lookup_median_price(dataset: DataFrame, query_df: DataFrame) -> DataFrame:
    """Add ``looked_up``: the median training price by name and state, falling back to name, then to all rows."""
    train_df = dataset.filter(is_in_split("train"))
    return lookup_with_backoff(
        train_df, query_df, ["name_norm", "state"], "unit_price", {"looked_up": 0.5}
    )


def relative_error(prediction_col: str) -> Column:
    """Return the absolute prediction error as a fraction of the actual price."""
    return F.abs(F.col(prediction_col) - F.col("unit_price")) / F.col("unit_price")


def price_lookup_baseline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Evaluate the median lookup on held-out accounts, by split and slice. Any model must beat this baseline."""
    dataset = get_current_training_data(
        Export.open(spark, source_dir, warehouse_dir), as_of
    )
    holdout_df = dataset.filter(~is_in_split("train")).select(
        "split", "slice", "name_norm", "state", "unit_price"
    )
    predictions = stage(
        lookup_median_price(dataset, holdout_df).withColumn(
            "error", relative_error("looked_up")
        )
    )

    group_keys = ["split", "slice"]
    backoff_levels = {"by_name_state": 2, "by_name": 1, "by_global": 0}
    metrics = predictions.groupBy(*group_keys).agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("keys_matched") == level).alias(name)
            for name, level in backoff_levels.items()
        ),
        F.avg(F.abs(F.col("looked_up") - F.col("unit_price"))).alias("mae"),
        share_where(F.round("error", 9) <= RELATIVE_ERROR_TOLERANCE).alias("within_25"),
    )
    report = metrics.join(
        exact_quantiles(
            predictions, group_keys, "error", {"mdape": 0.5}, continuous=True
        ),
        group_keys,
    )
    return report.select(
        *group_keys, "lines", *backoff_levels, "mae", "mdape", "within_25"
    )


def price_interval_calibration(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fit one correction so interquartile intervals cover 50% of held-out prices, and evaluate it on the test split.

    Uses split conformal prediction (Romano, Patterson and Candes, 2019): a row's nonconformity score is how far
    its log price lies outside its interval, and the correction is the median score on the calibration split.
    """
    dataset = get_current_training_data(
        Export.open(spark, source_dir, warehouse_dir), as_of
    )
    dataset = dataset.filter(F.col("slice") != "suppressed").select(
        "split", "slice", "name_norm", "log_price"
    )
    train_df = dataset.filter(is_in_split("train"))
    holdout_df = dataset.filter(~is_in_split("train"))
    intervals = lookup_with_backoff(
        train_df, holdout_df, ["name_norm"], "log_price", {"low": 0.25, "high": 0.75}
    )
    scores = stage(
        intervals.select(
            "split",
            "slice",
            F.expr("greatest(low - log_price, log_price - high) AS score"),
        )
    )

    median_df = exact_quantiles(
        scores.filter(is_in_split("calibration")),
        [],
        "score",
        {"median": 0.5},
        between="higher",
        continuous=True,
    )
    median_row = median_df.select(F.round("median", 9)).first()
    correction = median_row[0] if median_row else 0.0
    return (
        scores.filter(is_in_split("test"))
        .withColumn("slice", F.explode(F.array("slice", F.lit("all"))))
        .groupBy("slice")
        .agg(
            F.count("*").alias("lines"),
            F.lit(correction).alias("correction"),
            share_where(F.col("score") <= _ROUNDING_EPSILON).alias("coverage_before"),
            share_where(F.col("score") <= correction + _ROUNDING_EPSILON).alias(
                "coverage_after"
            ),
        )
    )
