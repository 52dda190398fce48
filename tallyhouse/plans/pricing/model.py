"""An additive log-price model: a base level per name, plus state, month and name-by-state effects.

An in-vocabulary name has its own level. Any other name uses the average level of its unigrams and bigrams,
weighted towards those with a low price spread, so "tap swap" gets a high weight and "weekend" a low one.
All parameters are aggregates stored in tables, so training takes a fixed number of passes and the
number of phrases is unbounded.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.text import words
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.pricing.extract import TASK, Extract, default_run_id, is_in_split
from tallyhouse.plans.pricing.vocabulary import MAX_SPREAD
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.scratch import run_concurrently, stage
from tallyhouse.sources.warehouse import Table, Warehouse

# Residuals beyond about a factor of two are mostly data entry errors, so their influence on an effect is capped.
MAX_RESIDUAL = 0.7

_WILDCARD_PHRASE = ""
_METRICS_FILE = "metrics.json"


def _full_name_phrase(name: Column) -> Column:
    return F.concat(F.lit("="), name)


def _explode_phrases() -> Column:
    """Explode a name into its unigrams, bigrams, full-name phrase and the wildcard phrase shared by all names."""
    tokens = words("name_norm")
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.array_size(tokens)),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.explode(
        F.array_distinct(
            F.concat(
                tokens,
                bigrams,
                F.array(_full_name_phrase(F.col("name_norm")), F.lit(_WILDCARD_PHRASE)),
            )
        )
    )


def _compute_phrase_quartiles(train_df: DataFrame) -> DataFrame:
    account_means = train_df.groupBy("account_id", "name_norm").agg(
        F.avg("log_price").alias("vote")
    )
    quartiles = {"low": 0.25, "level": 0.5, "high": 0.75}
    return exact_quantiles(
        account_means.withColumn("phrase", _explode_phrases()),
        ["phrase"],
        "vote",
        quartiles,
        count="votes",
    )


def _squared_spread() -> Column:
    return (F.col("high") - F.col("low")) ** 2


def _compute_mean_effect(misses: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the mean clipped residual per group, weighting accounts equally regardless of billing volume."""
    clipped_residual = F.greatest(
        F.least("miss", F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL)
    )
    account_means = misses.groupBy("account_id", *keys).agg(
        F.avg(clipped_residual).alias("vote")
    )
    return account_means.groupBy(*keys).agg(
        F.avg("vote").alias("miss"), F.count("*").alias("accounts")
    )


def _compute_median_effect(misses: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the median residual per group. With enough accounts, the estimate approaches the group's median price."""
    account_count = F.approx_count_distinct("account_id").alias("accounts")
    return misses.groupBy(*keys).agg(
        F.percentile_approx("miss", 0.5).alias("miss"), account_count
    )


# Effects in fitting order: (grouping keys, estimator, weight of the zero-effect prior in accounts).
EFFECTS = {
    "state_effect": (["state"], _compute_mean_effect, 5),
    "month_effect": (["month_no"], _compute_mean_effect, 200),
    "name_state_effect": (["name_norm", "state"], _compute_median_effect, 6),
}


@dataclass(frozen=True)
class PriceModel:
    """A price model stored in a folder. It is complete and immutable once ``metrics.json`` exists."""

    folder: StoragePath

    @classmethod
    def of_run(cls, warehouse: Warehouse, run_id: str) -> "PriceModel":
        return cls(warehouse.root / "models" / TASK / run_id)

    @property
    def is_finished(self) -> bool:
        return (self.folder / _METRICS_FILE).exists()

    @property
    def metrics(self) -> dict:
        return (self.folder / _METRICS_FILE).read_json()

    def vocabulary(self) -> DataFrame:
        return self._table("vocabulary").read()

    def _table(self, name: str) -> Table:
        return Table(self.folder / name)

    def fit(self, df: DataFrame, vocabulary: DataFrame) -> None:
        """Fit on the training split, calibrate the intervals on the calibration split, and save the model."""
        spark = df.sparkSession
        run_concurrently(
            spark,
            lambda: self._table("vocabulary").replace(vocabulary),
            lambda: self._table("phrases").replace(
                _compute_phrase_quartiles(df.filter(is_in_split("train")))
            ),
        )
        required_cols = [
            "split",
            "account_id",
            "name_norm",
            "state",
            "month_no",
            "log_price",
        ]
        non_test_df = df.filter(~is_in_split("test")).select(*required_cols)
        overall_spread = self._overall_spread()
        estimates = stage(
            self._with_name_level(non_test_df, overall_spread).filter(
                ~F.col("is_vague")
            )
        )
        for name, (keys, estimator, prior_weight) in EFFECTS.items():
            residuals = estimates.filter(is_in_split("train")).withColumn(
                "miss", F.col("log_price") - F.col("estimate")
            )
            shrunk_effect = (
                F.col("miss") * F.col("accounts") / (F.col("accounts") + prior_weight)
            )
            self._table(name).replace(
                estimator(residuals, keys).select(*keys, shrunk_effect.alias(name))
            )
            estimates = self._with_effect(estimates, name)
        (self.folder / _METRICS_FILE).write_json(
            _compute_median_errors(estimates) | {"overall_spread": overall_spread}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p25``, ``p50`` and ``p75`` predicted from ``name_norm, state, month_no``; null for suppressed names."""
        metrics = self.metrics
        estimates = self._with_name_level(
            df, metrics.get("overall_spread") or self._overall_spread()
        )
        for name in EFFECTS:
            estimates = self._with_effect(estimates, name)
        half_widths = metrics["half_widths"]
        half_width = F.when(
            F.col("in_vocabulary"), half_widths["vocabulary"]
        ).otherwise(half_widths["text"])
        centre = F.when(~F.col("is_suppressed"), F.col("estimate"))
        log_quartiles = {
            "p25": centre - half_width,
            "p50": centre,
            "p75": centre + half_width,
        }
        return estimates.select(
            *df.columns,
            *(F.exp(value).alias(name) for name, value in log_quartiles.items())
        )

    def _overall_spread(self) -> float:
        wildcard_row = (
            self._table("phrases")
            .read()
            .filter(F.col("phrase") == _WILDCARD_PHRASE)
            .select(_squared_spread())
            .first()
        )
        return max(wildcard_row[0] if wildcard_row else 0, 1e-4)

    def _with_name_level(self, df: DataFrame, overall_spread: float) -> DataFrame:
        phrases = self._table("phrases").read()
        vocabulary = self.vocabulary()
        sample_count = F.col("votes")
        # Smooth with one pseudo-observation at the overall spread, so a phrase seen once does not get zero spread.
        weight = (
            (sample_count * _squared_spread() + overall_spread) / (sample_count + 1)
        ) ** -2
        is_vocabulary_match = F.isnotnull("suppress") & (
            F.col("phrase") == _full_name_phrase(F.col("name_norm"))
        )
        # The vocabulary's suppress flag also reflects test prices, so check the training spread to avoid leakage.
        is_vague = (F.exp("high") - F.exp("low")) / F.exp("level") > MAX_SPREAD
        weighted_level = F.sum(weight * F.col("level")) / F.sum(weight)
        name_levels = (
            df.select("name_norm")
            .distinct()
            .join(vocabulary.select("name_norm", "suppress"), "name_norm", "left")
            .withColumn("phrase", _explode_phrases())
            .join(phrases, "phrase")
            .groupBy("name_norm")
            .agg(
                F.coalesce(
                    F.max(F.when(is_vocabulary_match, F.col("level"))), weighted_level
                ).alias("estimate"),
                F.bool_or(is_vocabulary_match).alias("in_vocabulary"),
                F.bool_or(is_vocabulary_match & is_vague).alias("is_vague"),
                is_true(F.bool_or("suppress")).alias("is_suppressed"),
            )
        )
        return join_dimension(df, name_levels, "name_norm")

    def _with_effect(self, df: DataFrame, name: str) -> DataFrame:
        joined = df.join(self._table(name).read(), EFFECTS[name][0], "left")
        return joined.withColumn(
            "estimate", F.col("estimate") + F.zeroifnull(name)
        ).drop(name)


def _compute_median_errors(estimates: DataFrame) -> dict:
    """Compute each branch's median absolute residual, which is the half-width of its 50% prediction interval."""
    branch = (
        F.when(F.col("in_vocabulary"), "vocabulary").otherwise("text").alias("branch")
    )
    abs_residual = F.abs(F.col("log_price") - F.col("estimate"))
    account_means = estimates.groupBy("split", branch, "account_id", "name_norm").agg(
        F.avg(abs_residual).alias("miss")
    )
    medians = exact_quantiles(
        account_means,
        ["split", "branch"],
        "miss",
        {"median_log_miss": 0.5},
        count="votes",
    ).collect()

    def get_half_width(branch_name: str) -> float:
        best_match = min(
            medians,
            key=lambda row: (row.split != "calibration", row.branch != branch_name),
            default=None,
        )
        return best_match.median_log_miss if best_match else 0.0

    return {
        "half_widths": {name: get_half_width(name) for name in ("vocabulary", "text")},
        "misses": [row.asDict() for row in sorted(medians)],
    }


def trained_model(extract: Extract) -> PriceModel:
    """Return the model for the extract's run, training it first if needed."""
    model = PriceModel.of_run(extract.warehouse, extract.run_id)
    if not model.is_finished:
        model.fit(extract.read("all_rows"), extract.read("vocabulary"))
    return model


def price_model_training(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Freeze an extract, train and save a model under its run id, and predict intervals for the test split."""
    extract = Extract(
        Warehouse(spark, warehouse_dir), run_id or default_run_id(as_of)
    ).freeze(source_dir, as_of)
    predictions = trained_model(extract).predict(
        extract.read("all_rows").filter(is_in_split("test"))
    )
    return predictions.select(
        "invoice_id", "line_no", "slice", "unit_price", "p25", "p50", "p75"
    )
