"""A fixed-size price model that uses feature hashing to produce a prediction interval for any item name.

The name's unigrams and bigrams, the state and the month are hashed into shared buckets. One ridge regression predicts
the log price. A second predicts the residual magnitude, so ambiguous names get wide intervals. It is trained on
out-of-fold residuals, split by account, because the price regression overfits rare names in its own training data.
"""

from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import share_where
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.regression import (
    fit_ridge,
    with_hashed_terms,
    with_prediction,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.pricing.baselines import relative_error
from tallyhouse.plans.pricing.extract import Extract, default_run_id, is_in_split
from tallyhouse.plans.pricing.model import MAX_RESIDUAL, trained_model
from tallyhouse.sources.models import saved_model
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.scratch import run_concurrently, stage
from tallyhouse.sources.warehouse import Warehouse

NARROW_WIDTH_THRESHOLD = 0.5

# L2 penalties for the price and width regressions: the weight, in accounts, of each term's zero-effect prior.
PRICE_PENALTY, WIDTH_PENALTY = 1.0, 10.0

# Added to each residual before taking its log, so a chance near-zero residual does not imply certainty.
_MIN_RESIDUAL = 0.02
_MAX_HALF_WIDTH = 5.0
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class HashingConfig:
    """Tokenization pattern and number of hash buckets. Saved with the model."""

    word_pattern: str = r"[\p{L}\p{N}]+"
    slots: int = 1 << 18

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column hashed from ``name_norm, state, month_no``, ignoring nulls."""
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce("name_norm", F.lit(""))), F.lit(self.word_pattern), 0
        )
        next_tokens = F.slice(tokens, 2, F.array_size(tokens))
        bigrams = F.zip_with(
            tokens,
            next_tokens,
            lambda first, second: F.concat(first, F.lit(" "), second),
        )
        context = F.array(
            *(F.concat(F.lit(f"{name}="), name) for name in ("state", "month_no"))
        )
        return with_hashed_terms(
            df, F.array_compact(F.concat(tokens, bigrams, context)), self.slots
        )


def _with_sample_weights(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``weight`` that sums to one per account and name, regardless of billing volume."""
    counts = df.groupBy(
        "account_id", "name_norm", "state", "month_no", "log_price"
    ).count()
    total_count = F.sum("count").over(Window.partitionBy("account_id", "name_norm"))
    return counts.withColumn("weight", F.col("count") / total_count).drop("count")


def _with_out_of_fold_residuals(samples: DataFrame, folds: list[int]) -> DataFrame:
    """Add the absolute out-of-fold residual as ``miss``. With only one fold, use the in-sample residual."""

    def predict_fold(fold: int) -> DataFrame:
        train_df = samples.filter(F.col("fold") != fold) if len(folds) > 1 else samples
        model = fit_ridge(train_df, F.col("log_price"), F.col("weight"), PRICE_PENALTY)
        return with_prediction(samples.filter(F.col("fold") == fold), model, "centre")

    predictions = union_all(
        run_concurrently(
            samples.sparkSession, *(partial(predict_fold, fold) for fold in folds)
        )
    )
    return predictions.withColumn(
        "miss", F.abs(F.col("log_price") - F.col("centre"))
    ).drop("centre")


@dataclass(frozen=True)
class HashedPriceModel:
    """Price and interval-width regressions, with the ``bounds`` of the training log prices.

    The interval half-width is ``scale * expected_residual ** power``.
    """

    rule: HashingConfig
    price: LinearRegressionModel
    width: LinearRegressionModel
    bounds: list[float]
    scale: float = 1.0
    power: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame, rule: HashingConfig) -> "HashedPriceModel | None":
        """Fit on the training split and calibrate on the calibration split. Return None without training rows."""
        fold = F.pmod(F.xxhash64("account_id"), F.lit(2))
        samples = stage(
            rule.with_features(
                _with_sample_weights(df.filter(is_in_split("train")))
            ).withColumn("fold", fold)
        )
        folds, *bounds = samples.agg(
            F.collect_set("fold"), F.min("log_price"), F.max("log_price")
        ).first()
        if not folds:
            return None
        train_df = stage(_with_out_of_fold_residuals(samples, folds))
        residual = F.col("miss")
        weight = F.col("weight")
        # Large residuals are mostly data entry errors. Downweighting them moves the fit from the mean towards the median.
        price_model, width_model = run_concurrently(
            df.sparkSession,
            partial(
                fit_ridge,
                train_df,
                F.col("log_price"),
                weight / (1 + (residual / MAX_RESIDUAL) ** 2),
                PRICE_PENALTY,
            ),
            partial(
                fit_ridge,
                train_df,
                F.log(residual + _MIN_RESIDUAL),
                weight,
                WIDTH_PENALTY,
            ),
        )
        return cls(rule, price_model, width_model, bounds)._calibrated(
            _with_sample_weights(df.filter(is_in_split("calibration")))
        )

    def _calibrated(self, samples: DataFrame) -> "HashedPriceModel":
        """Return a copy of the model calibrated to 50% weighted interval coverage on ``samples``.

        Regularization shrinks all widths towards the mean. The exponent that corrects for this is the log-log slope
        of actual residuals against predicted widths, clipped to [1, 1.5].
        """
        residuals = self._on_log_scale(samples).withColumn(
            "miss", F.abs(F.col("log_price") - F.col("centre"))
        )
        residuals = stage(residuals.withColumn("parts", F.ceil(F.col("weight") * 1000)))
        log_means = residuals.groupBy("account_id", "name_norm").agg(
            F.avg(F.log("miss")).alias("real"),
            F.avg(F.log("half_range")).alias("expected"),
        )
        power = min(
            max(log_means.agg(F.regr_slope("real", "expected")).first()[0] or 1.0, 1.0),
            1.5,
        )
        required_scales = residuals.withColumn(
            "scale", F.col("miss") / F.col("half_range") ** power
        )
        median = exact_quantiles(
            required_scales,
            [],
            "scale",
            {"median": 0.5},
            weight="parts",
            continuous=True,
        ).first()
        return replace(self, scale=median[0] if median else 1.0, power=power)

    def save(self, folder: StoragePath) -> None:
        """Save the coefficients and settings. No item names or tokens are stored."""
        self.price.save((folder / "price").uri)
        self.width.save((folder / "width").uri)
        interval_params = {
            "bounds": self.bounds,
            "scale": self.scale,
            "power": self.power,
        }
        (folder / _SETTINGS_FILE).write_json(
            {"rule": asdict(self.rule), "ranges": interval_params}
        )

    @classmethod
    def load(cls, folder: StoragePath) -> "HashedPriceModel":
        settings = (folder / _SETTINGS_FILE).read_json()
        price_model, width_model = (
            LinearRegressionModel.load((folder / name).uri)
            for name in ("price", "width")
        )
        return cls(
            HashingConfig(**settings["rule"]),
            price_model,
            width_model,
            **settings["ranges"],
        )

    def _on_log_scale(self, df: DataFrame) -> DataFrame:
        predictions = with_prediction(self.rule.with_features(df), self.price, "centre")
        lower_bound, upper_bound = map(F.lit, self.bounds)
        return with_prediction(predictions, self.width, "log_miss").select(
            *df.columns,
            F.least(F.greatest("centre", lower_bound), upper_bound).alias("centre"),
            F.least(
                self.scale * F.exp("log_miss") ** self.power, F.lit(_MAX_HALF_WIDTH)
            ).alias("half_range"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p25``, ``p50`` and ``p75`` predicted from ``name_norm, state, month_no``, without a shuffle."""
        centre = F.col("centre")
        half_width = F.col("half_range")
        log_quartiles = {
            "p25": centre - half_width,
            "p50": centre,
            "p75": centre + half_width,
        }
        return self._on_log_scale(df).select(
            *df.columns,
            *(F.exp(value).alias(name) for name, value in log_quartiles.items()),
        )


def hashed_model(extract: Extract, rule: HashingConfig) -> HashedPriceModel | None:
    """Load the extract's saved model, training it first if needed. Return None without training rows."""

    def train_and_save(folder: StoragePath) -> dict:
        if model := HashedPriceModel.fit(extract.read("all_rows"), rule):
            model.save(folder)
        return {"is_trained": model is not None}

    artifact = saved_model(
        extract.warehouse,
        "hashed_price",
        {"extract": extract.run_id, "rule": asdict(rule)},
        train_and_save,
    )
    return (
        HashedPriceModel.load(artifact.folder) if artifact.facts["is_trained"] else None
    )


def with_interval_widths(intervals: DataFrame) -> DataFrame:
    """Add each interval's width relative to ``p50``, and flag whether it is ``narrow`` enough to display."""
    width = (F.col("p75") - F.col("p25")) / F.col("p50")
    return intervals.withColumns(
        {"rel_width": width, "narrow": width < NARROW_WIDTH_THRESHOLD}
    )


def evaluate_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the median relative error and interval coverage per slice, for narrow intervals, and overall."""
    slices = F.array_compact(
        F.array("slice", F.when(F.col("narrow"), "narrow"), F.lit("all"))
    )
    scored = intervals.dropna(subset="p50").withColumns(
        {"slice": F.explode(slices), "error": relative_error("p50")}
    )
    coverage = share_where(
        F.col("unit_price").between(F.col("p25"), F.col("p75"))
    ).alias("coverage")
    errors = exact_quantiles(
        scored,
        [*group_cols, "slice"],
        "error",
        {"mdape": 0.5},
        count="lines",
        continuous=True,
    )
    return errors.join(
        scored.groupBy(*group_cols, "slice").agg(coverage), [*group_cols, "slice"]
    )


def price_hashed_text_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
    slots: int = HashingConfig.slots,
) -> DataFrame:
    """Train the hashed price model on a frozen extract, and predict each test row's interval with the saved model.

    The run report compares its error and coverage with those of the table-based ``PriceModel``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extract = Extract(warehouse, run_id or default_run_id(as_of)).freeze(
        source_dir, as_of
    )
    model, table_model = run_concurrently(
        spark,
        partial(hashed_model, extract, HashingConfig(slots=slots)),
        partial(trained_model, extract),
    )
    test_df = extract.read("all_rows").filter(is_in_split("test"))
    quartile_cols = ["p25", "p50", "p75"]
    null_predictions = test_df.withColumns(
        dict.fromkeys(quartile_cols, F.lit(None).cast("double"))
    )
    predictions = {
        "hashed": model.predict(test_df) if model else null_predictions,
        "tabled": table_model.predict(test_df),
    }
    output_cols = ["invoice_id", "line_no", "slice", "unit_price", *quartile_cols]
    intervals = stage(
        with_interval_widths(
            union_all(
                predictions[name].select(*output_cols, F.lit(name).alias("model"))
                for name in predictions
            )
        )
    )
    metrics = sorted(evaluate_intervals(intervals, "model").collect())
    warehouse.report(
        "price_hashed_text_model", {"quality": [row.asDict() for row in metrics]}
    )
    return intervals.filter(F.col("model") == "hashed").drop("model")
