"""Tune the fit rule's weights and thresholds against human tier labels.

The rule uses only nine boolean signals, so Spark aggregates any number of examples into counts by signals,
fold and label: at most 512 * 6 * 3 cells. Independent searches over those counts then run as Spark tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import percent_bucket
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.fit.scoring import (
    CURRENT_RULE,
    TIERS,
    scored_accounts,
    scoring_metrics,
)
from tallyhouse.plans.fit.verdicts import HUMAN_JUDGE, get_latest_verdicts
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

TRAINING_PERCENT = 80
FOLDS = 5

# L2 penalty on the distance from the current rule, so that parameters change only for a meaningful gain.
DRIFT_PENALTY = 0.05

SIGNALS = list(CURRENT_RULE.points)
PARAMETER_NAMES = [*SIGNALS, "weak_from", "strong_from"]
CURRENT_PARAMETERS = (
    np.array(
        [
            *CURRENT_RULE.points.values(),
            CURRENT_RULE.weak_from,
            CURRENT_RULE.strong_from,
        ]
    )
    / 100
)

# Search bounds for the eight flag weights, the industry bonus and the two thresholds.
LOWER_BOUNDS = np.array([0.0] * 8 + [0.0, 0.1, 0.15])
UPPER_BOUNDS = np.array([0.6] * 8 + [0.3, 0.5, 0.95])
THRESHOLD_GAP = 0.05

_GENERATIONS, _POPULATION, _DECIMALS = 40, 64, 2
_RESULT_SCHEMA = (
    "variant string, train_examples bigint, holdout_examples bigint, parameters array<double>, "
    "objective double, train_f1 double, holdout_f1 double"
)


@dataclass(frozen=True)
class ExampleCounts:
    """Example ``counts[fold, label, pattern]`` for the distinct signal ``patterns``. The last fold is the holdout."""

    patterns: np.ndarray
    counts: np.ndarray

    def macro_f1(self, candidates: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each candidate's F1 on ``counts[label, pattern]``, averaged over labelled or predicted tiers."""
        scores = np.minimum(candidates[:, :-2] @ self.patterns.T, 1).round(9)
        predicted_tiers = (scores >= candidates[:, [-2]]).astype(int) + (
            scores >= candidates[:, [-1]]
        )
        confusion = np.stack(
            [(predicted_tiers == tier) @ counts.T for tier in range(len(TIERS))], axis=1
        )
        occurrences = confusion.sum(axis=1) + confusion.sum(axis=2)
        f1 = 2 * confusion.diagonal(axis1=1, axis2=2) / np.maximum(occurrences, 1)
        return f1.sum(axis=1) / (occurrences > 0).sum(axis=1)

    def objective(self, candidates: np.ndarray) -> np.ndarray:
        fold_scores = [
            self.macro_f1(candidates, fold)
            for fold in self.counts[:FOLDS]
            if fold.any()
        ]
        return np.mean(fold_scores, axis=0) - DRIFT_PENALTY * (
            (candidates - CURRENT_PARAMETERS) ** 2
        ).sum(axis=1)


def count_examples(labelled: DataFrame) -> ExampleCounts:
    """Count labelled accounts by fold, ``expected_tier`` and ``signals``."""
    bucket = percent_bucket("account_id")
    fold = (
        F.when(bucket < TRAINING_PERCENT, bucket % FOLDS).otherwise(FOLDS).alias("fold")
    )
    rows = labelled.groupBy(fold, "expected_tier", "signals").count().collect()
    signals = np.array([[row.signals[name] for name in SIGNALS] for row in rows], float)
    patterns, pattern_indices = np.unique(
        signals.reshape(-1, len(SIGNALS)), axis=0, return_inverse=True
    )
    counts = np.zeros((FOLDS + 1, len(TIERS), len(patterns)))
    for row, pattern_index in zip(rows, pattern_indices, strict=True):
        counts[row.fold, TIERS.index(row.expected_tier), pattern_index] = row["count"]
    return ExampleCounts(patterns, counts)


def _hill_climb(examples: ExampleCounts, seed: int) -> np.ndarray:
    """Hill-climb from the current rule, randomly perturbing a few parameters at a time with a decaying step size.

    Values are rounded to two decimals so that the result can be used as a ``FitRule`` unchanged.
    """
    rng = np.random.default_rng(seed)
    best = CURRENT_PARAMETERS
    for step_size in np.geomspace(0.2, 0.01, _GENERATIONS):
        shape = (_POPULATION, len(best))
        perturbed = best + rng.normal(0, step_size, shape) * (rng.random(shape) < 0.3)
        perturbed = np.clip(perturbed, LOWER_BOUNDS, UPPER_BOUNDS).round(_DECIMALS)
        min_strong_threshold = (
            perturbed[:, -2] + THRESHOLD_GAP + 10**-_DECIMALS
        ).round(_DECIMALS)
        perturbed[:, -1] = np.maximum(perturbed[:, -1], min_strong_threshold)
        candidates = np.vstack([best, perturbed])
        best = candidates[examples.objective(candidates).argmax()]
    return best


def tune(spark: SparkSession, examples: ExampleCounts, searches: int) -> np.ndarray:
    """Return the best parameters across searches. Each scores about 2,500 candidates on the training folds only."""
    training = ExampleCounts(examples.patterns, examples.counts[:FOLDS])
    if not training.counts.any():
        return CURRENT_PARAMETERS

    def run_searches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"best": [_hill_climb(training, seed) for seed in batch["id"]]}
            )

    results = np.array(
        [
            row.best
            for row in spark.range(searches)
            .mapInPandas(run_searches, "best array<double>")
            .collect()
        ]
    )
    return results[training.objective(results).argmax()]


def _evaluate_variant(
    examples: ExampleCounts, variant: str, parameters: np.ndarray
) -> dict:
    train = examples.counts[:FOLDS].sum(axis=0)
    holdout = examples.counts[FOLDS]
    candidate = parameters[np.newaxis]
    return {
        "variant": variant,
        "train_examples": int(train.sum()),
        "holdout_examples": int(holdout.sum()),
        "parameters": parameters.tolist(),
        "objective": examples.objective(candidate).item() if train.any() else None,
        "train_f1": examples.macro_f1(candidate, train).item() if train.any() else None,
        "holdout_f1": (
            examples.macro_f1(candidate, holdout).item() if holdout.any() else None
        ),
    }


def fit_weight_tuning(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    searches: int = 8,
) -> DataFrame:
    """Compare the current and tuned fit rules on training and holdout labels, and save the tuned rule as JSON."""
    labels = get_latest_verdicts(
        read_raw(spark, source_dir, "fit_verdicts"), HUMAN_JUDGE
    )
    labels = labels.where(F.col("expected_tier").isin(TIERS)).select(
        "account_id", "expected_tier"
    )
    export = Export.open(spark, source_dir, warehouse_dir)
    scored = scored_accounts(source_dir, export, scoring_metrics(export, as_of))
    examples = count_examples(scored.join(labels, "account_id"))

    tuned_params = tune(spark, examples, searches)
    params_by_name = dict(zip(PARAMETER_NAMES, tuned_params.tolist(), strict=True))
    Warehouse(spark, warehouse_dir).report("fit_weight_tuning", params_by_name)
    rows = [
        _evaluate_variant(examples, "current", CURRENT_PARAMETERS),
        _evaluate_variant(examples, "tuned", tuned_params),
    ]
    return spark.createDataFrame(rows, _RESULT_SCHEMA)
