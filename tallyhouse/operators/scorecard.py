"""Scorecards: interpretable logistic regression models that assign points to each level of each feature."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode
from tallyhouse.sources.scratch import stage

# Smaller contributions raise the odds by less than about 10% and are not reported as reasons.
MIN_REASON_CONTRIBUTION = 0.1


@dataclass(frozen=True)
class Scorecard:
    """A log-odds model: ``base`` for the average example, plus ``points`` per feature level (0 for unseen levels)."""

    base: float
    points: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        penalty: float = 2.0,
    ) -> "Scorecard | None":
        """Fit a boolean label on non-null, low-cardinality string features. Return None if ``train_df`` is empty.

        Examples with identical features and label are collapsed into one weighted row.
        """
        terms = F.array(
            *(F.concat(F.lit(f"{feature}="), feature) for feature in features)
        ).alias("terms")
        weighted_df = stage(
            train_df.groupBy(
                terms, F.col(label_col).cast("double").alias("label")
            ).count()
        )
        total, positives = weighted_df.selectExpr(
            "sum(count)", "sum(count * label)"
        ).first()
        if not total:
            return None
        if positives in (0, total):
            return cls(math.log((positives + 0.5) / (total - positives + 0.5)), {})

        freq_df = (
            weighted_df.select(F.explode("terms").alias("term"), "count")
            .groupBy("term")
            .agg(F.sum("count") / total)
        )
        term_freqs = dict(sorted(freq_df.collect()))
        encoder = CountVectorizerModel.from_vocabulary(
            list(term_freqs), inputCol="terms", outputCol="features"
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=penalty / total,
            standardization=False,
            maxIter=40,
        )
        model = regression.fit(encoder.transform(weighted_df))

        coefficients = {feature: {} for feature in features}
        for term, coef in zip(
            term_freqs, model.coefficients.toArray().tolist(), strict=True
        ):
            feature, _, level = term.partition("=")
            coefficients[feature][level] = coef
        means = {
            feature: sum(
                coef * term_freqs[f"{feature}={level}"]
                for level, coef in levels.items()
            )
            for feature, levels in coefficients.items()
        }
        points = {
            feature: {level: coef - means[feature] for level, coef in levels.items()}
            for feature, levels in coefficients.items()
        }
        return cls(model.intercept + sum(means.values()), points)

    def _earned(self) -> dict[str, Column]:
        return {
            feature: decode(feature, levels, 0.0)
            for feature, levels in self.points.items()
        }

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-sum(self._earned().values(), F.lit(self.base))))

    def reasons(self, limit: int) -> Column:
        """Return the features that most increase a row's probability, strongest first, as ``feature: level``."""
        if not self.points:
            return F.array().cast("array<string>")
        contributions = [
            F.when(
                points >= MIN_REASON_CONTRIBUTION,
                F.struct(
                    -points, F.concat(F.lit(f"{feature}: "), feature).alias("reason")
                ),
            )
            for feature, points in self._earned().items()
        ]
        return F.slice(
            F.sort_array(F.array_compact(F.array(*contributions)))["reason"], 1, limit
        )


def evaluate_probabilities(df: DataFrame, probability_col: str, label_col: str) -> dict:
    """Compute ROC AUC (ties count as half) and the Brier scores of the model and the best constant baseline.

    Probabilities are rounded to four decimals for ranking, so at most 10,001 rows are collected to the driver.
    """
    label = F.col(label_col).cast("int")
    grouped = df.dropna(subset=[probability_col, label_col]).groupBy(
        F.round(probability_col, 4)
    )
    bins_df = grouped.agg(
        F.sum(label), F.sum(1 - label), F.sum((F.col(probability_col) - label) ** 2)
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_pos, bin_neg, bin_error in sorted(bins_df.collect()):
        concordant_pairs += bin_pos * (negatives + bin_neg / 2)
        positives = positives + bin_pos
        negatives = negatives + bin_neg
        squared_error = squared_error + bin_error
    total = positives + negatives
    total_pairs = positives * negatives
    return {
        "examples": total,
        "auc": concordant_pairs / total_pairs if total_pairs else None,
        "squared_error": squared_error / total if total else None,
        "constant_squared_error": total_pairs / total**2 if total else None,
    }
