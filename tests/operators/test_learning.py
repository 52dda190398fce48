"""Tests for model fitting and evaluation against their mathematical definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.regression import (
    fit_ridge,
    with_hashed_terms,
    with_prediction,
)
from tallyhouse.operators.scorecard import Scorecard, evaluate_probabilities
from tests.support import make_df, collect_dicts


def test_ridge_with_hash_collisions_matches_closed_form_solution(spark):
    rng, penalty = np.random.default_rng(1), 3.0
    rows = [
        (
            [f"w{n}" for n in rng.integers(40, size=3)],
            float(rng.normal(5, 2)),
            float(rng.uniform(0.1, 2)),
        )
        for _ in range(60)
    ]
    train_df = make_df(
        spark, "terms array<string>, y double, w double", rows
    ).repartition(3)
    hashed_df = with_hashed_terms(train_df, F.col("terms"), 16)
    model = fit_ridge(
        hashed_df, F.col("y"), F.col("w"), penalty, passes=100, tolerance=1e-13
    )

    preds = with_prediction(hashed_df, model, "fitted").collect()
    design_matrix = np.array([[1, *row.features.toArray()] for row in preds])
    xtw = design_matrix.T * [row.w for row in preds]
    expected_coefs = np.linalg.solve(
        xtw @ design_matrix + np.diag([0] + [penalty] * 16),
        xtw @ [row.y for row in preds],
    )
    assert [model.intercept, *model.coefficients.toArray()] == pytest.approx(
        expected_coefs, abs=1e-5
    )
    assert [row.fitted for row in preds] == pytest.approx(
        design_matrix @ expected_coefs, abs=1e-5
    )


def test_scorecard_matches_observed_rates_and_reports_only_risk_increasing_reasons(
    spark,
):
    counts = {
        ("off", "new"): (75, 25),
        ("off", "old"): (50, 50),
        ("on", "new"): (250, 750),
        ("on", "old"): (100, 900),
    }
    rows = [
        (*levels, label)
        for levels, (n_pos, n_neg) in counts.items()
        for label in [True] * n_pos + [False] * n_neg
    ]
    schema = "renewal string, age string, lost boolean"
    scorecard = Scorecard.fit(
        make_df(spark, schema, rows), ["renewal", "age"], "lost", penalty=1e-6
    )

    test_df = make_df(
        spark, schema, [(*levels, None) for levels in [*counts, ("unheard of", "old")]]
    )
    scored = collect_dicts(
        test_df.select(
            scorecard.probability().alias("risk"), scorecard.reasons(3).alias("reasons")
        )
    )
    assert [row["risk"] for row in scored[:4]] == pytest.approx(
        [0.75, 0.5, 0.25, 0.1], abs=0.002
    )
    assert [row["reasons"] for row in scored] == [
        ["renewal: off", "age: new"],
        ["renewal: off"],
        ["age: new"],
        [],
        [],
    ]


def test_scorecard_with_single_class_predicts_smoothed_constant(spark):
    train_df = make_df(spark, "age string, lost boolean", [("new", False)] * 4)
    scorecard = Scorecard.fit(train_df, ["age"], "lost")
    assert train_df.select(scorecard.probability(), scorecard.reasons(3)).first() == (
        pytest.approx(0.1),
        [],
    )
    assert Scorecard.fit(train_df.limit(0), ["age"], "lost") is None


def test_auc_gives_half_credit_to_ties(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    metrics = evaluate_probabilities(
        make_df(spark, "risk double, lost boolean", rows), "risk", "lost"
    )
    expected = {
        "examples": 4,
        "auc": 3.5 / 4,
        "squared_error": 0.13,
        "constant_squared_error": 0.25,
    }
    assert metrics == pytest.approx(expected)
