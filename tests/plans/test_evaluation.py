import numpy as np
import pytest

from tallyhouse import jobs
from tallyhouse.clock import AS_OF
from tallyhouse.plans.evaluation.tuning import (
    CURRENT_PARAMETERS,
    UPPER_BOUNDS,
    LOWER_BOUNDS,
)
from tallyhouse.plans.fit.verdicts import FLAGS
from tests.brute_force import macro_f1
from tests.documents import make_export_lines
from tests.support import collect_dicts, run_sql, collect_tuples, write_sources

EXAMPLES_SQL = """
SELECT signals, h.expected_tier AS label, ('0x' || left(sha256(account_id), 8))::BIGINT % 100 AS bucket
FROM scored_evidence JOIN latest_verdicts h USING (account_id)
WHERE h.judge = 'human' AND h.expected_tier IN ('none', 'weak', 'strong')
"""


def verdict(account, judge, industry):
    return dict.fromkeys(FLAGS, True) | {
        "account_id": account,
        "judge": judge,
        "judged_at": AS_OF,
        "industry": industry,
    }


def test_evaluation_stores_invalid_labels_coverage_gaps_and_misses(
    spark, tmp_path, warehouse
):
    labels = [
        verdict(account_id, "human", "hvac")
        for account_id in ("right", "wrong", "skipped")
    ] + [verdict("bad", "human", "HVAC")]
    predictions = [
        verdict("right", "model_a", "hvac"),
        verdict("wrong", "model_a", "roofing"),
    ]
    source = write_sources(tmp_path, fit_verdicts=labels + predictions)
    scores_df = jobs.classifier_industry_eval(spark, source, warehouse.root.uri)
    assert collect_tuples(scores_df) == [("model_a", 3, 1, 1 / 3, 0.5, 1 / 3, False)]
    assert collect_tuples(
        warehouse.table("quarantine_labels").read(), "account_id", "reason"
    ) == [("bad", "unknown_industry")]
    assert collect_tuples(
        warehouse.table("classifier_misses").read(), "account_id"
    ) == [("skipped",), ("wrong",)]
    coverage_gaps = warehouse.last_report("classifier_industry_eval")
    assert (
        len(coverage_gaps["industries_without_case"]) == 23
        and coverage_gaps["flags_lacking_a_polarity"] == FLAGS
    )


def test_worksheet_is_rebuilt_from_a_given_id_list(spark, tmp_path, warehouse):
    id_list = tmp_path / "ids.csv"
    id_list.write_text("account_id,pick_no,picked_by\nknown,1,quota\ngone,2,top_up\n")
    source = write_sources(
        tmp_path,
        fit_verdicts=[
            verdict(account_id, "model_a", "hvac")
            for account_id in ("known", "unlisted")
        ],
    )
    worksheet_df = jobs.review_quota_sample(
        spark, source, warehouse.root.uri, id_list=str(id_list)
    )
    assert collect_tuples(worksheet_df, "account_id", "pick_no", "industry") == [
        ("known", 1, "hvac")
    ]
    assert collect_tuples(
        warehouse.table("review_ids_not_found").read(), "account_id"
    ) == [("gone",)]


@pytest.mark.parametrize("awkward", [False, True], ids=["sample", "awkward"])
def test_tuning_reports_correct_metrics_and_improves_objective_within_bounds(
    spark, data_dir, awkward_dir, warehouse, awkward
):
    source = awkward_dir if awkward else str(data_dir / "sf0.1")
    examples = run_sql(source, EXAMPLES_SQL)
    train, holdout = (
        [row for row in examples if (row["bucket"] < 80) == is_train]
        for is_train in (True, False)
    )
    folds = [[row for row in train if row["bucket"] % 5 == fold] for fold in range(5)]

    def compute_f1(parameters, rows):
        *weights, weak_threshold, strong_threshold = parameters
        scores = [
            round(min(float(np.dot(weights, row["signals"])), 1), 9) for row in rows
        ]
        tiers = [
            (
                "strong"
                if score >= strong_threshold
                else "weak" if score >= weak_threshold else "none"
            )
            for score in scores
        ]
        return macro_f1(
            [(row["label"], tier) for row, tier in zip(rows, tiers, strict=True)]
        )

    variants = {
        row["variant"]: row
        for row in collect_dicts(
            jobs.fit_weight_tuning(spark, source, warehouse.root.uri)
        )
    }
    for row in variants.values():
        parameters = row["parameters"]
        fold_scores = [compute_f1(parameters, fold) for fold in folds if fold]
        assert row["objective"] == pytest.approx(
            np.mean(fold_scores) - 0.05 * np.sum((parameters - CURRENT_PARAMETERS) ** 2)
        )
        assert (row["train_f1"], row["holdout_f1"]) == pytest.approx(
            (compute_f1(parameters, train), compute_f1(parameters, holdout))
        )
        assert (row["train_examples"], row["holdout_examples"]) == (
            len(train),
            len(holdout),
        )

    tuned_params = variants["tuned"]["parameters"]
    assert variants["tuned"]["objective"] > variants["current"]["objective"]
    assert (
        all(LOWER_BOUNDS <= tuned_params)
        and all(tuned_params <= UPPER_BOUNDS)
        and tuned_params[-1] >= tuned_params[-2] + 0.05
    )
    assert list(warehouse.last_report("fit_weight_tuning").values()) == tuned_params


def test_text_classifier_is_accurate_on_held_out_accounts(spark, data_dir, warehouse):
    predictions = collect_dicts(
        jobs.industry_text_classifier(
            spark, str(data_dir / "sf0.1"), warehouse.root.uri
        )
    )
    is_correct = [
        row["predicted"] == row["label"]
        for row in predictions
        if row["split"] == "holdout"
    ]
    assert np.mean(is_correct) >= 0.85
    assert warehouse.last_report("industry_text_classifier")[
        "holdout_accuracy"
    ] == pytest.approx(np.mean(is_correct))
    assert all(0 < row["confidence"] <= 1 for row in predictions)


def test_text_classifier_excludes_holdout_labels_and_is_case_insensitive(
    spark, tmp_path
):
    # The hash-based split assigns "a" and "c" to the training set and "f" to the holdout set.
    business_names = {
        "a": "Roof Pros",
        "c": "Cool Air",
        "f": "Lock Masters",
        "lower": "cool air",
        "upper": "COOL AIR",
        "mute": None,
    }
    lines = make_export_lines(
        accounts=[
            {"_id": account_id, "BusinessName": name}
            for account_id, name in business_names.items()
        ]
    )
    labels = [
        verdict("a", "human", "roofing"),
        verdict("c", "human", "hvac"),
        verdict("f", "human", "locksmith"),
    ]
    source = write_sources(tmp_path, snapshot_lines=lines, fit_verdicts=labels)
    predictions = {
        row.pop("account_id"): row
        for row in collect_dicts(jobs.industry_text_classifier(spark, source))
    }
    assert [predictions[account_id]["split"] for account_id in "acf"] == [
        "train",
        "train",
        "holdout",
    ]
    assert {row["predicted"] for row in predictions.values()} == {"roofing", "hvac"}
    assert (
        predictions["lower"] == predictions["upper"]
        and predictions["upper"]["predicted"] == "hvac"
    )
