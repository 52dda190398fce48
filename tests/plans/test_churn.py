"""Check churn examples against the subscription mart and evaluate the model on a holdout month."""

from datetime import date

import numpy as np
import pytest

from tallyhouse import jobs
from tallyhouse.clock import AS_OF, utc
from tallyhouse.plans.subscriptions.churn import (
    CHURN_RISK_TABLE,
    Cutoffs,
    build_churn_examples,
    signals,
)
from tallyhouse.plans.subscriptions.events import parse_billing_events
from tallyhouse.plans.subscriptions.states import SUBSCRIPTION_KEY
from tallyhouse.sources.raw import SCHEMAS
from tests.support import make_df, collect_dicts, collect_tuples, write_sources

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


def make_event(subscriber_id, name, day, product="premium"):
    string_params = {
        "original_transaction_id": "1",
        "subscription_duration": "1m",
        "product_id": product,
    }
    params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in string_params.items()
    ]
    return {
        "feed": "ios",
        "event_name": name,
        "event_time": utc(day),
        "account_id": subscriber_id,
        "event_params": params,
    }


def make_paid_event(subscriber_id, day, product="premium"):
    return make_event(subscriber_id, "subscription_paid", day, product)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_examples_and_labels_match_subscription_mart(
    spark, data_dir, awkward_dir, side_by_side, tables
):
    def check(tables):
        source = str(data_dir / "sf0.01") if tables == "sample" else awkward_dir
        june_active, july_active = (
            {
                row[:3]: row[3:]
                for row in collect_tuples(
                    mart.filter("is_active"),
                    *SUBSCRIPTION_KEY,
                    "account_id",
                    "tier_priority"
                )
            }
            for mart in (
                jobs.account_subscriptions_rebuild(spark, source, as_of=utc(str(day)))
                for day in (JUNE, JULY)
            )
        )
        expected = {
            (JULY, *key, account, None) for key, (account, _) in july_active.items()
        }
        for key, (account, tier) in june_active.items():
            expected.add(
                (
                    JUNE,
                    *key,
                    account,
                    key not in july_active or july_active[key][1] < tier,
                )
            )
        actual = collect_tuples(
            jobs.churn_risk_scoring(spark, source),
            "cutoff",
            *SUBSCRIPTION_KEY,
            "account_id",
            "lost"
        )
        assert set(actual) == expected and len(actual) == len(expected)

    side_by_side(check)


def test_features_exclude_events_at_or_after_cutoff(spark):
    events = [
        make_paid_event("s", "2026-04-20"),
        make_paid_event("s", "2026-05-20"),
        make_event("s", "billing_retry", "2026-06-01"),
    ]
    events += [
        make_event("s", "renew_product_changed", "2026-05-31T23:59:59", "plus"),
        make_paid_event("s", "2026-06-20", "plus"),
    ]
    invoice_edits = [("1", "2026-03-01"), ("1", "2026-05-30"), ("2", "2026-06-01")]
    versions = [
        {"account_id": "a", "invoice_id": invoice, "modified_time": utc(day)}
        for invoice, day in invoice_edits
    ]
    examples = build_churn_examples(
        parse_billing_events(make_df(spark, SCHEMAS["billing_events"], events)),
        make_df(spark, SCHEMAS["invoice_versions"], versions),
        make_df(spark, "subscriber_id string, account_id string", [("s", "a")]),
        Cutoffs(AS_OF, training_months=5),
    )
    assert collect_tuples(
        examples,
        "cutoff",
        "lost",
        "tenure",
        "plan",
        "plan_change",
        "failed_payment",
        "last_invoice",
    ) == [
        (MAY, False, "a month", "premium", "none", "never", "long ago"),
        (JUNE, True, "a quarter", "premium", "down", "never", "long ago"),
        (JULY, None, "a quarter", "plus", "none", "lately", "this month"),
    ]


def test_risk_is_null_without_training_examples(spark, tmp_path):
    scored = jobs.churn_risk_scoring(
        spark,
        write_sources(tmp_path, billing_events=[make_paid_event("s", "2026-05-20")]),
    )
    assert collect_tuples(scored.drop(*SUBSCRIPTION_KEY)) == [
        (JUNE, None, True, None, None, [])
    ]


def test_scoring_meets_holdout_auc_and_stores_max_risk_per_account(
    spark, data_dir, warehouse
):
    rows = collect_dicts(
        jobs.churn_risk_scoring(spark, str(data_dir / "sf0.1"), warehouse.root.uri)
    )
    risks, labels = (
        np.array([row[name] for row in rows if row["cutoff"] == JUNE])
        for name in ("risk", "lost")
    )
    auc = (np.sign(risks[labels, None] - risks[~labels]).mean() + 1) / 2
    assert (
        len(risks) >= 1000
        and auc >= 0.77
        and np.mean((risks - labels) ** 2) < labels.var()
    )

    report = warehouse.last_report("churn_risk_scoring")
    assert report["auc"] == pytest.approx(auc, abs=0.002)
    assert (
        report["tiers"]["high"]["share_lost"]
        > report["tiers"]["medium"]["share_lost"]
        > labels.mean()
    )
    max_risk_by_account = {}
    feature_names = set(signals())
    for row in rows:
        assert row["tier"] == (
            "high" if row["risk"] >= 0.6 else "medium" if row["risk"] >= 0.3 else "low"
        )
        assert (
            len(row["reasons"]) <= 3
            and {reason.split(":")[0] for reason in row["reasons"]} <= feature_names
        )
        if row["cutoff"] == JULY and row["account_id"]:
            max_risk_by_account[row["account_id"]] = max(
                row["risk"], max_risk_by_account.get(row["account_id"], 0)
            )
    stored = collect_tuples(
        warehouse.table(CHURN_RISK_TABLE).read(), "account_id", "risk", "model_version"
    )
    assert stored == sorted(
        (account, risk, 1) for account, risk in max_risk_by_account.items()
    )
