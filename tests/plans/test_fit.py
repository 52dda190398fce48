import json
from dataclasses import replace

import pytest

from tallyhouse import jobs
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import collect_tuples, write_sources


@pytest.fixture
def four_accounts(tmp_path):
    # The name and phone number in the note are synthetic.
    invoice = {
        "CreatedTime": make_extended_json_date("2026-06-01"),
        "Notes": "Ask for Quinta Vorwex on 000-000-0000",
    }
    names = ["valid", "rambling", "inventive", "crashing"]
    accounts = [{"_id": name, "BusinessName": name} for name in names]
    invoices = [invoice | {"_id": name, "AccountId": name} for name in names]
    return write_sources(
        tmp_path, snapshot_lines=make_export_lines(accounts=accounts, invoices=invoices)
    )


def test_cohort_assignment_depends_on_experiment_and_holdout_percent(
    spark, awkward_dir, warehouse
):
    def get_control_accounts(**kwargs):
        assignments_df = jobs.experiment_cohort_assignment(
            spark, awkward_dir, warehouse.root.uri, **kwargs
        )
        return set(
            collect_tuples(assignments_df.filter("cohort = 'control'"), "account_id")
        )

    small_holdout = get_control_accounts(holdout_percent=20)
    large_holdout = get_control_accounts(holdout_percent=50)
    assert (
        small_holdout
        < large_holdout
        != get_control_accounts(holdout_percent=50, experiment="another")
    )
    assert sorted(warehouse.table("experiment_assignments").folders) == [
        "another",
        "fit_rollout_v2",
    ]
