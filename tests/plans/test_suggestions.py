from statistics import median

import pytest

from tallyhouse import jobs
from tallyhouse.plans.pricing.model import PriceModel
from tallyhouse.plans.pricing.suggestions import suggest_prices
from tests.support import make_df, collect_dicts, run_sql, collect_tuples, write_sources


class StubPriceModel:
    """Stub model that predicts prices proportional to the length of the item name."""

    def __init__(self, spark):
        self.spark = spark

    def vocabulary(self):
        rows = [
            ("drain rodding", False),
            ("drain rodding rear", False),
            ("drain rodding front", False),
            ("misc", True),
        ]
        return make_df(self.spark, "name_norm string, suppress boolean", rows)

    def predict(self, df):
        return df.selectExpr(
            "*", *(f"{n}D * length(name_norm) AS p{25 * n}" for n in (1, 2, 3))
        )


def test_suggest_prices_selects_expected_route_for_each_name(spark):
    names = ["drain rodding", "drain roddings", "drain cleaning", "misc", "zzz"]
    items_df = make_df(
        spark, "name_norm string, state string", [(name, "TX") for name in names]
    )
    assert collect_tuples(
        suggest_prices(StubPriceModel(spark), items_df, 7),
        "name_norm",
        "route",
        "nearest_name",
        "p25",
        "p75",
    ) == [
        ("drain cleaning", "model", None, 14, 42),
        ("drain rodding", "vocabulary", None, 13, 39),
        ("drain roddings", "neighbour", "drain rodding", 18, 54),
        ("misc", "suppressed", None, None, None),
        ("zzz", "silent", None, None, None),
    ]


def test_suggestions_beat_vocabulary_median_and_reuse_stored_model(
    spark, data_dir, tmp_path, warehouse
):
    source = str(data_dir / "sf0.1")
    rows = collect_dicts(
        jobs.saved_item_price_suggestions(
            spark, source, warehouse.root.uri, version="v1"
        )
    )
    state_by_account = {
        row["account_id"]: row["state"]
        for row in run_sql(source, "FROM account_profile_dim")
    }
    median_prices = {
        row["name_norm"]: row["median_price"]
        for row in run_sql(source, "FROM price_name_vocabulary")
    }
    named_item_ids = [
        row["item_id"]
        for row in run_sql(source, "FROM load_saved_items")
        if (row["name"] or "").strip()
    ]
    assert sorted(row["item_id"] for row in rows) == sorted(named_item_ids)
    for row in rows:
        assert row["state"] == state_by_account.get(row["account_id"]) and (
            row["state"] is None
        ) == (row["route"] == "no_state")
        is_priced = row["route"] in ("vocabulary", "neighbour", "model")
        assert (
            0 < row["p25"] <= row["p50"] <= row["p75"]
            if is_priced
            else row["p50"] is None
        )

    vocabulary_rows = [
        row for row in rows if row["route"] == "vocabulary" and (row["price"] or 0) > 0
    ]
    model_mdape = median(abs(row["p50"] / row["price"] - 1) for row in vocabulary_rows)
    assert model_mdape < median(
        abs(median_prices[row["name_norm"]] / row["price"] - 1)
        for row in vocabulary_rows
    )
    route_shares = warehouse.last_report("saved_item_price_suggestions")
    assert route_shares.pop("version") == "v1" and sum(
        route_shares.values()
    ) == pytest.approx(1)

    metrics_before = PriceModel.of_run(warehouse, "v1").metrics
    jobs.saved_item_price_suggestions(
        spark, write_sources(tmp_path), warehouse.root.uri, version="v1"
    )
    assert PriceModel.of_run(warehouse, "v1").metrics == metrics_before
