import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.pricing.extract import Extract, is_in_split
from tallyhouse.plans.pricing.model import PriceModel
from tallyhouse.plans.pricing.release import Manifest
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_sources,
)


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, source, tmp_path_factory):
    """Return a warehouse containing the training extract and model for run "one"."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("pricing")))
    jobs.price_model_training(spark, source, warehouse.root.uri, run_id="one")
    return warehouse


def test_model_beats_lookup_baseline_on_unseen_accounts_with_calibrated_intervals(
    spark, source, trained
):
    predictions = pd.DataFrame(
        collect_dicts(
            jobs.price_model_training(spark, source, trained.root.uri, run_id="one")
        )
    )
    baseline = pd.DataFrame(
        run_sql(source, "FROM price_lookup_baseline WHERE split = 'test'")
    ).set_index("slice")
    assert predictions.groupby("slice").size().to_dict() == baseline["lines"].to_dict()
    assert (predictions["p50"].isna() == (predictions["slice"] == "suppressed")).all()

    scored = predictions.dropna()
    mdape = (
        scored.eval("abs(p50 - unit_price) / unit_price")
        .groupby(scored["slice"])
        .median()
    )
    assert (
        mdape["shown"] < baseline["mdape"]["shown"]
        and mdape["unseen"] < 0.8 * baseline["mdape"]["unseen"]
    )
    assert scored.eval("0 < p25 <= p50 <= p75").all()
    assert 0.45 <= scored.eval("p25 <= unit_price <= p75").mean() <= 0.55


def test_edge_case_rows_get_ordered_quantiles_that_depend_only_on_features(
    spark, awkward_dir
):
    inputs = pd.DataFrame(
        run_sql(awkward_dir, "FROM price_training_extract WHERE split = 'test'")
    )
    predictions = inputs.merge(
        pd.DataFrame(collect_dicts(jobs.price_model_training(spark, awkward_dir)))
    )
    assert len(predictions) == len(inputs)
    scored = predictions[predictions["slice"] != "suppressed"]
    assert len(scored) and scored.eval("0 < p25 <= p50 <= p75 < inf").all()
    assert (
        scored.groupby(["name_norm", "state", "month_no"])["p50"].nunique() == 1
    ).all()


def test_holdout_prices_do_not_leak_into_training(spark, trained, warehouse):
    extract = Extract(trained, "one")
    blind_model = PriceModel.of_run(warehouse, "blind")
    masked_labels = {
        name: F.when(is_in_split("test"), 9.0).otherwise(F.col(name))
        for name in ("unit_price", "log_price")
    }
    blind_model.fit(
        extract.read("all_rows").withColumns(masked_labels), extract.read("vocabulary")
    )

    names = ["turf cut", "rear turf cut", "never seen before", "?!"]
    input_df = make_df(
        spark,
        "name_norm string, state string, month_no int",
        [(name, "CA", 5) for name in names],
    )
    expected = collect_dicts(PriceModel.of_run(trained, "one").predict(input_df))
    assert all(row["p50"] for row in expected)
    assert_same_rows(collect_dicts(blind_model.predict(input_df)), expected)


def test_passing_model_is_staged_and_published_only_on_request(spark, source, trained):
    for publish, outcome, active_version in (
        (False, "staged", None),
        (True, "published", "one"),
    ):
        checks_df = jobs.price_model_release(
            spark, source, trained.root.uri, run_id="one", publish=publish
        )
        assert set(collect_tuples(checks_df, "outcome", "passed")) == {(outcome, True)}
        assert Manifest.of(trained).read()["active"] == active_version


def test_model_that_cannot_be_evaluated_is_rejected(spark, tmp_path, warehouse):
    checks_df = jobs.price_model_release(
        spark, write_sources(tmp_path), warehouse.root.uri, run_id="x", publish=True
    )
    assert set(collect_tuples(checks_df, "outcome")) == {("rejected",)}
    assert Manifest.of(warehouse).read()["active"] is None


def test_manifest_publishes_only_validated_versions_and_rolls_back(warehouse):
    manifest = Manifest.of(warehouse)
    for version in ("one", "two"):
        manifest.submit(version, passed=True)
        manifest.publish(version)
    manifest.submit("bad", passed=False)
    for version in ("bad", "unknown"):
        with pytest.raises(ValueError, match="has not passed"):
            manifest.publish(version)
    manifest.publish("one")
    assert manifest.read() == {
        "active": "one",
        "staged": None,
        "history": ["two"],
        "rejected": ["bad"],
    }


def test_complete_extract_is_reused_and_incomplete_extract_cannot_be_read(
    spark, tmp_path, trained
):
    assert not jobs.price_training_extract(
        spark, write_sources(tmp_path), trained.root.uri, run_id="one"
    ).isEmpty()
    trained.table("datasets/price/half/all_rows").replace(spark.range(1))
    with pytest.raises(FileNotFoundError, match="not finished"):
        Extract(trained, "half").read("all_rows")
