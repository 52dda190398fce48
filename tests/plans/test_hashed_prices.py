"""Test the fixed-size price model, which uses feature hashing."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.pricing.hashed_model import HashedPriceModel, HashingConfig
from tests.support import make_df, get_physical_plan, collect_dicts, run_sql

TRAINING_SCHEMA = "split string, account_id string, name_norm string, state string, month_no int, log_price double"
SMALL_HASHING_CONFIG = HashingConfig(slots=1 << 10)


@pytest.fixture(scope="module")
def extract_rows(spark):
    """Build synthetic prices for two low-variance names that differ only in word order and one high-variance name."""
    rng = np.random.default_rng(1)
    price_distributions = {
        "tap swap": (100, 0.05),
        "swap tap": (400, 0.05),
        "sundries": (50, 1.5),
    }
    rows = [
        (
            split,
            str(account_id),
            name,
            "CA",
            1,
            float(rng.normal(np.log(price), stddev)),
        )
        for account_id, split in enumerate(
            ["calibration", "train", "train", "train"] * 40
        )
        for name, (price, stddev) in price_distributions.items()
    ]
    return make_df(
        spark,
        TRAINING_SCHEMA,
        rows
        + [("train", "bills a lot", "tap swap", "CA", 1, float(np.log(5000)))] * 1000,
    )


@pytest.fixture(scope="module")
def model(extract_rows):
    return HashedPriceModel.fit(extract_rows, SMALL_HASHING_CONFIG)


def predict_intervals(spark, model, *names):
    input_df = make_df(
        spark,
        "name_norm string, state string, month_no int",
        [(name, "CA", 1) for name in names],
    )
    return [
        tuple(row.values())
        for row in collect_dicts(model.predict(input_df), "p25", "p50", "p75")
    ]


def test_model_uses_word_order_weights_accounts_equally_and_widens_high_variance_intervals(
    spark, model
):
    original, swapped, unseen, high_variance, *edge_cases = predict_intervals(
        spark,
        model,
        "tap swap",
        "swap tap",
        "urgent tap swap 🌿",
        "sundries",
        "",
        None,
        "x " * 10_000,
    )
    assert [original[1], swapped[1], unseen[1]] == pytest.approx(
        [100, 400, 100], rel=0.05
    )
    assert high_variance[2] / high_variance[0] > 3 and original[2] / original[0] < 1.25
    assert all(0 < p25 <= p50 <= p75 < np.inf for p25, p50, p75 in edge_cases)


def test_saved_model_preserves_hashing_config_and_contains_no_raw_tokens(
    spark, model, warehouse
):
    model.save(model_dir := warehouse.root / "model")
    reloaded = HashedPriceModel.load(model_dir)
    assert reloaded.rule == SMALL_HASHING_CONFIG and predict_intervals(
        spark, reloaded, "tap swap"
    ) == predict_intervals(spark, model, "tap swap")
    for file in filter(Path.is_file, Path(model_dir.uri).rglob("*")):
        content = str(
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "sundries" not in content and "swap" not in content


def test_model_size_is_independent_of_vocabulary_and_fit_ignores_test_split(
    spark, extract_rows, model
):
    unseen_names_df = spark.range(20_000).selectExpr(
        "'test'", "string(id)", "concat('tap swap w', id)", "'CA'", "1", "9.0d"
    )
    model_with_test_rows = HashedPriceModel.fit(
        extract_rows.union(unseen_names_df), SMALL_HASHING_CONFIG
    )
    assert predict_intervals(spark, model_with_test_rows, "tap swap")[
        0
    ] == pytest.approx(predict_intervals(spark, model, "tap swap")[0], rel=1e-6)
    large_vocab_model = HashedPriceModel.fit(
        extract_rows.union(unseen_names_df).withColumn("split", F.lit("train")),
        SMALL_HASHING_CONFIG,
    )
    assert (
        large_vocab_model.price.numFeatures
        == large_vocab_model.width.numFeatures
        == model.price.numFeatures
        == SMALL_HASHING_CONFIG.slots
    )


def test_fits_on_a_single_training_row_and_predicts_without_a_shuffle(spark):
    train_df = make_df(
        spark, TRAINING_SCHEMA, [("train", "a", "tap", "CA", 1, float(np.log(80)))]
    )
    single_row_model = HashedPriceModel.fit(train_df, SMALL_HASHING_CONFIG)
    assert predict_intervals(spark, single_row_model, "anything")[0][
        1
    ] == pytest.approx(80)
    assert "Exchange" not in get_physical_plan(single_row_model.predict(train_df))
    assert (
        HashedPriceModel.fit(
            train_df.withColumn("split", F.lit("test")), SMALL_HASHING_CONFIG
        )
        is None
    )


def test_error_and_coverage_on_held_out_accounts(spark, data_dir, warehouse):
    source = str(data_dir / "sf0.1")
    predictions = (
        jobs.price_hashed_text_model(spark, source, warehouse.root.uri)
        .toPandas()
        .sort_values("rel_width")
    )
    relative_error = (
        predictions.p50 - predictions.unit_price
    ).abs() / predictions.unit_price
    covered = predictions.unit_price.between(predictions.p25, predictions.p75)
    [baseline] = run_sql(
        source,
        "SELECT mdape FROM price_lookup_baseline WHERE split = 'test' AND slice = 'unseen'",
    )

    assert (
        len(predictions) >= 2000
        and relative_error[predictions.slice == "unseen"].median()
        < 0.8 * baseline["mdape"]
    )
    assert (
        0.4 <= covered.mean() <= 0.6
        and covered.groupby(predictions.slice).mean().between(0.3, 0.7).all()
    )
    assert (
        relative_error.tail(len(predictions) // 10).median()
        >= 2 * relative_error.head(-(len(predictions) // 10)).median()
    )
    assert (predictions.narrow == (predictions.rel_width < 0.5)).all()

    quality = warehouse.last_report("price_hashed_text_model")["quality"]
    unseen_mdape = {
        row["model"]: row["mdape"] for row in quality if row["slice"] == "unseen"
    }
    assert relative_error[predictions.slice == "unseen"].median() == pytest.approx(
        unseen_mdape["hashed"]
    )
    assert unseen_mdape["hashed"] < unseen_mdape["tabled"]
