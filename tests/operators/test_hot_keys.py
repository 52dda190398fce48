"""Check that operators that split hot keys match their single-task equivalents."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.joins import join_dimension, asof_join
from tallyhouse.operators.ordered import (
    with_row_number,
    with_running_aggregates,
    with_previous,
)
from tallyhouse.operators.picks import (
    first_non_null,
    latest,
    most_frequent_per_key,
    top_per_key,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.session import configure_session
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, "a", "b"]
    values = [None, -3, 0, 1, 8]
    positions = rng.sample(range(-500, 500), 300)
    return make_df(
        spark,
        "key string, place int, value int",
        [(rng.choice(keys), n, rng.choice(values)) for n in positions],
    )


@pytest.mark.parametrize("slice_size", [1, 20, 10_000])
def test_sliced_windows_match_native_windows(rows, slice_size):
    window = Window.partitionBy("key").orderBy("place")
    slice_id = F.floor(F.col("place") / slice_size)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    actual = with_running_aggregates(
        rows,
        ["key"],
        ["place"],
        slice_id,
        {"sum": (F.sum, "value"), "min": (F.min, "value")},
    )
    actual = with_previous(
        with_row_number(actual, ["key"], ["place"], slice_id, "n"),
        ["key"],
        ["place"],
        slice_id,
        ["value"],
    )
    expected = rows.withColumns(
        {
            "sum": F.sum("value").over(running_window),
            "min": F.min("value").over(running_window),
            "n": F.row_number().over(window),
            "previous": F.lag(F.struct("value")).over(window),
        }
    )
    assert_same_rows(collect_dicts(actual), collect_dicts(expected))


@pytest.mark.parametrize("between", ["linear", "lower", "higher"])
def test_quantiles_match_numpy(spark, between):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(0, 1e6, 401),
        "narrow": 100 + rng.random(400) / 1000,
        "ties": rng.choice([-1e-9, 0.0, 40.0, 1e300], 202),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    valid_rows = [
        (key, value, 1 + i % 3)
        for key, group in groups.items()
        for i, value in enumerate(group)
    ]
    invalid_rows = [("ties", None, 1), ("ties", float("nan"), 1), ("void", None, 1)]
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.875, "most": 1}
    df = make_df(
        spark, "key string, value double, weight int", valid_rows + invalid_rows
    )

    def expected_row(key, group):
        repeated = np.repeat(group, 1 + np.arange(len(group)) % 3)
        quantiles = {
            name: float(np.quantile(repeated, p, method=between))
            for name, p in probabilities.items()
        }
        return {"key": key, **quantiles, "n": len(repeated)}

    for continuous in (False, True):
        actual = exact_quantiles(
            df, ["key"], "value", probabilities, "weight", between, "n", continuous
        )
        assert_same_rows(
            collect_dicts(actual),
            [expected_row(key, group) for key, group in groups.items()],
        )


@pytest.mark.parametrize(
    ("direction", "expected"),
    [
        ("before", [None, None, 5, 200]),
        ("at_or_before", [None, 5, 5, 200]),
        ("at_or_after", [5, 5, 200, None]),
        ("after", [5, 200, 200, None]),
    ],
)
def test_asof_join_finds_nearest_timestamp_in_each_direction(
    spark, direction, expected
):
    def to_timestamp(seconds):
        return None if seconds is None else AS_OF + timedelta(seconds=seconds)

    left_df = make_df(
        spark,
        "key string, time timestamp",
        [("a", to_timestamp(seconds)) for seconds in (0, 5, 100, 9000)],
    )
    right_df = make_df(
        spark,
        "key string, time timestamp",
        [
            ("a", to_timestamp(5)),
            ("a", to_timestamp(5)),
            ("a", to_timestamp(200)),
            ("b", to_timestamp(99)),
        ],
    )
    joined = asof_join(left_df, {"nearest": right_df}, ["key"], "time", direction)
    assert [nearest for _, nearest in collect_tuples(joined, "time", "nearest")] == [
        to_timestamp(seconds) for seconds in expected
    ]


def test_top_per_key_applies_partial_limit_before_shuffle(rows):
    pre_shuffle_plan = get_physical_plan(
        top_per_key(rows, ["key"], ["place"], 50)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_first_latest_and_most_frequent_skip_nulls_and_break_ties_by_value(spark):
    values = [
        (1, None),
        (2, "b"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (4, None),
    ]
    df = make_df(spark, "time int, value string", values).withColumn("key", F.lit(1))
    assert collect_tuples(
        df.agg(
            first_non_null("value", "time").alias("a"),
            latest("value", "time").alias("z"),
        )
    ) == [("a", "c")]
    assert collect_tuples(
        most_frequent_per_key(df, ["key"], "value", 2), "rank", "value", "count"
    ) == [(1, "b", 2), (2, "c", 2)]


def test_join_dimension_uses_skew_join_when_dimension_cannot_be_broadcast(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    dimension = facts.groupBy("key").agg(F.min("id").alias("first"))

    joined = (
        join_dimension(facts, dimension, "key")
        .groupBy("key")
        .agg(F.expr("max(id - first)"))
    )
    assert len(joined.collect()) == 10_001
    assert "skew=true" in get_physical_plan(joined)
