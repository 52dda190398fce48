from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.history import SCD2History, is_valid_on
from tallyhouse.operators.merge import (
    MAX_SPANS,
    TimeSpans,
    append_new,
    iter_pending_batches,
    upsert,
)
from tallyhouse.operators.parity import TableComparison
from tests.support import make_df, collect_tuples

ROW_SCHEMA = "id int, version int, month string"
PLAN_HISTORY = SCD2History("plans", keys=["user"], tracked=["plan"])
DAYS = [date(2026, 5, 30) + timedelta(days=offset) for offset in range(4)]


def test_upsert_moves_updated_rows_and_preserves_unaffected_partitions(
    spark, warehouse
):
    table = warehouse.table("rows", partition_by="month")
    upsert(
        table,
        make_df(spark, ROW_SCHEMA, [(1, 1, "jan"), (2, 5, "feb"), (3, 1, "mar")]),
        ["id"],
        "version",
    )
    unaffected_partition = table.folders["mar"]
    upsert(
        table,
        make_df(spark, ROW_SCHEMA, [(1, 2, "apr"), (1, 2, "apr"), (2, 4, "apr")]),
        ["id"],
        "version",
    )
    assert collect_tuples(table.read()) == [(1, 2, "apr"), (2, 5, "feb"), (3, 1, "mar")]
    assert table.folders["mar"] == unaffected_partition and "jan" not in table.folders


def test_empty_upsert_commits_nothing(spark, warehouse):
    table = warehouse.table("rows", partition_by="month")
    upsert(table, make_df(spark, ROW_SCHEMA, [(1, 1, "jan")]), ["id"])
    version = table.version
    upsert(table, make_df(spark, ROW_SCHEMA, []), ["id"])
    assert table.version == version


def test_append_new_inserts_only_new_keys(spark, warehouse):
    table = warehouse.table("rows", partition_by="month")
    append_new(table, make_df(spark, ROW_SCHEMA, [(1, 1, "jan")] * 2), ["id"])
    append_new(
        table, make_df(spark, ROW_SCHEMA, [(1, 1, "jan"), (2, 1, "jan")]), ["id"]
    )
    assert collect_tuples(table.read(), "id") == [(1,), (2,)]
    assert collect_tuples(table.read_last_write(), "id") == [(2,)]


def test_pending_batches_resume_from_committed_watermark(spark, warehouse):
    def to_timestamp(hour):
        return AS_OF + timedelta(hours=hour)

    table = warehouse.table("rows")
    schema = "id int, at timestamp"
    first_batch, state = next(
        iter_pending_batches(
            make_df(
                spark,
                schema,
                [(1, to_timestamp(1)), (2, to_timestamp(2)), (3, to_timestamp(9))],
            ),
            "at",
            [to_timestamp(5)],
            table,
        )
    )
    table.write(first_batch, state=state)
    updated_source = make_df(
        spark,
        schema,
        [
            (1, to_timestamp(1)),
            (2, to_timestamp(2)),
            (3, to_timestamp(9)),
            (4, to_timestamp(2)),
        ],
    )
    batches = [
        collect_tuples(batch, "id")
        for batch, _ in iter_pending_batches(
            updated_source, "at", [to_timestamp(0), to_timestamp(5)], table
        )
    ]
    assert batches == [[(2,), (4,)], [(3,)]]


@pytest.fixture
def apply_day(spark, warehouse):
    def apply_snapshot(day_index, *rows):
        table = PLAN_HISTORY.table(warehouse)
        PLAN_HISTORY.apply(
            table,
            make_df(spark, "user string, plan string, note string", rows),
            DAYS[day_index],
        )
        return table.read()

    return apply_snapshot


def test_scd2_closes_opens_and_reopens_versions(apply_day):
    apply_day(0, ("same", "solo", "first"), ("moves", None, ""), (None, "solo", ""))
    apply_day(1, ("same", "solo", "untracked"), ("moves", "team", ""))
    history = apply_day(
        3, ("same", "solo", "untracked"), ("moves", "team", ""), (None, "solo", "")
    )
    assert collect_tuples(
        history,
        "user",
        "plan",
        "note",
        "valid_from",
        "valid_to",
        "is_current",
        "is_deleted",
    ) == [
        (None, "solo", "", DAYS[0], DAYS[1], False, True),
        (None, "solo", "", DAYS[3], None, True, False),
        ("moves", None, "", DAYS[0], DAYS[1], False, False),
        ("moves", "team", "", DAYS[1], None, True, False),
        ("same", "solo", "first", DAYS[0], None, True, False),
    ]
    assert collect_tuples(history.filter(is_valid_on(DAYS[1])), "user", "plan") == [
        ("moves", "team"),
        ("same", "solo"),
    ]


def test_scd2_overwrites_same_day_snapshot_and_rejects_earlier_days(apply_day):
    apply_day(0, ("a", "solo", ""))
    apply_day(1, ("b", "team", ""))
    history = apply_day(1, ("a", "solo", ""))
    assert collect_tuples(history, "user", "valid_from", "valid_to", "is_deleted") == [
        ("a", DAYS[0], None, False)
    ]
    with pytest.raises(ValueError, match="already holds"):
        apply_day(0)


def test_comparison_tolerates_only_floating_point_noise(spark):
    schema = "id int, n bigint, x double"
    left_df = make_df(
        spark, schema, [(1, 10**9, 1e9), (2, None, 0.0), (3, 1, None), (4, 1, 1.0)]
    )
    right_df = make_df(
        spark, schema, [(1, 10**9 + 1, 1e9 + 1), (2, None, 1e-5), (3, 1, 1.0)]
    )
    comparison = TableComparison(left_df, right_df, "id", ["n", "x"])
    assert collect_tuples(comparison.verdict()) == [
        ("n", 1, 0, 3, 1, 1, 1, False),
        ("x", 1, 0, 3, 1, 0, 2, False),
    ]
    assert collect_tuples(comparison.differences(), "id", "metric") == [
        (1, "n"),
        (2, "x"),
        (3, "x"),
        (4, "n"),
        (4, "x"),
    ]


def test_time_spans_stay_narrow_for_late_rows_and_cover_scattered_rows(
    spark, warehouse
):
    def make_events_df(minutes):
        df = make_df(
            spark,
            "minute int, ts timestamp",
            [(n, AS_OF + timedelta(minutes=n)) for n in minutes],
        )
        return df.withColumn("day", F.to_date("ts"))

    def read_minutes(spans):
        return [
            minute
            for (minute,) in collect_tuples(spans.read(log_table, "ts"), "minute")
        ]

    log_table = warehouse.table("log", partition_by="day")
    log_table.write(make_events_df(range(3 * 1440)))
    late = TimeSpans.of(make_events_df([10, 1438, 1439]), "ts", timedelta(minutes=2))
    assert late.days == ["2026-07-01", "2026-07-02"] and read_minutes(late) == [
        10,
        11,
        12,
        1438,
        1439,
        1440,
        1441,
    ]

    minutes = [*range(0, 2000, 100), 4000]
    scattered = TimeSpans.of(make_events_df(minutes), "ts")
    assert len(scattered.spans) == MAX_SPANS and set(minutes) <= set(
        read_minutes(scattered)
    ) <= {*range(1901), 4000}
    assert read_minutes(TimeSpans.of(make_events_df([]), "ts")) == []
