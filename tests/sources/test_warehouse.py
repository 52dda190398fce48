from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import (
    run_concurrently,
    new_scratch_path,
    short_lived_scratch,
    stage,
)
from tests.support import make_df, collect_tuples


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("numbers", partition_by="month")
    table.replace(
        make_df(spark, "month string, n int", [("2026-01", 1), ("2026-02", 2)]),
        {"watermark": "first"},
    )
    return table


def test_failed_write_leaves_rows_and_state_unchanged(warehouse, table):
    with pytest.raises(Exception, match="no good"):
        table.replace(
            table.read().withColumn("n", F.raise_error("no good").cast("int")),
            {"watermark": "second"},
        )
    reopened = warehouse.table("numbers")
    assert collect_tuples(reopened.read()) == [("2026-01", 1), ("2026-02", 2)]
    assert reopened.state == {"watermark": "first"}


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    before_df = table.read()
    after_df = table.replace(before_df.filter("n = 2").withColumn("n", F.lit(20)))
    assert collect_tuples(before_df) == [("2026-01", 1), ("2026-02", 2)]
    assert collect_tuples(after_df) == [("2026-02", 20)]
    assert len(table.superseded()) == 2


def test_one_commit_appends_to_some_partitions_and_replaces_others(spark, table):
    table.write(
        make_df(spark, "month string, n int", [("2026-01", 10), ("2026-02", 20)]),
        replacing=["2026-02"],
    )
    assert collect_tuples(table.read()) == [
        ("2026-01", 1),
        ("2026-01", 10),
        ("2026-02", 20),
    ]
    assert collect_tuples(table.read_last_write(), "n") == [(10,), (20,)]
    assert table.state == {"watermark": "first"}


def test_column_added_later_is_null_in_older_rows(spark, table):
    table.write(
        make_df(spark, "month string, n int, note string", [("2026-03", 3, "new")])
    )
    assert collect_tuples(table.read(), "n", "note") == [
        (1, None),
        (2, None),
        (3, "new"),
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.write(make_df(spark, "month string, n int", [("2026-01", 10)]))
    rows_before = collect_tuples(table.read())
    february_folders = table.folders["2026-02"]
    table.compact(most_folders=1)
    assert collect_tuples(table.read()) == rows_before
    assert (
        len(table.folders["2026-01"]) == 1
        and table.folders["2026-02"] == february_folders
    )


def test_expiry_drops_partitions_without_deleting_files(table):
    table.expire(before="2026-02")
    assert collect_tuples(table.read()) == [("2026-02", 2)]
    (expired_folder,) = table.superseded()
    assert list(Path(expired_folder).glob("*.parquet"))


def test_conflicting_commit_from_stale_writer_is_rejected(warehouse, table):
    stale_writer = warehouse.table("numbers")
    table.expire(before="2026-02")
    with pytest.raises(FileExistsError):
        stale_writer.replace(stale_writer.read())


def test_partition_values_support_special_characters(spark, warehouse):
    table = warehouse.table("odd", partition_by="name")
    table.replace(
        make_df(spark, "name string, n int", [("a/b: [c]*", 1), ("100% ü", 2)])
    )
    assert collect_tuples(table.read(["a/b: [c]*", "100% ü", "absent"])) == [
        ("100% ü", 2),
        ("a/b: [c]*", 1),
    ]


def test_uncommitted_table_cannot_be_read(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_only_completed_delivery_is_published(spark, warehouse):
    first_path = warehouse.deliver("ids", spark.range(1).write.json)
    with pytest.raises(ZeroDivisionError):
        warehouse.deliver("ids", lambda path: 1 / 0)
    assert warehouse.delivered("ids") == first_path


def test_stage_writes_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_short_lived_scratch_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with short_lived_scratch(spark):
        temp_files = [
            Path(urlparse(file).path) for file in stage(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files) and outer_df.count() == 3


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
