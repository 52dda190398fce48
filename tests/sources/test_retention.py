import shutil
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import tallyhouse
from tallyhouse.sources.retention import apply_retention
from tests.support import make_df, collect_tuples

OLD = date(2026, 4, 2)
KEPT = date(2026, 4, 3)
TODAY = date(2026, 7, 2)


def make_table_with_expired_and_overwritten_partitions(spark, warehouse):
    table = warehouse.table("history", partition_by="day")
    table.write(make_df(spark, "day date, value int", [(OLD, 1), (KEPT, 2)]))
    table.write(
        make_df(spark, "day date, value int", [(KEPT, 3)]), replacing=[KEPT.isoformat()]
    )
    return table


def test_retention_drops_partitions_immediately_and_deletes_files_after_grace_period(
    spark, warehouse
):
    table = make_table_with_expired_and_overwritten_partitions(spark, warehouse)
    first_report = apply_retention(table, TODAY)
    assert (first_report["dropped"], first_report["files_freed"]) == (
        [OLD.isoformat()],
        0,
    )
    assert (
        collect_tuples(table.read(), "value") == [(3,)]
        and table.read_all_files().count() == 3
    )

    second_report = apply_retention(
        warehouse.table("history"), TODAY + timedelta(days=1), retention_days=None
    )
    assert second_report["files_freed"] == 2 and second_report["bytes_freed"] > 0
    assert collect_tuples(table.read_all_files(), "value") == [(3,)]
    assert (
        apply_retention(warehouse.table("history"), TODAY, grace=timedelta(0))[
            "files_freed"
        ]
        == 0
    )


def test_folders_not_written_by_current_process_are_reported_but_not_deleted(
    spark, warehouse
):
    original_table = make_table_with_expired_and_overwritten_partitions(
        spark, warehouse
    )
    shutil.copytree(original_table.folder.uri, (warehouse.root / "found").uri)
    report = apply_retention(
        copied_table := warehouse.table("found"), TODAY, grace=timedelta(0)
    )
    assert (report["files_freed"], len(report["left_for_operator"])) == (0, 2)
    assert (
        copied_table.read().count() == 1 and copied_table.read_all_files().count() == 3
    )
    assert (
        original_table.remove_if_own(
            (original_table.folder / original_table.folders[KEPT.isoformat()][0]).uri
        )
        is None
    )


def test_sweep_in_separate_process_drops_expired_partitions_and_reports_remaining_bytes(
    spark, warehouse
):
    table = make_table_with_expired_and_overwritten_partitions(spark, warehouse)
    options = [
        "--tables",
        "history",
        "--sweep-days",
        TODAY.isoformat(),
        "--grace-days",
        "0",
    ]
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        "retention_sweep",
        warehouse.root.uri,
        *options,
    ]
    subprocess.run(
        command,
        cwd=Path(tallyhouse.__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )

    report = warehouse.last_report("retention_sweep")["history"]
    assert (report["dropped"], report["bytes_freed"]) == ([OLD.isoformat()], 0)
    assert (
        collect_tuples(warehouse.table("history").read(), "value") == [(3,)]
        and table.read_all_files().count() == 3
    )
    writer_report = apply_retention(
        warehouse.table("history"), TODAY, grace=timedelta(0)
    )
    assert (
        writer_report["bytes_freed"]
        == report["bytes_left"]
        > 0
        == writer_report["bytes_left"]
    )
