from datetime import date

import pytest

from tallyhouse import cli, jobs
from tallyhouse.clock import utc
from tests.support import assert_matches_sql


def test_job_parameters_become_typed_options():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["ad_landing_report", "in", "--first-day", "2026-05-01"]
    ).first_day == date(2026, 5, 1)
    assert parse_args(
        ["payment_orders_sync", "in", "--runs", "2026-05-01T02:00+01:00"]
    ).runs == [utc("2026-05-01T01:00")]
    assert parse_args(["price_model_release", "in", "--publish"]).publish
    with pytest.raises(SystemExit):
        parse_args(["load_accounts", "in", "--publish"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in [*jobs.__all__, "fit_refresh", "metrics_refresh", "retention_sweep"]
    )


def test_job_runs_and_writes_output(spark, awkward_dir, warehouse, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "load_accounts",
            awkward_dir,
            "--warehouse-dir",
            warehouse.root.uri,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), "load_accounts", awkward_dir)
    assert warehouse.table("src_accounts").exists


def test_file_check_and_metrics_refresh_run_from_cli(
    spark, awkward_dir, warehouse, tmp_path
):
    (tmp_path / "short.tsv").write_text("a\tb\n1\n")
    cli.main(
        [
            "file_check",
            str(tmp_path / "short.tsv"),
            "--warehouse-dir",
            warehouse.root.uri,
        ]
    )
    assert warehouse.last_report("delimited_file_check")["faults"] == 1
    cli.main(["metrics_refresh", awkward_dir, "--warehouse-dir", warehouse.root.uri])
    assert warehouse.table("account_metrics_store").read().count() > 0
