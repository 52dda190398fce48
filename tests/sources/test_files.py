from datetime import date
from decimal import Decimal
from pathlib import Path

from tallyhouse.clock import utc
from tallyhouse.sources import delimited, exports
from tallyhouse.sources.event_exports import EventExports
from tallyhouse.sources.raw import SCHEMAS, read_raw
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples

TEXTS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "line\r\nbreak\n",
    "tab\t",
    "back\\slash\\",
    "#hash",
    "null",
    "ü🌱",
]


def test_csv_and_json_lines_round_trip_exactly(spark, tmp_path):
    rows = [
        (text, Decimal("-0.05"), utc("2026-01-02T03:04:05.000006")) for text in TEXTS
    ] + [("x", None, None)]
    df = make_df(spark, "text string, amount decimal(18,2), at timestamp", rows)
    delimited.write_csv(df, f"{tmp_path}/csv")
    delimited.write_json_lines(df, f"{tmp_path}/json")
    assert collect_tuples(
        delimited.read_csv(spark, f"{tmp_path}/csv", df.schema)
    ) == collect_tuples(df)
    assert collect_tuples(
        delimited.read_json_lines(spark, f"{tmp_path}/json", df.schema)
    ) == collect_tuples(df)


def test_tsv_has_one_line_per_row(spark, tmp_path):
    delimited.write_tsv(
        make_df(spark, "name string, n int", [("a\tb\r\nc", 1)]).coalesce(1),
        f"{tmp_path}/tsv",
    )
    (part_file,) = tmp_path.glob("tsv/part-*")
    assert part_file.read_text() == "name\tn\na b  c\t1\n"


def test_export_folders_round_trip_with_completion_markers(spark, warehouse):
    lines = [
        ("07", "accounts", '{"_id":"a"}'),
        ("07", "accounts", ""),
        ("07", ".complete", ""),
        ("08:00", "", "x"),
    ]
    root = warehouse.root / "exports"
    exports.write_export_folders(
        make_df(spark, SCHEMAS["snapshot_lines"], lines), root.uri
    )
    assert list(Path(root.uri).glob("*/*/*.gz"))
    assert exports.list_completed_exports(root) == ["07"]
    assert collect_tuples(exports.read_export_folders(root)) == sorted(lines)


def test_parse_lines_reports_rejection_reasons(spark):
    # The malformed lines are synthetic test data.
    expected_reasons = {
        '{"_id":"a"}': None,
        '{ "x": 1, "_id": "7" } ': None,
        "": "not_an_object",
        ' {"_id":"a"}': "not_an_object",
        '{"_id":"a"': "invalid_json",
        '{"_id":"a"}{"_id":"b"}': "invalid_json",
        '{"_id":"a"}}': "invalid_json",
        '{"_id":"a","x":[1,}': "invalid_json",
        '{"_id":"a","x":NaN}': "invalid_json",
        '{"_id":7}': "no_string_id",
        '{"_id":{"$oid":"7"}}': "no_string_id",
        '{"x":{"_id":"a"}}': "no_string_id",
    }
    lines_df = make_df(
        spark,
        SCHEMAS["snapshot_lines"],
        [("07", "accounts", line) for line in expected_reasons],
    )
    assert (
        dict(collect_tuples(exports.parse_lines(lines_df), "raw_line", "rejection"))
        == expected_reasons
    )


def test_event_exports_read_only_requested_days(spark, awkward_dir, warehouse):
    events_df = read_raw(spark, awkward_dir, "product_events").filter(
        "upload_time >= '2026-06-29'"
    )
    event_exports = EventExports(warehouse.root / "events")
    event_exports.write(events_df)
    expected_df = events_df.filter(
        "source_project = 'web' AND date(upload_time) = '2026-07-01'"
    )
    actual_df = event_exports.read({"web": [date(2026, 7, 1), date(2030, 1, 1)]})
    assert_same_rows(
        collect_dicts(actual_df, *events_df.columns), collect_dicts(expected_df)
    )
