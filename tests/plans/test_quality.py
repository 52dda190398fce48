from tallyhouse.plans.quality.delimited import check_tab_separated
from tests.support import collect_tuples


def test_reports_each_format_error_with_column_number(tmp_path, warehouse):
    # The malformed lines are synthetic test data.
    valid_lines = ["ok\tplain", 'ok\t"a ""b"" c"', 'ok\t""', "ok\t"]
    errors_by_line = {
        "short": [(None, "wrong_width")],
        'bare\t5" nail': [(2, "bare_quote")],
        'bare\t"': [(2, "bare_quote")],
        'odd\t"a """b"': [(2, "unescaped_quote")],
        'tab\t"a\tb"': [(None, "wrong_width"), (2, "bare_quote"), (3, "bare_quote")],
    }
    path = tmp_path / "file.tsv"
    path.write_text("\n".join(["kind\ttext", *valid_lines, *errors_by_line]))

    assert collect_tuples(check_tab_separated(str(path), warehouse)) == [
        ("bare", 2, 0, 0, 2, 0),
        ("odd", 1, 0, 1, 0, 0),
        ("ok", 4, 0, 0, 0, 4),
        ("short", 1, 1, 0, 0, 0),
        ("tab", 1, 1, 0, 2, 0),
    ]
    stored_errors = collect_tuples(
        warehouse.table("delimited_file_faults").read(), "line", "column_no", "reason"
    )
    assert stored_errors == [
        (line, *error)
        for line in sorted(errors_by_line)
        for error in errors_by_line[line]
    ]
    assert not warehouse.last_report("delimited_file_check")["passed"]


def test_allows_repeated_header_in_part_files(tmp_path, warehouse):
    (tmp_path / "parts").mkdir()
    for part in "12":
        (tmp_path / "parts" / part).write_text(f"kind\ttext\nok\t{part}\n")
    assert collect_tuples(check_tab_separated(str(tmp_path / "parts"), warehouse)) == [
        ("ok", 2, 0, 0, 0, 2)
    ]
    assert warehouse.last_report("delimited_file_check")["passed"]
