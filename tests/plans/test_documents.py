import pytest

from tallyhouse import jobs
from tallyhouse.clock import utc
from tallyhouse.plans.documents.export import Export
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import (
    get_physical_plan,
    collect_dicts,
    collect_tuples,
    write_sources,
)


def test_malformed_fields_do_not_affect_valid_fields(spark, tmp_path):
    invoice = {
        "_id": "i",
        "Date": [1, {"AccountId": "decoy"}],
        "Client": "none",
        "TotalAmount": {"$numberDecimal": "n/a"},
        "Items": [{"Name": "a", "Discount": 5}, {"Name": ""}, None, {"Name": "a"}],
        "CreatedTime": make_extended_json_date("1926-06-15"),
        "IsDeleted": 1,
        "AccountId": "real",
    }
    date_overflow_invoice = {"_id": "j", "Date": {"$date": {"$numberLong": "9" * 18}}}
    source = write_sources(
        tmp_path,
        snapshot_lines=make_export_lines(invoices=[invoice, date_overflow_invoice]),
    )
    assert collect_tuples(jobs.load_invoices(spark, source)) == [
        ("i", "real", None, utc("1926-06-15"), None, None, None, None, 4, ["a", "a"]),
        ("j", None, None, None, None, None, None, None, 0, []),
    ]


def test_requested_export_must_be_complete(spark, tmp_path):
    lines = [
        line
        for name, complete in (("1", True), ("2", True), ("3", False))
        for line in make_export_lines(
            name, complete, accountIdentifiers=[{"_id": f"from-{name}"}]
        )
    ]
    source = write_sources(tmp_path, snapshot_lines=lines)
    assert collect_tuples(
        jobs.load_account_identifiers(spark, source), "account_id"
    ) == [("from-2",)]
    assert collect_tuples(
        jobs.load_account_identifiers(spark, source, snapshot_id="1"), "account_id"
    ) == [("from-1",)]
    with pytest.raises(ValueError, match="not a completed export"):
        jobs.load_account_identifiers(spark, source, snapshot_id="3")


def test_stored_table_is_unchanged_without_a_completed_export(
    spark, tmp_path, warehouse
):
    complete_source = write_sources(
        tmp_path / "a", snapshot_lines=make_export_lines(accounts=[{"_id": "kept"}])
    )
    incomplete_source = write_sources(
        tmp_path / "b",
        snapshot_lines=make_export_lines(complete=False, accounts=[{"_id": "new"}]),
    )
    jobs.load_accounts(spark, complete_source, warehouse.root.uri)
    assert collect_tuples(
        jobs.load_accounts(spark, incomplete_source, warehouse.root.uri), "account_id"
    ) == [("kept",)]
    assert collect_tuples(
        jobs.snapshot_intake(spark, incomplete_source),
        "documents",
        "is_complete",
        "is_chosen",
    ) == [(1, False, False)]


def test_intake_quarantines_rejected_lines(spark, tmp_path, warehouse):
    lines = make_export_lines(
        "1", accounts=[{"_id": "a"}, {"_id": "a", "x": 1}, {"x": 1}]
    )
    summary_df = jobs.snapshot_intake(
        spark, write_sources(tmp_path, snapshot_lines=lines), warehouse.root.uri
    )
    assert collect_tuples(summary_df) == [("1", "accounts", 3, 1, 1, 1, True, True)]
    assert collect_dicts(warehouse.table("quarantine_export_lines").read()) == [
        {
            "snapshot_id": "1",
            "collection_name": "accounts",
            "rejection": "no_string_id",
            "raw_line": '{"x": 1}',
        }
    ]


def test_reuses_tables_loaded_from_the_same_export_without_reparsing(
    spark, tmp_path, warehouse
):
    lines = make_export_lines("1", accounts=[{"_id": "old"}]) + make_export_lines(
        "2", accounts=[{"_id": "new"}]
    )
    source = write_sources(tmp_path, snapshot_lines=lines)
    for loaded_export, should_parse in (("1", True), ("2", False)):
        jobs.load_accounts(spark, source, warehouse.root.uri, loaded_export)
        accounts_df = Export.open(spark, source, warehouse.root.uri).accounts()
        assert ("from_json" in get_physical_plan(accounts_df)) == should_parse
        assert collect_tuples(accounts_df, "account_id") == [("new",)]


def test_export_and_collection_filters_are_pushed_down(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(Export.open(session, awkward_dir).clients())
    assert (
        "EqualTo(snapshot_id,2026-07-01T0000)" in plan
        and "EqualTo(collection_name,clients)" in plan
    )


def test_preserves_extreme_values_and_isolates_type_mismatches(spark, tmp_path):
    invoices = [
        {
            "_id": "huge",
            "TotalAmount": 1e100,
            "Date": {"$date": {"$numberLong": "300000000000000"}},
        },
        {
            "_id": "mixed",
            "Items": [
                {"Name": "a"},
                5,
                None,
                {"Name": 7},
                {"Name": "b", "UnitPrice": 1.5e300},
            ],
        },
        {
            "_id": "typed",
            "ClientId": {"x": 1},
            "Client": {"CatalogId": "c"},
            "IsDeleted": "true",
            "Items": {"Name": "a"},
        },
    ]
    malformed_lines = [
        ("2026-07-01T0000", "invoices", line)
        for line in ('{"_id":"tail"},"x":1', '{"_id":"closed"}]} junk')
    ]
    source = write_sources(
        tmp_path, snapshot_lines=make_export_lines(invoices=invoices) + malformed_lines
    )
    invoices_df = jobs.load_invoices(spark, source).selectExpr(
        "*", "year(invoice_date) AS year"
    )
    assert collect_tuples(
        invoices_df,
        "invoice_id",
        "total_amount",
        "year",
        "client_id",
        "line_item_count",
        "item_names",
    ) == [
        ("huge", 1e100, 11476, None, 0, []),
        ("mixed", None, None, None, 5, ["a", "b"]),
        ("typed", None, None, "c", 0, []),
    ]
    line_items = collect_tuples(
        jobs.invoice_line_items(spark, source), "line_no", "item_name", "unit_price"
    )
    assert line_items == [
        (1, "a", None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, "b", 1.5e300),
    ]


def test_malformed_array_elements_keep_their_positions(spark, tmp_path):
    client = {"_id": "a|1", "Info": ["text", {"Name": "n", "Address": 5}]}
    master_user = {
        "_id": "m",
        "PlatformUserLinks": [5, {"PlatformId": "u"}],
        "OwnedAccounts": [{"AccountId": "a"}, []],
    }
    source = write_sources(
        tmp_path,
        snapshot_lines=make_export_lines(clients=[client], masterUser=[master_user]),
    )
    assert collect_tuples(
        jobs.load_clients(spark, source), "info.name", "info.address"
    ) == [([None, "n"], [None, None])]
    master_users_df = jobs.load_master_users(spark, source)
    assert collect_tuples(
        master_users_df, "links.platform_user_id", "accounts.account_id"
    ) == [([None, "u"], ["a", None])]


def test_saved_items_are_typed_and_their_rejected_lines_quarantined(
    spark, tmp_path, warehouse
):
    raw_lines = [
        '{"_id":"1","Info":{"Name":" ","Price":-2,"Type":{"$numberInt":"2"},"UnitType":7,"Taxable":"yes"}}',
        '{"_id":"2","DeletedAt":null}',
        '{"_id":"3","DeletedAt":false}',
        '{"_id":"4"',
    ]
    lines = [("2026-07-01T0000", raw_line) for raw_line in raw_lines] + [
        ("2026-06-01T0000", '{"_id":"5"}')
    ]
    source = write_sources(
        tmp_path, snapshot_lines=make_export_lines(), saved_item_lines=lines
    )
    items_df = jobs.load_saved_items(spark, source, warehouse.root.uri)
    assert collect_tuples(
        items_df, "item_id", "name", "price", "item_type", "unit_type", "taxable"
    ) == [
        ("1", " ", -2.0, "material", None, None),
        ("2", None, None, None, None, None),
    ]
    assert collect_tuples(
        warehouse.table("quarantine_saved_item_lines").read(), "rejection"
    ) == [("invalid_json",)]
