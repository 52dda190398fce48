"""Tests for sign-in user ID resolution. All IDs are synthetic."""

from tallyhouse.plans.identity.sign_ins import sign_in_audit
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import make_df, collect_tuples, write_sources

PHONE = "p" * 30
WEB = "cus_" + "w" * 30
SUPPLIED = "s" * 30


def make_platform_link(user_id, platform, created_date, product="invoices"):
    created_at = created_date and make_extended_json_date(created_date)
    return {
        "PlatformId": user_id,
        "Platform": platform,
        "Product": product,
        "CreatedAt": created_at,
    }


def master(name, links, *accounts, **fields):
    owned_accounts = [{"AccountId": account} for account in accounts]
    return {
        "_id": name,
        "PlatformUserLinks": links,
        "OwnedAccounts": owned_accounts,
    } | fields


def test_app_and_server_user_ids_follow_precedence_rules(spark, tmp_path, warehouse):
    links = [
        make_platform_link("undated", 1, None),
        make_platform_link(PHONE, 1, "2026-02-01"),
        make_platform_link(WEB, 3, "2026-03-01"),
    ]
    master_users = [
        master(
            "m1", [*links, make_platform_link("other", 1, "2026-01-01", "jobs")], "a"
        ),
        master("m2", [], "a", "b"),
        master("m0", links, "a", DeletedAt=make_extended_json_date("2026-04-01")),
    ]
    lines = make_export_lines(
        masterUser=master_users,
        accountIdentifiers=[{"_id": "ownerless", "UserId": PHONE}],
    )
    expected = {
        ("m1", "a", 1, "invoices", SUPPLIED): (
            "supplied",
            SUPPLIED[:25],
            PHONE[:25],
            True,
        ),
        ("m1", "a", 1, "invoices", None): ("link", PHONE[:25], PHONE[:25], False),
        ("m1", "a", 2, "invoices", None): ("master", "m1", PHONE[:25], True),
        ("m1", "a", 3, "invoices", None): ("link", WEB, PHONE[:25], True),
        ("m1", "a", 1, "jobs", None): ("link", "other", "other", False),
        ("m2", "b", 1, "invoices", None): ("master", "m2", "m2", False),
        ("m0", "b", 1, "invoices", None): ("master", "m0", "m2", True),
        ("m1", "ownerless", 1, "invoices", None): ("link", PHONE[:25], PHONE, True),
        (None, "unknown", None, None, None): (None, None, None, True),
    }
    schema = "number int, master_user_id string, account_id string, platform int, product string, supplied_id string"
    sign_ins_df = make_df(
        spark, schema, [(index, *sign_in) for index, sign_in in enumerate(expected)]
    )
    sign_ins_df.write.parquet(f"{tmp_path}/sign_ins.parquet")
    resolved_df = sign_in_audit(
        spark, write_sources(tmp_path, snapshot_lines=lines), warehouse.root.uri
    )
    assert warehouse.last_report("sign_in_audit")["link"] == {
        "sign_ins": 4,
        "split_share": 0.5,
    }
    actual = collect_tuples(
        resolved_df, "number", "id_source", "app_user_id", "server_user_id", "is_split"
    )
    assert [row[1:] for row in actual] == list(expected.values())
