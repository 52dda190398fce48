from tallyhouse import jobs
from tallyhouse.clock import AS_OF
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import collect_tuples, write_sources

SHORT_ID = "s" * 25


def test_canonical_link_prefers_flagged_link_and_falls_back_to_oldest(
    spark, tmp_path, warehouse
):
    old_link = {"PlatformId": "old", "CreatedAt": make_extended_json_date("2020-01-01")}
    undated_link = {"PlatformId": "a-undated"}
    master_users = [
        {
            "_id": "flagged",
            "PlatformUserLinks": [old_link, undated_link | {"IsFirstLink": True}],
        },
        {
            "_id": "unflagged",
            "PlatformUserLinks": [{"IsFirstLink": True}, undated_link, old_link],
        },
        {"_id": "unlinked"},
    ]
    lines = make_export_lines(
        masterUser=[
            user | {"OwnedAccounts": [{"AccountId": "a"}] * 2} for user in master_users
        ]
    )
    bridge_df = jobs.first_link_accounts(
        spark, write_sources(tmp_path, snapshot_lines=lines), warehouse.root.uri
    )
    expected = [("flagged", "a-undated"), ("unflagged", "old"), ("unlinked", None)]
    assert collect_tuples(bridge_df, "master_user_id", "platform_user_id") == expected
    link_map_df = warehouse.table("map_canonical_links").read()
    assert collect_tuples(
        link_map_df, "master_user_id", "canonical_platform_user_id"
    ) == sorted(expected[:2] * 2)


def test_short_id_collisions_are_reported_and_resolve_to_smallest_account_id(
    spark, tmp_path, warehouse
):
    lines = make_export_lines(
        accounts=[{"_id": f"{SHORT_ID}-1"}],
        accountIdentifiers=[{"_id": f"{SHORT_ID}-2", "UserId": "u"}],
    )
    event = {
        "source_project": "ios",
        "event_type": "x",
        "event_time": AS_OF,
        "upload_time": AS_OF,
    }
    events = [
        event | {"insert_id": "old build", "user_id": SHORT_ID},
        event | {"insert_id": "anonymous"},
    ] * 2
    source = write_sources(tmp_path, snapshot_lines=lines, product_events=events)

    jobs.account_identity_dim(spark, source, warehouse.root.uri)
    assert collect_tuples(
        warehouse.table("dim_account_identity_collisions").read()
    ) == [(SHORT_ID, 2)]
    jobs.events_resolved(spark, source, warehouse.root.uri)
    assert collect_tuples(spark.table("v_events_resolved"), "account_id_full") == [
        (None,),
        (f"{SHORT_ID}-1",),
    ]
    assert warehouse.last_report("events_resolved") == {
        "events": 2,
        "person_share": 0.0,
        "account_share": 0.5,
    }
