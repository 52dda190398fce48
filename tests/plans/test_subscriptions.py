from datetime import date
from decimal import Decimal

from tallyhouse import jobs
from tallyhouse.clock import utc
from tests.support import assert_matches_sql, collect_tuples, write_sources


def make_billing_event(
    day, name="subscription_paid", feed="ios", price=None, **parameters
):
    string_params = {"product_id": "p", "original_transaction_id": "1"} | parameters
    event_params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in string_params.items()
    ]
    event_params.append(
        {"key": "user_price", "value": {"numeric_value": price and Decimal(price)}}
    )
    return {
        "feed": feed,
        "event_time": utc(day),
        "event_name": name,
        "account_id": "u",
        "event_params": event_params,
    }


def test_status_precedence_is_refund_then_expiry_then_paid_period(
    spark, tmp_path, warehouse
):
    def make_monthly_payment(transaction_id, day):
        return make_billing_event(
            day, original_transaction_id=transaction_id, subscription_duration="P1M"
        )

    events = [
        make_monthly_payment("just active", "2026-05-31"),
        make_monthly_payment("lapsed", "2026-05-30"),
        make_monthly_payment("refunded", "2026-06-20"),
        make_billing_event(
            "2026-06-21", "subscription_cancelled", original_transaction_id="refunded"
        ),
        make_billing_event(
            "2026-06-20",
            "trial_started",
            original_transaction_id="trial",
            trial_duration="2w",
        ),
        make_monthly_payment(None, "2026-06-20"),
    ]
    states_df = jobs.subscription_states(
        spark, write_sources(tmp_path, billing_events=events), warehouse.root.uri
    )
    assert collect_tuples(
        states_df, "original_transaction_id", "status", "expires_at"
    ) == [
        ("just active", "active", utc("2026-07-01")),
        ("lapsed", "expired", utc("2026-06-30")),
        ("refunded", "refunded", utc("2026-06-21")),
        ("trial", "trial", utc("2026-07-04")),
    ]
    assert warehouse.last_report("subscription_states") == {
        "events": 6,
        "dropped_without_key": 1,
    }


def test_merge_seeds_from_delivered_file_and_preserves_curated_values(
    spark, tmp_path, warehouse
):
    def make_web_sale(price, trial_price_cents, **parameters):
        return make_billing_event(
            "2025-01-01",
            feed="web_field",
            price=price,
            **{"offer_metadata.trial_price": trial_price_cents},
            **parameters
        )

    curated_source = write_sources(
        tmp_path / "a", billing_events=[make_web_sale("10", "99", trial_duration="3d")]
    )
    jobs.sku_catalogue(spark, curated_source, warehouse.root.uri)
    source = write_sources(
        tmp_path / "b",
        billing_events=[
            make_web_sale("12", "499"),
            make_billing_event("2026-06-01", product_id="q"),
        ],
    )

    merged_df = jobs.sku_catalogue_merge(
        spark,
        source,
        warehouse.root.uri,
        starting_file=warehouse.delivered("sku_catalogue"),
    )
    assert collect_tuples(
        merged_df,
        "product_id",
        "trial_days",
        "sub_price",
        "trial_price",
        "update_count",
    ) == [
        ("p", 3, Decimal(12), Decimal("0.99"), 1),
        ("q", 0, None, Decimal(0), 0),
    ]
    assert (
        warehouse.last_report("sku_catalogue_merge").items()
        >= {"inserted": 1, "unchanged": 1}.items()
    )
    jobs.sku_catalogue_merge(spark, source, warehouse.root.uri)
    assert (
        warehouse.last_report("sku_catalogue_merge").items()
        >= {"inserted": 0, "updated": 0}.items()
    )


def test_incremental_history_matches_full_backfill(spark, awkward_dir, warehouse):
    jobs.subscription_periods(
        spark, awkward_dir, warehouse.root.uri, last_day=date(2026, 6, 28)
    )
    periods_df = jobs.subscription_periods(spark, awkward_dir, warehouse.root.uri)
    assert_matches_sql(periods_df, "subscription_periods", awkward_dir)
