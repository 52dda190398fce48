"""Run each job on a few synthetic rows, with hand-calculated expected results for ties, nulls and boundaries."""

import json
import math
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256
from itertools import count

import pytest

from tallyhouse import jobs
from tallyhouse.clock import utc
from tallyhouse.plans.fit.verdicts import FLAGS
from tests.documents import make_export_lines, make_extended_json_date
from tests.support import collect_tuples, write_sources

EXAMPLES: dict[str, Callable] = {}


def example(check: Callable) -> Callable:
    """Register a check for the job of the same name. The check receives a function that runs the job on raw tables."""
    EXAMPLES[check.__name__] = check
    return check


def version(invoice, number, modified="2026-05-01", status="NotPaid", **columns):
    key = {
        "invoice_id": invoice,
        "estimate_id": invoice,
        "version_no": number,
        "account_id": "a",
    }
    return key | {"modified_time": utc(modified), "status": status} | columns


def make_billing_event(
    subscriber,
    day,
    name="subscription_paid",
    product="plus",
    length="1m",
    price=10,
    number="1",
    feed="ios",
):
    string_params = {
        "original_transaction_id": number,
        "product_id": product,
        "subscription_duration": length,
    }
    params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in string_params.items()
    ]
    params.append({"key": "user_price", "value": {"numeric_value": Decimal(price)}})
    params.append({"key": "store_country", "value": {"string_value": "US"}})
    return {
        "feed": feed,
        "event_name": name,
        "event_time": utc(day),
        "account_id": subscriber,
        "event_params": params,
    }


def make_event(name, time, kind="Send invoice", account=None, user="u", **properties):
    ids = {
        "insert_id": name,
        "source_project": "ios",
        "account_id": account,
        "user_id": user,
    }
    timestamps = {"event_time": utc(time), "upload_time": utc(time)}
    return (
        ids
        | timestamps
        | {"event_type": kind, "event_properties": json.dumps(properties)}
    )


def make_order(number, status, updated, visible=None, **columns):
    defaults = {
        "account_id": "a",
        "payment_provider": 1,
        "entity_type": 1,
        "amount": Decimal(10),
        "currency_code": 0,
    }
    timestamps = {
        "created_at": utc("2025-01-01"),
        "updated_at": utc(updated),
        "visible_at": utc(visible or updated),
    }
    return defaults | timestamps | {"id": number, "status": status} | columns


def make_ad_snapshot(day, status, creative_id=None):
    ids = {"ad_id": "ad", "source_account": "s", "campaign_id": "c", "adset_id": "g"}
    return ids | {
        "snapshot_at": utc(day),
        "ad_status": status,
        "creative_id": creative_id,
    }


# Master user m owns one account and is a member of another. Two more accounts belong to a user with no master user.
ACCOUNT_IDENTIFIERS_EXPORT = make_export_lines(
    accountIdentifiers=[
        {"_id": account, "UserId": "u"} for account in ("solo-2", "solo-1", "workplace")
    ],
    masterUser=[
        {
            "_id": "m",
            "PlatformUserLinks": [
                {"PlatformId": "owner", "Platform": 1, "IsFirstLink": True}
            ],
            "OwnedAccounts": [{"AccountId": "owned"}],
            "MemberAccounts": [{"AccountId": "workplace"}],
        }
    ],
)


@example
def account_subscriptions_rebuild(run):
    events = [
        make_billing_event("u", "2026-05-31", product="Plus.FSM_team"),
        make_billing_event("owner", "2026-05-30"),
        make_billing_event("x", "2026-06-30"),
    ]
    result = run(
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        billing_events=[*events, make_billing_event("too late", "2026-07-01")],
    )
    columns = (
        "subscriber_id",
        "account_id",
        "resolved_via",
        "user_resolved_via",
        "tier_priority",
        "status",
    )
    assert collect_tuples(result, *columns) == [
        ("owner", "owned", "first_link", "master", 1, "expired"),
        ("u", "solo-1", "identifiers", "identifiers", 5, "active"),
        ("x", None, None, None, 1, "active"),
    ]


@example
def account_current_plan(run):
    events = [
        make_billing_event("u", "2026-06-20", product="fsm_team"),
        make_billing_event("u", "2026-06-21", number="2"),
        make_billing_event("owner", "2026-01-01", product="premium", length="set"),
        make_billing_event("owner", "2026-05-01", number="2"),
    ]
    assert collect_tuples(
        run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, billing_events=events),
        "account_id",
        "master_user_id",
        "product_id",
    ) == [
        ("owned", "m", "premium"),
        ("solo-1", None, "plus"),
        ("solo-2", None, "plus"),
    ]


@example
def subscribers_on_day(run):
    events = [
        make_billing_event("u", "2026-05-10", length="1w"),
        make_billing_event("owner", "2026-05-15"),
    ]
    result = run(
        {"day": date(2026, 5, 15)},
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        billing_events=events,
    )
    assert collect_tuples(result, "subscriber_id", "valid_to") == [
        ("u", date(2026, 5, 18))
    ]


@example
def subscriber_lifetime_value(run):
    refund = make_billing_event("u", "2026-01-02", "subscription_cancelled")
    events = [
        make_billing_event("u", "2025-12-01"),
        make_billing_event("u", "2026-01-01", length="1y", price=99),
        refund,
        refund,
    ]
    events += [
        make_billing_event("owner", "2026-01-01", "subscription_cancelled"),
        make_billing_event("owner", "2026-02-01"),
    ]
    result = run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, billing_events=events)
    assert collect_tuples(
        result,
        "platform_user_id",
        "payments",
        "paid_days",
        "lifetime_value",
        "refunded_value",
    ) == [
        ("owner", 1, 31, 10, 0),
        ("u", 2, 31, 10, 99),
    ]


@example
def sku_catalogue_audit(run):
    events = [
        make_billing_event("u", "2026-01-01", product="a.1weekly"),
        make_billing_event("u", "2026-01-01", product="a.1weekly", feed="android"),
    ]
    findings = {
        finding
        for (finding,) in collect_tuples(
            run(billing_events=events).filter("app_name = 'ios'"), "finding"
        )
    }
    assert findings >= {"length_contradicts_id", "sold_in_several_apps"}


@example
def invoice_timeline(run):
    sent_fields = {
        "mail_status": "Sent",
        "sent_method": "Email",
        "total_amount": Decimal(50),
    }
    versions = [
        *[version("i", 2)] * 2,
        version("i", 5, **sent_fields, received_payments=[Decimal(1), None]),
        version("i", 6, **sent_fields, received_payments=[Decimal("2.01")]),
        version("i", 20_001, status="PaidByCard", **sent_fields),
    ]
    result = run(invoice_versions=versions)
    assert collect_tuples(
        result, "version_no", "event", "to_value", "from_amount", "to_amount", "by_psp"
    ) == [
        (2, "created", "NotPaid", None, None, None),
        (5, "mail_status_changed", "Sent", None, None, None),
        (6, "payment_received", None, 1, Decimal("2.01"), False),
        (20_001, "payment_received", None, Decimal("2.01"), 50, True),
        (20_001, "status_changed", "PaidByCard", None, None, None),
    ]


@example
def invoice_balances(run):
    common_fields = {"invoice_date": utc("2026-06-01"), "total_amount": Decimal(10)}
    versions = [
        version("due today", 1, **common_fields, due_days=30),
        version(
            "overpaid", 1, **common_fields, due_days=29, received_payments=[Decimal(25)]
        ),
        *(version("paid", 1, **common_fields), version("paid", 2, status="Paid")),
        *(
            version("refunded", 1, status="Refunded", **common_fields),
            version("deleted", 1, **common_fields, is_deleted=True),
        ),
    ]
    assert collect_tuples(run(invoice_versions=versions)) == [
        ("a", "USD", 20, 25, -5, 1, 2, 1)
    ]


@example
def overdue_invoice_notices(run):
    terms = {"invoice_date": utc("2026-06-01"), "due_days": 9}
    versions = [
        *(
            version("unpaid", 1, **terms),
            version("no terms", 1),
            version("ancient", 1, invoice_date=utc("1990-01-01"), due_days=0),
        ),
        *(
            version("just in time", 1, **terms),
            version("just in time", 2, "2026-06-10T23:59", "Paid"),
        ),
        *(
            version("just too late", 1, **terms),
            version("just too late", 2, "2026-06-11", "Paid"),
        ),
        *(
            version("reopened", 1, status="Paid"),
            version("reopened", 2, "2026-06-30T12:00", **terms),
        ),
        *(
            version("saved out of order", 2, status="Paid"),
            version("saved out of order", 1, "2026-06-20", **terms),
        ),
    ]
    assert collect_tuples(
        run(invoice_versions=versions), "invoice_id", "notified_on", "version_no"
    ) == [
        ("ancient", date(2026, 6, 1), 1),
        ("just too late", date(2026, 6, 11), 1),
        ("reopened", date(2026, 7, 1), 2),
        ("unpaid", date(2026, 6, 11), 1),
    ]


ESTIMATES = [
    version(
        "1",
        1,
        status="Sent",
        created_time=utc("2026-04-02"),
        total_amount=Decimal(5),
        currency_code="USD",
        client_id="",
    ),
    version(
        "2",
        1,
        status="sent",
        created_time=utc("2026-06-30"),
        currency_code="EUR",
        client_id="c",
    ),
    version(
        "3", 1, status="Done", created_time=utc("2026-07-01"), total_amount=Decimal(7)
    ),
    *(
        version("4", 1, status="Draft", created_time=utc("2026-05-01")),
        version("4", 2, status="Draft", is_deleted=True),
    ),
]
ACCOUNTS = make_export_lines(
    accounts=[
        {"_id": "a", "CurrencyCode": "EUR"},
        {"_id": "b"},
        {"_id": "t", "IsTechnical": True},
    ]
)


@example
def estimate_headline_stats(run):
    result = run(estimate_versions=ESTIMATES, snapshot_lines=ACCOUNTS)
    assert collect_tuples(result) == [
        ("a", 2, 5, 1, "EUR"),
        ("b", 0, 0, 0, None),
        ("t", 0, 0, 0, None),
    ]


@example
def estimate_status_balances(run):
    assert collect_tuples(
        run(estimate_versions=ESTIMATES, snapshot_lines=ACCOUNTS).drop("account_id")
    ) == [
        ("done", "EUR", 1, 7),
        ("open", "USD", 1, 5),
        ("sent", "USD", 1, 5),
        ("total", "EUR", 2, 7),
        ("total", "USD", 1, 5),
    ]


@example
def account_profile_dim(run):
    addresses = [
        [" ", "TX 75001"],
        ["CA 90001"],
        ["somewhere in WA"],
        ["no state", "WA 98001"],
        ["WA"],
    ]
    clients = [
        {
            "_id": f"a|{n}",
            "AccountId": "a",
            "Info": [{"Address": address} for address in client_addresses],
        }
        for n, client_addresses in enumerate(addresses)
    ]
    result = run(
        snapshot_lines=ACCOUNTS + make_export_lines(clients=clients),
        fit_verdicts=[
            {
                "account_id": "a",
                "judge": "model_a",
                "judged_at": utc("2026-01-01"),
                "industry": "HVAC",
            }
        ],
        onboarding_answers=[
            {"account_id": "b", "industry": "roofing", "team_size": ""}
        ],
    )
    assert collect_tuples(result) == [
        ("a", "HVAC", None, False, None, None, None, "CA"),
        ("b", None, None, None, "roofing", None, None, None),
    ]


@example
def payment_orders_sync(run):
    orders = [
        *(make_order(1, 2, "2026-03-20"), make_order(1, 3, "2026-03-18", "2026-04-15")),
        *(
            make_order(2, 3, "2026-03-18", "2026-04-15", currency_code=9),
            make_order(3, 3, "2026-03-17T23:59", "2026-04-15"),
        ),
        make_order(4, 3, "2026-07-01T01:00"),
    ]
    assert collect_tuples(
        run(payment_orders=orders), "id", "status_name", "currency"
    ) == [
        (1, "IsProcessing", "USD"),
        (2, "Succeeded", "Unknown"),
    ]


@example
def payment_monthly_report(run):
    orders = [
        make_order(1, 3, "2025-07-01", client_fee_amount=Decimal(1)),
        make_order(2, 3, "2025-07-02"),
        make_order(3, 3, "2025-07-31"),
    ]
    orders += [
        make_order(4, 3, "2025-07-02"),
        make_order(4, 4, "2025-07-03"),
        make_order(5, 3, "2025-06-30T23:59"),
    ]
    assert collect_tuples(run(payment_orders=orders)) == [
        (date(2025, 7, 1), "USD", 3, 1, 0.75, 30, Decimal("33.3"))
    ]


@example
def experiment_readout(run):
    cohorts = {"c1": "control", "c2": "control", "t1": "treatment", "t2": "treatment"}
    events = [
        make_event(
            name,
            "2026-05-01",
            "fit.cohort_assigned",
            name,
            cohort=cohorts[name],
            experiment_id="e",
        )
        for name in cohorts
    ]
    trials = {
        "c1": "2026-05-31T00:00:01",
        "c2": "2026-04-30",
        "t1": "2026-05-31",
        "t2": "2026-05-01",
    }
    events += [
        make_event(f"trial {name}", time, "fit_trial_started", name)
        for name, time in trials.items()
    ]
    events += [
        make_event(f"shown {name}", "2026-05-02", "fit.proposal_shown", name)
        for name in ("t1", "t2")
    ]
    assert collect_tuples(run(product_events=events)) == [
        ("e", 2, 2, 0, 2, 1, 1.0, 2.0, 0.0, "win")
    ]


@example
def send_channel_report(run):
    email_event = make_event("2", "2026-06-01", application="mail_server")
    malformed_event = make_event("1", "2026-06-01") | {
        "event_properties": '{"application":"mail_server"}}] junk'
    }
    result = run(
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        product_events=[
            email_event,
            email_event,
            malformed_event,
            make_event("3", "2026-06-01", user="nobody"),
        ],
    )
    assert collect_tuples(result) == [
        (date(2026, 6, 1), "email", 1, 1, 0),
        (date(2026, 6, 1), "share", 2, 1, 1),
    ]


@example
def error_neighbourhood(run):
    error_time = utc("2026-06-29T12:00")

    def make_log(name, offset_seconds, severity="INFO", **columns):
        timestamp = error_time + timedelta(seconds=offset_seconds)
        return {
            "log_id": name,
            "ts": timestamp,
            "received_at": timestamp,
            "container": "c",
            "severity": severity,
            "account_id": "a",
        } | columns

    logs = [
        make_log("anchor", 0, "ERROR", route="/r"),
        make_log("too early", -1801),
        make_log("tie", 0, route="/r", status_code=200),
    ]
    logs += [
        make_log("1", -1800, route="/one"),
        *[make_log("2", -1800, route="/two")] * 2,
        make_log("ok", 1800, route="/r", status_code=299),
    ]
    assert collect_tuples(run(request_logs=logs)) == [
        ("anchor", "a", error_time, 2, 2, 0, "/two", error_time + timedelta(minutes=30))
    ]


@example
def ad_status_changes(run):
    snapshots = [
        make_ad_snapshot("2026-06-01", "ACTIVE"),
        make_ad_snapshot("2026-06-02", "ACTIVE"),
        *[make_ad_snapshot("2026-06-03", "PAUSED", "x")] * 2,
    ]
    assert collect_tuples(
        run(ad_snapshots=snapshots),
        "field",
        "previous_seen_at",
        "old_value",
        "new_value",
    ) == [
        ("ad_status", utc("2026-06-02"), "ACTIVE", "PAUSED"),
        ("creative_id", utc("2026-06-02"), None, "x"),
    ]


@example
def recurring_pattern_funnel(run):
    def make_invoice(day, amount, **prices):
        header = {
            "_id": day,
            "AccountId": "a",
            "ClientId": "c",
            "Date": make_extended_json_date(day),
            "TotalAmount": amount,
        }
        return header | {
            "Items": [
                {"Name": name, "UnitPrice": price} for name, price in prices.items()
            ]
        }

    invoices = [
        make_invoice("2026-01-01", 9, x=1, y=8),
        make_invoice("2026-01-06", 9, y=7, x=2),
        make_invoice("2026-01-21", 5, X=1),
    ]
    result = run(
        snapshot_lines=make_export_lines(
            invoices=[*invoices, make_invoice("2026-01-22", 0, x=1)]
        )
    )
    assert dict(
        collect_tuples(result.filter("audience = 'all'"), "pattern", "invoices")
    ) == {
        "repeat_client": 3,
        "same_amount": 2,
        "same_receipt": 0,
        "same_item": 2,
        "same_item_price": 0,
        "regular_cadence": 3,
    }


PAID_INVOICES = [
    version(
        "1",
        1,
        status="Paid",
        total_amount=Decimal(5),
        invoice_date=utc("2025-12-31"),
        paid_date=utc("2026-03-31"),
    ),
    version(
        "2",
        1,
        status="PaidByCard",
        total_amount=Decimal(7),
        invoice_date=utc("2025-12-31"),
    ),
    version("undated", 1, status="Paid", total_amount=Decimal(100)),
]


@example
def paid_totals_rollup(run):
    orders = [
        make_order(1, 3, "2026-01-01", entity_type=2),
        make_order(2, 3, "2026-01-01"),
    ]
    assert collect_tuples(
        run(invoice_versions=PAID_INVOICES, payment_orders=orders).drop(
            "account_id", "currency"
        )
    ) == [
        ("month", 2025, 4, 12, 1, 7),
        ("month", 2026, 1, 1, 1, 10),
        ("month", 2026, 1, 3, 1, 5),
        ("quarter", 2025, 4, None, 1, 7),
        ("quarter", 2026, 1, None, 2, 15),
        ("total", None, None, None, 3, 22),
        ("year", 2025, None, None, 1, 7),
        ("year", 2026, None, None, 2, 15),
    ]


@example
def paid_stats_by_year(run):
    result = run(invoice_versions=PAID_INVOICES).withColumnRenamed("amount", "total")
    assert collect_tuples(result, "total", "years.year_no", "years.amount") == [
        (12, [2026, 2025], [5, 7])
    ]


@example
def profit_and_loss(run):
    days = {
        "too early": "2025-07-14T23:59",
        "first": "2025-07-15",
        "last": "2026-06-19",
        "too late": "2026-06-20",
    }
    versions = [
        version(
            name, 1, invoice_date=utc(days[name]), due_days=12, total_amount=Decimal(3)
        )
        for name in days
    ]
    result = run(invoice_versions=versions)
    assert collect_tuples(
        result, "level", "period_start", "period_end", "overdue_amount", "open_amount"
    ) == [
        ("month", date(2025, 7, 15), date(2025, 8, 1), 3, 0),
        ("month", date(2026, 6, 1), date(2026, 6, 20), 0, 3),
        ("total", date(2025, 7, 15), date(2026, 6, 20), 3, 3),
    ]


@example
def sent_invoices_per_person(run):
    common_fields = {"invoice_date": utc("2026-06-30")}
    versions = [
        version("1", 1, **common_fields, account_id="solo-1", mail_status="Opened"),
        version("2", 1, **common_fields, account_id="solo-2", sent_method="Manual"),
        version(
            "bounced", 1, **common_fields, account_id="solo-2", mail_status="Error"
        ),
        version("of nobody", 1, **common_fields, mail_status="Sent"),
    ]
    assert collect_tuples(
        run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, invoice_versions=versions)
    ) == [("u", date(2026, 6, 1), 2, 2)]


@example
def paying_base_by_plan(run):
    events = [
        make_billing_event("u", "2026-06-20"),
        make_billing_event("u", "2026-06-21", number="2"),
        make_billing_event("stranger", "2026-06-21"),
    ]
    result = run(
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        billing_events=[*events, make_billing_event("owner", "2026-01-01")],
    )
    assert collect_tuples(result) == [("plus", 3, 1, 2)]


@example
def weekly_event_counts(run):
    events = [
        *[make_event("1", "2026-06-07T23:59")] * 2,
        make_event("2", "2026-06-08"),
        make_event("3", "2026-06-14", user=None),
    ]
    result = run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, product_events=events)
    assert collect_tuples(result, "week_start", "events", "persons") == [
        (date(2026, 6, 1), 1, 1),
        (date(2026, 6, 8), 2, 1),
    ]


@example
def latest_events_per_master(run):
    events = [make_event(f"{n:02d}", "2026-04-02", user="owner") for n in range(51)] + [
        make_event("other", "2026-06-01")
    ]
    result = run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, product_events=events)
    assert collect_tuples(result, "master_user_id", "recency", "insert_id") == [
        ("m", n + 1, f"{n:02d}") for n in range(50)
    ]


@example
def first_send_flag_audit(run):
    events = [
        make_event("1", "2026-06-01"),
        *[make_event("2", "2026-06-01", is_first_time=True)] * 2,
    ]
    events.append(make_event("3", "2026-06-02", user="other", is_first_time=True))
    assert collect_tuples(
        run(product_events=events), "users", "firsts_flagged", "repeats_flagged"
    ) == [(2, 1, 1)]


@example
def step_funnel(run):
    steps = [
        ("u", "00", "Create invoice"),
        ("u", "00", "Tap send invoice"),
        ("u", "10", "Tap send invoice"),
    ]
    steps += [
        ("v", "00", "Create invoice"),
        ("v", "05", "Tap send invoice"),
        ("v", "04", "Send invoice"),
    ]
    events = [
        make_event(str(step), f"2026-06-01T00:00:{step[1]}", step[2], user=step[0])
        for step in steps
    ]
    result = collect_tuples(
        run(product_events=events),
        "step_no",
        "users",
        "from_previous",
        "median_seconds",
    )
    assert result == [
        (1, 2, None, None),
        (2, 2, 1.0, 7.5),
        (3, 0, 0.0, None),
        (4, 0, None, None),
    ]


@example
def weekly_retention(run):
    events = [
        make_event(day, day) for day in ("2026-03-15", "2026-06-08", "2026-06-28")
    ]
    events += [
        make_event(f"v{day}", day, user="v") for day in ("2026-06-14", "2026-06-29")
    ]
    result = run(product_events=events)
    assert collect_tuples(result, "week_no", "cohort_size", "retention") == [
        (0, 2, 1.0),
        (1, 2, 0.0),
        (2, 2, 0.5),
    ]


@example
def user_lifecycle(run):
    days = "2026-03-15", "2026-03-16", "2026-03-29", "2026-04-06"
    weekly_counts = [
        row[1:]
        for row in collect_tuples(
            run(product_events=[make_event(day, day, "Create invoice") for day in days])
        )
    ]
    assert weekly_counts == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
        *[(0, 0, 0, 0)] * 10,
    ]


@example
def event_paths(run):
    steps = [
        ("1", "00:00", "A"),
        ("2", "00:30", "B"),
        ("3", "00:30", "A"),
        ("4", "01:00:01", "B"),
    ]
    events = [
        make_event(name, f"2026-06-01T{time}", kind) | {"device_id": "d"}
        for name, time, kind in steps
    ]
    result = collect_tuples(
        run(product_events=[*events, make_event("server", "2026-06-01T00:45")]),
        "from_type",
        "to_type",
        "share",
    )
    assert result == [
        ("A", "(end)", 0.5),
        ("A", "B", 0.5),
        ("B", "(end)", 0.5),
        ("B", "A", 0.5),
    ]


@example
def user_composition(run):
    plans = {"2026-06-01": "plus", "2026-06-02": {"a": 1}, "2026-07-01": "premium"}
    events = [
        make_event(day, day) | {"user_properties": json.dumps({"plan": plan})}
        for day, plan in plans.items()
    ]
    values = dict(
        collect_tuples(run(product_events=events), "property", "property_value")
    )
    assert values == {"app_version": "(none)", "country": "(none)", "plan": "plus"}


@example
def failed_trace_summary(run):
    def make_log(name, container, severity, message=None, trace_id="t"):
        timestamps = dict.fromkeys(("ts", "received_at"), utc("2026-06-29"))
        return timestamps | {
            "log_id": name,
            "container": container,
            "severity": severity,
            "message": message,
            "trace_id": trace_id,
        }

    logs = [
        make_log("1", "z", "INFO", "start"),
        make_log("2", "a", "INFO"),
        *[make_log("3", "z", "ERROR", "boom")] * 2,
    ]
    result = run(request_logs=[*logs, make_log("4", "a", "INFO", trace_id="fine")])
    assert collect_tuples(result) == [
        ("t", 3, 1, ["z", "a"], 0.0, None, "3", "z", "start")
    ]


@example
def ad_status_periods(run):
    snapshots = [
        make_ad_snapshot(f"2026-06-0{day}", status)
        for day, status in enumerate(["ACTIVE", "ACTIVE", "PAUSED"], 1)
    ]
    assert collect_tuples(
        run(ad_snapshots=snapshots), "valid_from", "valid_to", "ad_status"
    ) == [
        (utc("2026-06-01"), utc("2026-06-03"), "ACTIVE"),
        (utc("2026-06-03"), None, "PAUSED"),
    ]


@example
def ad_insights_ingest(run):
    def make_insight_record(day, spend, *actions):
        actions_json = json.dumps(
            [
                {"action_type": action_type, "value": value}
                for action_type, value in actions
            ]
        )
        metrics = {
            "report_date": date(2026, 5, 30),
            "impressions": 1,
            "spend": Decimal(spend),
            "actions": actions_json,
        }
        return make_ad_snapshot(day, "ACTIVE") | metrics | {"pulled_at": utc(day)}

    restated = make_insight_record(
        "2026-06-25",
        4,
        ("omni_purchase", "2"),
        ("purchase", "2"),
        ("omni_purchase", "1.5"),
    )
    result = run(
        ad_insights=[
            restated,
            restated,
            make_insight_record("2026-05-30", 9, ("omni_purchase", "7")),
        ]
    )
    assert collect_tuples(result, "click_count", "spend", "purchases") == [(0, 4, 2)]


@example
def web_charges_ingest(run):
    def make_charge(name, pulled_at, status, created_at="2025-01-01"):
        defaults = {"txn_type": "charge", "amount": 1999, "currency": "eur"}
        return defaults | {
            "txn_id": name,
            "pulled_at": utc(pulled_at),
            "status": status,
            "created": utc(created_at),
        }

    charges = [
        make_charge("1", "2026-06-01", "failed"),
        make_charge("1", "2025-01-02", "pending"),
    ]
    result = run(
        web_charges=[
            *charges,
            make_charge("2", "2026-06-01", "succeeded", "2024-12-31T23:59"),
        ]
    )
    assert collect_tuples(result, "txn_id", "amount", "currency", "status") == [
        ("1", Decimal("19.99"), "EUR", "failed")
    ]


@example
def connected_accounts_by_country(run):
    cases = [
        ("a", "US", False),
        ("a", "US", True),
        ("b", "US", False),
        ("a", None, False),
        (None, "US", True),
    ]
    defaults = {"created": utc("2026-01-01"), "details_submitted": True}
    attempts = [
        defaults
        | {
            "payout_account_id": str(n),
            "account_id": account,
            "country": country,
            "charges_enabled": enabled,
        }
        for n, (account, country, enabled) in enumerate(cases)
    ]
    assert collect_tuples(run(payout_accounts=attempts)) == [
        ("US", 3, 2, 1),
        ("unknown", 1, 1, 0),
    ]


@example
def fit_rule_impact(run):
    base_verdict = {
        "judge": "model_a",
        "judged_at": utc("2026-01-01"),
        "industry": "hvac",
    }
    flag_sets = [
        {"on_site_work": True, "recurring_billing": True},
        {"scheduling": True},
        {},
    ]
    result = run(
        fit_verdicts=[
            base_verdict | flags | {"account_id": str(flags)} for flags in flag_sets
        ]
    )
    assert collect_tuples(result) == [
        ("none", "none", 1),
        ("strong", "weak", 1),
        ("weak", "none", 1),
    ]


def make_priced_invoices_export(prices_by_address):
    header = {
        "AccountId": "a",
        "Date": make_extended_json_date("2026-01-01"),
        "CurrencyCode": "USD",
    }
    clients, invoices = [], []
    for n, (address, prices) in enumerate(prices_by_address.items()):
        clients.append(
            {"_id": f"a|{n}", "AccountId": "a", "Info": [{"Address": address}]}
        )
        items = [{"Name": "cut", "UnitPrice": price} for price in prices]
        invoices.append(header | {"_id": str(n), "ClientId": str(n), "Items": items})
    return make_export_lines(clients=clients, invoices=invoices)


@example
def state_extraction_audit(run):
    addresses = "TX 75001", "1 Elm Ct", "Texas", "75001", "nowhere"
    result = run(
        snapshot_lines=make_priced_invoices_export(
            {address: [1, 0] for address in addresses}
        )
    )
    assert collect_tuples(result, "tier", "share") == [
        (1, 0.2),
        (2, 0.4),
        (3, 0.6),
        (4, 0.8),
    ]


@example
def price_dispersion_audit(run):
    result = run(
        snapshot_lines=make_priced_invoices_export(
            {"TX 75001": [10] * 30, "CA 90001": [40] * 29}
        )
    )
    assert collect_tuples(result) == [
        ("name", 1, 59, 1.0, 3.0),
        ("name_state", 1, 30, 0.0, 0.0),
    ]


@example
def agreement_visit_generation(run):
    def make_service_job(weekdays):
        rule = {
            "status": "active",
            "freq": "weekly",
            "step": 2,
            "weekdays": weekdays,
            "local_minute": 0,
        }
        header = {
            "job_id": str(weekdays),
            "account_id": "a",
            "status": "scheduled",
            "created_time": utc("2026-01-01"),
        }
        return header | {"agreement": rule | {"start_date": date(2026, 9, 15)}}

    visits = collect_tuples(
        run(
            service_jobs=[
                make_service_job([1, 4]),
                make_service_job([1, 9]),
                make_service_job([1, None]),
            ]
        ),
        "job_id",
        "local_date",
    )
    assert visits == [
        ("[1, 4]", day)
        for day in (date(2026, 9, 17), date(2026, 9, 28), date(2026, 10, 1))
    ]


def master(name, *links, owns=(), **fields):
    owned_accounts = [{"AccountId": account} for account in owns]
    return {
        "_id": name,
        "PlatformUserLinks": list(links),
        "OwnedAccounts": owned_accounts,
    } | fields


def make_users_export(*user_ids):
    """Build an export with one account for each given user."""
    return make_export_lines(
        accountIdentifiers=[
            {"_id": f"{user_id}'s", "UserId": user_id} for user_id in user_ids
        ]
    )


@example
def load_estimates(run):
    estimates = [
        {"_id": "named", "InvoiceId": "gone"},
        {"_id": "reused"},
        {"_id": "REUSED"},
        {"_id": "voided"},
    ]
    invoices = [{"_id": "reused"}, {"_id": "voided", "IsDeleted": True}]
    lines = make_export_lines(
        estimates=[*estimates, {"_id": "deleted", "IsDeleted": True}], invoices=invoices
    )
    converted = dict(
        collect_tuples(run(snapshot_lines=lines), "estimate_id", "converted")
    )
    assert converted == {
        "named": True,
        "reused": True,
        "REUSED": False,
        "voided": False,
    }


@example
def invoice_metrics_mart(run):
    sales = {
        "2026-06-01": 10,
        "2026-06-30": 30,
        "2026-07-01": 99,
        "2025-07-01": 99,
        "2025-06-30": 99,
    }
    invoices = [
        {
            "_id": day,
            "AccountId": "a",
            "ClientId": "c",
            "Date": make_extended_json_date(day),
            "TotalAmount": amount,
        }
        for day, amount in sales.items()
    ]
    result = run(
        snapshot_lines=make_export_lines(
            invoices=invoices, estimates=[{"_id": "undated", "AccountId": "b"}]
        )
    )
    assert collect_tuples(result) == [
        ("a", 2, 20, 0.5, 0, 1, 364 / 2, None, None),
        ("b", 0, *[None] * 7),
    ]


@example
def master_platform_links(run):
    links = [{"PlatformId": "x" * 30, "Platform": platform} for platform in (1, 1, 3)]
    result = run(
        snapshot_lines=make_export_lines(
            masterUser=[master("m", *links, {"Platform": 2}), master("bare")]
        )
    )
    assert collect_tuples(result, "public_id", "is_first_link") == [
        ("x" * 25, False),
        ("x" * 25, False),
        ("x" * 30, False),
    ]


@example
def master_owned_accounts(run):
    fields = {
        "MemberAccounts": [{"AccountId": "a"}, {}],
        "DeletedAt": make_extended_json_date("2026-01-01"),
    }
    deleted_user = master(
        "m", {"PlatformId": "1"}, {"PlatformId": "2"}, owns=["a", "a", None], **fields
    )
    roles = collect_tuples(
        run(snapshot_lines=make_export_lines(masterUser=[deleted_user])),
        "account_id",
        "role",
        "user_deleted",
    )
    assert roles == [("a", "member", True), ("a", "owned", True), ("a", "owned", True)]


@example
def platform_link_periods(run):
    regular_link = {"PlatformId": "u"}
    first_link = {"PlatformId": "u", "IsFirstLink": True}
    exports = {
        "01T0000": [],
        "01T0900": [regular_link],
        "02T0000": [regular_link, first_link],
        "04T0000": [],
        "05T0000": [first_link],
    }
    lines = make_export_lines(
        "2026-06-03T0000", complete=False, masterUser=[master("m")]
    )
    for export_time, links in exports.items():
        lines += make_export_lines(
            f"2026-06-{export_time}", masterUser=[master("m", *links)]
        )
    assert collect_tuples(
        run(snapshot_lines=lines),
        "valid_from",
        "valid_to",
        "is_first_link",
        "is_deleted",
    ) == [
        (date(2026, 6, 1), date(2026, 6, 2), False, False),
        (date(2026, 6, 2), date(2026, 6, 4), True, True),
        (date(2026, 6, 5), None, True, False),
    ]


@example
def platform_user_dim(run):
    links = {"PlatformId": "known"}, {"PlatformId": "linked"}
    master_users = [
        master("m2", *links, owns="ba"),
        master("m1", links[1], owns="a"),
        master("m3", {"PlatformId": "poor"}),
    ]
    lines = make_export_lines(
        masterUser=master_users, accountIdentifiers=[{"_id": "own", "UserId": "known"}]
    )
    columns = (
        "platform_user_id",
        "master_user_id",
        "master_count",
        "account_ids",
        "sole_account_id",
    )
    assert collect_tuples(run(snapshot_lines=lines), *columns) == [
        ("known", "m2", 1, ["own"], "own"),
        ("linked", "m1", 2, ["a", "b"], None),
        ("poor", "m3", 1, [], None),
    ]


@example
def shared_device_clusters(run):
    no_tracking = {"Idfa": "00000000-0000-0000-0000-000000000000", "VendorId": ""}
    accounts = {
        "c": {"FirebaseId": "X", "UserId": "u"},
        "b": {"FirebaseId": "X", "VendorId": "Y", "UserId": "u"},
        "a": {"VendorId": "Y"},
        "other column": {"Idfa": "Y"},
        "private": no_tracking,
        "private too": no_tracking,
    }
    lines = make_export_lines(
        accountIdentifiers=[ids | {"_id": account} for account, ids in accounts.items()]
    )
    assert collect_tuples(run(snapshot_lines=lines)) == [
        (account, "a", 3, 1) for account in "abc"
    ]


def make_renewal_status_event(subscriber, day, enabled, number="1"):
    event = make_billing_event(subscriber, day, "renew_state_changed", number=number)
    event["event_params"].append(
        {"key": "renew_enabled", "value": {"int_value": enabled}}
    )
    return event


@example
def user_primary_plan(run):
    events = [
        make_billing_event("twice", "2026-06-10", product="premium"),
        make_billing_event("twice", "2026-06-20", length="1y", number="2"),
        make_billing_event("twice", "2026-01-01", product="fsm_team", number="3"),
        *(
            make_renewal_status_event("twice", "2026-06-21", 1, number)
            for number in "123"
        ),
        make_billing_event("lapsed", "2026-01-01", product="fsm_team"),
        make_billing_event("lapsed", "2026-01-02", length="1w", number="2"),
    ]
    result = run(
        snapshot_lines=make_users_export("twice", "lapsed"), billing_events=events
    )
    assert collect_tuples(
        result,
        "platform_user_id",
        "product_type",
        "subscriptions",
        "renewing",
        "has_duplicates",
    ) == [
        ("lapsed", "plus", 2, 0, False),
        ("twice", "premium", 3, 2, True),
    ]


@example
def subscription_plan_changes(run):
    plans = {
        "2026-05-20": "premium",
        "2026-06-05": "fsm_solo",
        "2026-06-09": "fsm_solo",
        "2026-06-30T23:59": "plus",
    }
    events = [
        make_billing_event("u", day, product=plan) for day, plan in plans.items()
    ] + [make_renewal_status_event("u", "2026-06-15", 0)]
    assert collect_tuples(
        run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, billing_events=events),
        "changed_on",
        "from_plan",
        "direction",
    ) == [
        (date(2026, 6, 1), None, "first"),
        (date(2026, 6, 6), "premium", "upgrade"),
        (date(2026, 7, 1), "fsm_solo", "downgrade"),
    ]


@example
def subscription_monthly_trend(run):
    events = [
        make_billing_event("ends on the first", "2026-05-01T12:00"),
        make_billing_event("year", "2026-05-31", length="1y"),
    ]
    events.append(make_billing_event("year", "2026-05-24", "trial_started"))
    months = collect_tuples(run(billing_events=events))
    assert len(months) == 13 and months[-4:] == [
        (date(2026, 4, 1), 0, 0, None, None),
        (date(2026, 5, 1), 1, 2, 0.5, 31),
        (date(2026, 6, 1), 1, 0, None, None),
        (date(2026, 7, 1), 1, 0, None, None),
    ]


@example
def dormant_payers(run):
    user_ids = "active", "dormant", "server_only", "unseen"
    events = [
        make_event("1", "2026-06-01", "subscription paid", user="active"),
        make_event("2", "2026-06-30T23:59", "Subscription paid", user="dormant"),
        make_event("3", "2026-07-01", user="dormant"),
        make_event("4", "2026-06-15", "Push sent", user="server_only"),
        make_event("5", "2026-05-31T23:59", user="unseen"),
    ]
    billing_events = [
        *(make_billing_event(user_id, "2026-06-15") for user_id in user_ids),
        make_billing_event("lapsed", "2026-01-01"),
    ]
    result = run(
        snapshot_lines=make_users_export(*user_ids, "lapsed"),
        billing_events=billing_events,
        product_events=events,
    )
    assert collect_tuples(result, "platform_user_id", "verdict") == [
        (user_id, user_id) for user_id in user_ids
    ]


@example
def usage_by_plan(run):
    billing_events = [
        make_billing_event("u", "2026-06-10T12:00"),
        make_billing_event("u", "2026-06-10T13:00", product="premium", number="2"),
    ]
    events = [
        make_event("1", "2026-06-10T23:00"),
        *[make_event("2", "2026-06-11")] * 2,
        make_event("3", "2026-06-11", user="who"),
    ]
    result = run(
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        billing_events=billing_events,
        product_events=events,
    )
    assert collect_tuples(result, "plan", "events", "persons") == [
        ("free", 1, 1),
        ("premium", 1, 1),
        ("unresolved", 1, 0),
    ]


@example
def churn_expansion_features(run):
    billing_events = [
        make_billing_event("busy", "2026-06-14"),
        make_renewal_status_event("busy", "2026-06-15", 0),
    ]
    billing_events.append(
        make_billing_event("idle", "2026-06-29T00:01", product="fsm_team")
    )
    days = ["2026-06-01"] * 5 + ["2026-05-31", "2026-07-01"]
    versions = [
        version(str(n), 1, account_id="busy's", invoice_date=utc(day))
        for n, day in enumerate(days)
    ]
    result = run(
        snapshot_lines=make_users_export("busy", "idle"),
        billing_events=billing_events,
        invoice_versions=versions,
    )
    assert collect_tuples(result) == [
        ("busy's", "plus", 7, 5, 1, None, 0, 17, True, "outgrowing", True),
        ("idle's", "fsm_team", 0, 0, 0, None, 0, 1, False, "overpaying", False),
    ]


@example
def product_event_import(run):
    uploads = {
        "first day": ("2026-04-03", "2026-04-03"),
        "late": ("2026-04-03T05:00", "2026-07-01T23:59"),
        "unsettled": ("2026-04-03T06:00", "2026-07-02"),
        "expired": ("2026-04-02T23:59", "2026-04-03"),
    }
    events = [
        make_event(name, event_time) | {"upload_time": utc(upload_time)}
        for name, (event_time, upload_time) in uploads.items()
    ]
    assert collect_tuples(run(product_events=events * 2)) == [
        ("ios", date(2026, 4, 3), 2, 1, 1, utc("2026-04-03T05:00"))
    ]


@example
def all_events_union(run):
    values = {"1": 10, "2": 20, "3": "plenty"}
    purchase_events = [
        make_event(n, "2026-06-01", "bought", value_usd=value) | {"device_id": "d"}
        for n, value in values.items()
    ]
    backend_event = make_billing_event("u", "2026-06-01", "bought") | {
        "revenue": Decimal(5)
    }
    result = run(
        product_events=[
            *purchase_events,
            purchase_events[0],
            make_event("from a server", "2026-06-01", "bought"),
        ],
        billing_events=[backend_event, backend_event | {"feed": "android"}],
    )
    assert collect_tuples(result, "source", "revenue", "copies") == [
        ("app", 14, 4),
        ("backend", 5, 1),
    ]


@example
def monthly_active_senders(run):
    events = [make_event(str(n), "2026-06-30T23:59") for n in range(3)] + [
        make_event("x", "2026-06-01", user="unknown")
    ]
    events += [
        make_event(day, day, "Page shown", user="owner")
        for day in ("2026-06-01", "2026-07-01")
    ]
    assert collect_tuples(
        run(snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT, product_events=events * 2)
    ) == [
        (date(2026, 6, 1), 4, 2, 1, 0.5, 3, 3),
        (date(2026, 7, 1), 1, 1, 0, 0, None, None),
    ]


@example
def latest_events_per_actor(run):
    events = [make_event(f"{n:02d}", "2026-06-01", account="a") for n in range(51)] * 2
    events += [
        make_event("edge", "2026-04-02"),
        make_event("old", "2026-04-01T23:59"),
        make_event("anon", "2026-06-01", user=None),
    ]
    latest_events = collect_tuples(
        run(product_events=events), "actor", "recency", "insert_id"
    )
    assert latest_events == [
        *(("a", n + 1, f"{n:02d}") for n in range(50)),
        ("u", 1, "edge"),
    ]


@example
def proposal_feedback(run):
    histories = {
        "accepts": ["shown", "clicked", "trial"],
        "tried first": ["shown", "trial", "clicked"],
        "nagged": ["shown", "dismissed", "shown", "shown"],
        "too early": ["clicked", "dismissed", "shown"],
        "never shown": ["clicked"],
    }
    event_types = {
        step: f"fit.proposal_{step}" for step in ("shown", "clicked", "dismissed")
    }
    events = [
        make_event(
            f"{account}{day}",
            f"2026-06-0{day}",
            event_types.get(step, "fit_trial_started"),
            account,
            recommended_offer="o",
        )
        for account, steps in histories.items()
        for day, step in enumerate(steps, start=1)
    ]
    assert collect_tuples(run(product_events=events * 2)) == [
        ("o", 4, 1, 1, 1, 1, 6, 2, 0.5)
    ]


def make_ad_insight(ad_id, day, spend, impressions=1000, clicks=0):
    metrics = {
        "impressions": impressions,
        "click_count": clicks,
        "spend": Decimal(spend),
    }
    return (
        make_ad_snapshot(day, "ACTIVE")
        | metrics
        | {"ad_id": ad_id, "report_date": utc(day).date(), "pulled_at": utc(day)}
    )


def make_ad_creative(ad_id, story=None, feed=None):
    specs = {
        "object_story_spec": json.dumps(story),
        "asset_feed_spec": json.dumps(feed),
    }
    return make_ad_snapshot("2026-06-01", "ACTIVE") | {"ad_id": ad_id} | specs


def make_web_event(name, time, user, kind="Page shown", **user_properties):
    return make_event(name, time, kind, user=user) | {
        "source_project": "web",
        "user_properties": json.dumps(user_properties),
    }


@example
def ad_status_ingest(run):
    latest_snapshot = make_ad_snapshot("2026-06-01", "ACTIVE") | {
        "campaign_status": "PAUSED"
    }
    snapshots = [
        make_ad_snapshot("2026-04-01T23:59", "PAUSED", "old"),
        *[make_ad_snapshot("2026-04-02", "ACTIVE", "old")] * 2,
        latest_snapshot,
    ]
    snapshots.append(
        make_ad_snapshot("2026-01-01", "ARCHIVED")
        | {"ad_id": "bygone", "adset_status": "PAUSED"}
    )
    assert collect_tuples(
        run(ad_snapshots=snapshots),
        "ad_id",
        "creative_id",
        "effective_status",
        "observations_kept",
    ) == [
        ("ad", None, "CAMPAIGN_PAUSED", 2),
        ("bygone", None, "ARCHIVED", 0),
    ]


@example
def ad_link_audit(run):
    carousel = {
        "link_data": {
            "child_attachments": [
                {"link": "/b?x=1&utm_source=a%20b#top"},
                {"link": "/b#end"},
            ]
        }
    }
    video = {"video_data": {"call_to_action": {"value": {"link": "/a#?utm_source=no"}}}}
    ads = [
        make_ad_creative("cards", carousel),
        make_ad_creative("film", video, {"link_urls": [{"website_url": "/A"}]}),
        make_ad_creative("none"),
    ]
    assert collect_tuples(
        run(ad_snapshots=ads),
        "ad_id",
        "landing",
        "utm_source",
        "link_mismatch",
        "creative_format",
    ) == [
        ("cards", "/b", "a%20b", False, "carousel"),
        ("film", "/a", None, True, "video"),
        ("none", None, None, False, "unknown"),
    ]


@example
def ad_landing_report(run):
    insights = [
        make_ad_insight("1", "2026-06-01", 10, 1000, 1),
        make_ad_insight("2", "2026-06-30", 10, 3000, 4),
    ]
    insights += [
        make_ad_insight("1", "2026-05-31", 99),
        make_ad_insight("unseen", "2026-06-15", 5, 0),
    ]
    ads = [
        make_ad_creative(ad_id, {"link_data": {"link": f"/home?ad={ad_id}"}})
        for ad_id in "12"
    ]
    result = run(ad_insights=insights, ad_snapshots=ads).filter("level != 'ad'")
    assert collect_tuples(
        result, "level", "landing", "spend", "cpm", "cpc", "ctr", "cpa"
    ) == [
        ("landing", "(unknown)", 5, None, None, None, None),
        ("landing", "/home", 20, 5, 4, 0.125, None),
        ("total", None, 25, 6.25, 5, 0.125, None),
    ]


@example
def ad_acquisition_cost(run):
    visits = [
        ("payer", "ad"),
        ("payer", "ad"),
        ("trialist", "ad"),
        ("payer", "unknown"),
        (None, "ad"),
    ]
    events = [
        make_web_event(str(n), "2026-06-10", user, **{"[Ads | AF] ad_id": ad_id})
        for n, (user, ad_id) in enumerate(visits)
    ]
    billing_events = [
        make_billing_event("payer", "2026-01-01", number=number) for number in "12"
    ]
    billing_events.append(make_billing_event("trialist", "2026-06-29", "trial_started"))
    insights = [
        make_ad_insight("ad", "2026-06-01", 10),
        make_ad_insight("ad", "2026-06-30", 20),
        make_ad_insight("idle", "2026-06-01", 7),
    ]
    result = run(
        snapshot_lines=make_users_export("payer", "trialist"),
        billing_events=billing_events,
        product_events=events,
        ad_insights=insights,
    )
    assert collect_tuples(result) == [
        ("ad", True, 30, 2, 1, 30),
        ("idle", True, 7, 0, 0, None),
        ("unknown", False, None, 1, 1, None),
    ]


@example
def campaign_cost_per_trial(run):
    first_touch_key = "initial_[Ads | AF] campaign_id"
    events = [
        make_web_event(n, "2026-05-01", "u", **{first_touch_key: campaign_id})
        for n, campaign_id in (("1", "c"), ("2", "a later one"))
    ]
    events += [
        make_web_event(time, f"2026-06-02T{time}", "u", "Trial started")
        for time in ("01:00", "06:59", "07:00")
    ]
    events.append(make_web_event("organic", "2026-06-02", "v", "Trial started"))
    assert collect_tuples(
        run(product_events=events, ad_insights=[make_ad_insight("ad", "2026-06-01", 8)])
    ) == [
        ("c", date(2026, 6, 1), 8, 1, 8),
        ("c", date(2026, 6, 2), None, 1, None),
    ]


@example
def payments_per_person(run):
    orders = [
        make_order(1, 3, "2026-01-01", account_id="solo-1"),
        make_order(3, 3, "2026-01-01", currency_code=1),
    ]
    orders += [make_order(2, 3, "2026-01-01", account_id="solo-2")] * 2
    result = run(
        snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
        payment_orders=[
            *orders,
            make_order(4, 3, "2026-01-01"),
            make_order(4, 4, "2026-01-02"),
        ],
    )
    assert collect_tuples(result) == [(None, "EUR", 1, 1, 10), ("u", "USD", 2, 2, 20)]


@example
def invoice_payment_match(run):
    totals = {"a-1": 10, "a-2": 20, "a-3": 11, "a-4": 10}
    versions = [
        version(name, 1, status="PaidByCard", total_amount=Decimal(total))
        for name, total in totals.items()
    ]
    orders = [
        make_order(n, 3, "2026-01-01", entity_id=entity_id)
        for n, entity_id in enumerate(["A1", "a2", "A-2", "a-3"])
    ]
    orders += [
        make_order(8, 4, "2026-01-01", entity_id="a4"),
        make_order(9, 3, "2026-01-01", entity_id="a4", account_id="b"),
    ]
    assert collect_tuples(
        run(invoice_versions=versions, payment_orders=orders),
        "account_id",
        "invoice_key",
        "outcome",
    ) == [
        ("a", "a1", "matched"),
        ("a", "a2", "paid_twice"),
        ("a", "a3", "amount_differs"),
        ("a", "a4", "no_payment"),
        ("b", "a4", "no_invoice"),
    ]


@example
def web_net_revenue(run):
    def make_transaction(name, kind, amount_cents, customer_id="u", status="succeeded"):
        timestamps = dict.fromkeys(("created", "pulled_at"), utc(f"2026-01-0{name}"))
        ids = {"txn_id": name, "txn_type": kind, "customer_id": customer_id}
        return (
            ids
            | timestamps
            | {"amount": amount_cents, "currency": "usd", "status": status}
        )

    charges = [
        make_transaction("1", "refund", 1),
        make_transaction("2", "charge", 999, status="failed"),
    ]
    charges += [
        make_transaction("3", "charge", 1000),
        make_transaction("4", "refund", 250, customer_id="stranger"),
    ]
    billing_events = [
        make_billing_event("u", "2026-01-01", number=number) for number in "12"
    ]
    assert collect_tuples(
        run(
            snapshot_lines=ACCOUNT_IDENTIFIERS_EXPORT,
            billing_events=billing_events,
            web_charges=charges,
        )
    ) == [
        (None, "USD", 0, 1, Decimal("-2.50"), None),
        ("solo-1", "USD", 1, 1, Decimal("9.99"), utc("2026-01-03")),
    ]


def make_payout_attempts(*attempts):
    defaults = {
        "created": utc("2026-01-01"),
        "details_submitted": False,
        "charges_enabled": False,
        "capabilities": ["c"],
    }
    return [
        defaults | attempt | {"payout_account_id": str(n)}
        for n, attempt in enumerate(attempts)
    ]


@example
def payout_onboarding_funnel(run):
    tos_accepted_times = ("2025-12-31T23:59", "2026-01-01T00:00", "2026-01-01T00:10")
    attempts = make_payout_attempts(
        *(
            {"charges_enabled": True, "tos_accepted_at": utc(time)}
            for time in tos_accepted_times
        ),
        {"details_submitted": True, "ever_charged": True},
        {"details_submitted": True},
        {"capabilities": []},
        {"currently_due": ["company.name", "business_profile.product_description"]},
        {"currently_due": ["external_account", "company.name"]},
        {"currently_due": ["external_account"]},
        {},
    )
    result = run(payout_accounts=attempts).filter(
        "cut = 'country' AND segment = 'unknown'"
    )
    connected_row, *other_rows = collect_tuples(
        result, "stage", "percent", "minutes_p10", "minutes_p50", "minutes_p90"
    )
    assert connected_row == pytest.approx(("connected", 30, 1, 5, 9))
    assert [row[1:] for row in other_rows] == [(10, None, None, None)] * 7


@example
def payout_loss_reasons(run):
    website_past_due = {
        "details_submitted": True,
        "past_due": ["business_profile.url", None],
    }
    attempts = make_payout_attempts(
        {"currently_due": ["external_account", "external_account", None]},
        {},
        website_past_due,
        website_past_due | {"error_codes": ["invalid_url_website_inaccessible"]},
        website_past_due | {"disabled_reason": "rejected.other"},
        {"details_submitted": True},
    )
    percent_by_reason = dict(
        collect_tuples(run(payout_accounts=attempts), "reason", "percent")
    )
    reasons = "website_missing", "website_refused", "rejected", "other_requirement"
    assert percent_by_reason == {"external_account": 50} | dict.fromkeys(reasons, 25)


@example
def job_bucket_stats(run):
    line_items = [
        {"quantity": Decimal("0.5"), "unit_price": Decimal("0.05")},
        {"discount": Decimal(1)},
    ]
    invoices = {
        "paid": {"total_amount": Decimal(9), "currency_code": "EUR"},
        "invoiced": {"currency_code": "EUR"},
    }
    header = {
        "account_id": "a",
        "created_time": utc("2026-01-01"),
        "line_items": line_items,
    }
    service_jobs = [
        header | {"job_id": status, "status": status, "invoice": invoice}
        for status, invoice in invoices.items()
    ]
    service_jobs.append(
        header | {"job_id": "deleted", "status": "scheduled", "is_deleted": True}
    )
    assert collect_tuples(
        run(service_jobs=service_jobs), "currency", "bucket", "total_amount"
    ) == [
        *(("EUR", bucket, 9) for bucket in ("all", "paid")),
        *(
            ("USD", bucket, Decimal("-0.97"))
            for bucket in ("all", "allOpen", "paymentDue")
        ),
    ]


@example
def pain_signals(run):
    def make_invoice(name, created_at, notes, **fields):
        return dict(
            _id=name,
            AccountId="a",
            CreatedTime=created_at and make_extended_json_date(created_at),
            Notes=notes,
            **fields,
        )

    # In New York time, the first invoice is created on a Friday at 19:00 and the second on a Saturday at 18:59.
    invoices = [
        make_invoice(
            "i-1",
            "2026-06-05T23:00",
            "CALL BACK",
            Date=make_extended_json_date("2026-06-05T12:00"),
        )
    ]
    invoices += [
        make_invoice("2", "2026-06-06T22:59", "Our team, follow up"),
        make_invoice("3", None, None),
    ]
    estimates = [
        {
            "_id": day,
            "AccountId": "a",
            "InvoiceId": "I1",
            "Date": make_extended_json_date(day),
        }
        for day in ("2026-06-03", "2026-06-09")
    ]
    accounts = [{"_id": "a", "TimeZone": "America/New_York"}]
    lines = make_export_lines(accounts=accounts, invoices=invoices, estimates=estimates)
    assert collect_tuples(run(snapshot_lines=lines)) == [
        ("a", 3, 0.5, 0.5, 2, 2, 1, 2.5)
    ]


@example
def account_activity_monitor(run):
    versions = [
        version(f"{month}.{n}", 1, invoice_date=utc(f"2026-0{month}-01"))
        for month, invoice_count in enumerate([10, 9, 5, 2, 0, 20], start=1)
        for n in range(invoice_count)
    ]
    _, _, _, _, growth, health, count_anomaly, amount_anomaly = zip(
        *collect_tuples(run(invoice_versions=versions))
    )
    assert growth == pytest.approx((None, -0.1, -4 / 9, -0.6, -1, None))
    assert health == (None, "green", "amber", "red", "red", "green")
    assert count_anomaly[3:] == (None, False, True) and amount_anomaly[3:] == (
        None,
        False,
        False,
    )


@example
def activation_milestones(run):
    created_times = {
        "a": "2026-06-01",
        "edge": "2026-06-24",
        "too new": "2026-06-24T00:01",
    }
    accounts = [
        {"_id": account, "CreatedTime": make_extended_json_date(day)}
        for account, day in created_times.items()
    ]
    versions = [
        version("imported", 1, "2026-05-31", "Paid"),
        version("i", 1, "2026-06-01T00:30", mail_status="Error"),
    ]
    versions += [
        version("i", 2, "2026-06-08", mail_status="Opened"),
        version("i", 3, "2026-06-08T01:00", "Paid"),
    ]
    assert collect_tuples(
        run(
            snapshot_lines=make_export_lines(accounts=accounts),
            invoice_versions=versions,
        )
    ) == [
        ("a", 0.5, 168, 169, "paid", True),
        ("edge", None, None, None, "invoice", False),
    ]


def make_log_entry(name, time="2026-06-29", **columns):
    defaults = {"container": "invoices-api", "severity": "INFO"}
    return (
        defaults | {"log_id": name, "ts": utc(time), "received_at": utc(time)} | columns
    )


@example
def error_fingerprints(run):
    logs = [
        make_log_entry(
            "1",
            "2026-06-28T23:59",
            message="User 'x y' not-found (code 7) in v2",
            error_type="E",
        ),
        make_log_entry("2", message='user "z" NOTFOUND in', account_id="a"),
        make_log_entry("3", message="User notfound, in 99", account_id="a"),
        make_log_entry("4", issue_id="7", error_type="E", top_frame="f"),
        make_log_entry("5", error_type="E", top_frame="f"),
    ]
    result = run(
        request_logs=[
            *(entry | {"severity": "ERROR"} for entry in logs * 2),
            make_log_entry("6"),
        ]
    )
    assert collect_tuples(
        result.filter("log_day = '2026-06-29'"),
        "signature",
        "hits",
        "top_account_hits",
        "first_seen",
    ) == [
        ("frame:E@f", 1, 0, utc("2026-06-29")),
        ("issue:7", 1, 0, utc("2026-06-29")),
        ("text:user notfound in", 2, 2, utc("2026-06-28T23:59")),
    ]


@example
def invite_outcomes(run):
    attempts = [
        ("retries", 500, None),
        ("retries", 204, None),
        ("in already", 400, "magic_link_used"),
        ("out", 403, "no"),
    ]
    accept_request = {"http_method": "POST", "route": "/api/invitations/accept"}
    logs = [
        make_log_entry(
            str(n),
            master_user_id=user_id,
            status_code=status,
            error_code=error_code,
            **accept_request,
        )
        for n, (user_id, status, error_code) in enumerate(attempts)
    ]
    result = run(
        request_logs=[*logs * 2, logs[0] | {"log_id": "get", "http_method": "GET"}]
    )
    assert collect_tuples(result) == [
        (accept_request["route"], 4, 1, 1, 1, 1, 1, 3, 1, 1, "magic_link_used", 1 / 3)
    ]


@example
def stream_memory_gauge(run):
    readings = [
        ("b", "04:59", 2),
        ("a", "04:59", 3),
        ("c", "00:00", 9),
        ("d", "05:00", 1),
    ]
    logs = [
        make_log_entry(name, f"2026-06-29T00:{time}", memory_bytes=size)
        for name, time, size in readings
    ]
    assert collect_tuples(
        run(request_logs=logs * 2), "window_start", "last_bytes", "peak_bytes"
    ) == [
        (utc("2026-06-29T00:00"), 2, 9),
        (utc("2026-06-29T00:05"), 1, 1),
    ]


@example
def stream_top_routes(run):
    latencies = [
        ("/z", 5.0),
        ("/z", -1.0),
        ("/slow", 10_001.0),
        ("/edge", 10.0),
        ("/health", 1.0),
        ("/nan", float("nan")),
    ]
    logs = [
        make_log_entry(str(n), route=route, status_code=200, elapsed_ms=ms)
        for n, (route, ms) in enumerate(latencies)
    ]
    ranking = collect_tuples(run(request_logs=logs), "route_rank", "route", "p95_ms")
    assert ranking == [(1, "/z", 4.75), (2, "/edge", 9.75), (3, "/slow", 10_000)]


@example
def stream_email_limit(run):
    def make_email_event(name, time, **properties):
        return make_event(
            name, time, account="a", application="mail_server", **properties
        ) | {"platform": "Web"}

    events = [
        make_email_event("bounced", "2026-05-31T23:00", mail_status="error"),
        make_email_event("next day", "2026-06-02"),
    ]
    events += [make_email_event(f"{n:02d}", "2026-06-01") for n in range(21)] + [
        make_email_event("refused", "2026-06-01T23:59")
    ]
    decisions = collect_tuples(
        run(product_events=events), "insert_id", "sent_24h", "allowed"
    )
    assert decisions[19:] == [
        ("19", 19, True),
        ("20", 20, False),
        ("bounced", 0, True),
        ("next day", 0, True),
        ("refused", 20, False),
    ]


@example
def stream_activity_sessions(run):
    times = "00:00", "00:30", "01:00:00.000001"
    events = [
        make_event(time, f"2026-06-01T{time}") | {"device_id": "d"} for time in times
    ]
    result = run(
        product_events=[*events * 2, make_event("from a server", "2026-06-01T00:45")]
    )
    assert collect_tuples(result, "session_start", "events") == [
        (utc("2026-06-01"), 2),
        (utc(f"2026-06-01T{times[2]}"), 1),
    ]


@example
def stream_exposure_conversions(run):
    times = {
        "edge": "05-02",
        "early": "05-01T23:59:59.999999",
        "at once": "06-01",
        "after": "06-01T00:00:00.000001",
    }
    events = [
        make_event(name, f"2026-{time}", "fit.proposal_shown", "a")
        for name, time in times.items()
    ]
    events += [
        make_event(account, "2026-06-01", "fit_trial_started", account)
        for account in "ab"
    ]
    assert collect_tuples(
        run(product_events=events * 2), "trial_id", "exposure_id"
    ) == [("a", "at once"), ("a", "edge")]


@example
def stream_payment_upsert(run):
    changes = [
        make_order(1, 3, "2026-01-02"),
        make_order(1, 2, "2026-01-01", visible="2026-02-10"),
        make_order(2, 1, "2026-01-05"),
    ]
    assert collect_tuples(run(payment_orders=changes), "id", "status") == [
        (1, 3),
        (2, 1),
    ]


def verdict(account, industry, judge="model_a", day=1, **columns):
    return {
        "account_id": account,
        "industry": industry,
        "judge": judge,
        "judged_at": utc(f"2026-01-0{day}"),
    } | columns


@example
def top_items_by_industry(run):
    items_by_account = {
        "a": [(" Coil\xa0", 10), ("coil", None), ("vent", 1)],
        "b": [("COIL", 15), ("duct", None), (" ", 1)],
    }
    invoices = [
        {
            "_id": account,
            "AccountId": account,
            "Items": [{"Name": name, "UnitPrice": price} for name, price in items],
        }
        for account, items in items_by_account.items()
    ]
    verdicts = [verdict("a", "hvac"), verdict("b", "HVAC")]
    result = run(
        snapshot_lines=make_export_lines(invoices=invoices), fit_verdicts=verdicts
    )
    assert collect_tuples(result.drop("industry")) == [
        (1, "coil", 3, 2, 12.5),
        (2, "duct", 1, 1, None),
        (3, "vent", 1, 1, 1),
    ]


@example
def unnamed_industry_mining(run):
    strong_fit_flags = dict.fromkeys(
        ("on_site_work", "labour_billing", "scheduling", "recurring_billing"), True
    )
    specializations = [
        "Fences",
        " Fences",
        "Fences\t",
        "Fences",
        "Fences",
        "Fences",
        "fences",
        "Gates",
        "UNSPECIFIED",
        " ",
    ]
    verdicts = [
        verdict(str(n), "other", specialization=label, **strong_fit_flags)
        for n, label in enumerate(specializations)
    ]
    accounts = [
        {"_id": n, "BusinessName": name}
        for n, name in {"0": "Z\tCo", "4": "A Co", "5": "Sixth"}.items()
    ]
    result = run(
        fit_verdicts=verdicts, snapshot_lines=make_export_lines(accounts=accounts)
    )
    assert collect_tuples(result) == [("Fences", 6, 0.75, "A Co | Z Co", "")]


@example
def classifier_vote_agreement(run):
    predictions = {
        "model_a": ["hvac", "hvac", "roofing"],
        "model_b": ["cleaning", "hvac"],
        "model_c": [None],
    }
    verdicts = [
        verdict("a", industry, judge, day)
        for judge in predictions
        for day, industry in enumerate(predictions[judge], start=1)
    ]
    duplicate = verdict("a", "cleaning", "model_b")
    assert collect_tuples(run(fit_verdicts=[*verdicts, duplicate])) == [
        ("a", "hvac", "hvac", None, 2, 1, False, "hvac")
    ]


@example
def classifier_flag_eval(run):
    label_pairs = {
        "hit": (True, True),
        "over": (False, True),
        "under": (True, False),
        "under too": (True, False),
    }
    defaults = dict.fromkeys(FLAGS, False) | {"dims": ["scheduling"] * 2}
    verdicts = [
        verdict(account, "hvac", judge, **defaults | {"scheduling": flag})
        for account, flags in (label_pairs | {"unanswered": (True,)}).items()
        for judge, flag in zip(("human", "model_a"), flags, strict=False)
    ]
    result = run(fit_verdicts=verdicts).filter(
        "judge = 'model_a' AND name = 'scheduling'"
    )
    assert collect_tuples(result.drop("judge", "name")) == [
        ("dim", 5, 0.2, None, None, None, None, False),
        ("flag", 4, 0.25, 0.5, 1 / 3, 1, 2, False),
    ]


def make_sales_export(*sales):
    """Build an export with one invoice per ``(account, address, name, price)``, with optional header overrides."""
    clients, invoices = [], []
    for n, (account, address, name, price, *overrides) in enumerate(sales):
        contacts = [{"Address": " "}, {"Address": address}]
        clients.append(
            {"_id": f"{account}|c{n}", "AccountId": account, "Info": contacts}
        )
        header = {
            "AccountId": account,
            "ClientId": f"C-{n}",
            "Date": make_extended_json_date("2026-01-01"),
            "CurrencyCode": "USD",
        }
        invoices.append(
            header
            | {"_id": str(n), "Items": [{"Name": name, "UnitPrice": price}]}
            | dict(*overrides)
        )
    return make_export_lines(clients=clients, invoices=invoices)


def find_account_in_bucket(bucket):
    return next(
        name
        for name in map(str, count())
        if int(sha256(name.encode()).hexdigest()[:8], 16) % 100 == bucket
    )


SALES_FILTERING_EXPORT = make_sales_export(
    ("a", "12345 Oak Ct, Waco tx, 76701 or so", " Cut\xa0", 1),
    ("a", "1 Elm Ct, TX 123456", "cut", 1),
    ("a", "Texas 75001", "trim", 1, {"Date": make_extended_json_date("2018-01-01")}),
    ("a", "TX", "cut", 1, {"CurrencyCode": "EUR"}),
    ("a", "TX", "cut", 1, {"Date": make_extended_json_date("2026-07-31")}),
    ("a", "TX", "cut", 1, {"AccountId": "another"}),
    ("a", "TX", "cut", 1, {"ClientId": None}),
    ("a", "TX", "cut", 0),
    ("a", "TX", "\t", 1),
)


@example
def price_line_items(run):
    assert collect_tuples(
        run(snapshot_lines=SALES_FILTERING_EXPORT),
        "invoice_id",
        "name_norm",
        "state",
        "state_tier",
        "zip",
    ) == [
        ("0", "cut", "TX", 1, "76701"),
        ("1", "cut", "TX", 2, None),
        ("2", "trim", None, None, "75001"),
    ]


@example
def price_coverage_funnel(run):
    steps = collect_tuples(
        run(snapshot_lines=SALES_FILTERING_EXPORT), "step_no", "lines", "names"
    )
    assert [line_count for _, line_count, _ in steps] == [
        9,
        8,
        7,
        6,
        5,
        4,
        3,
        2,
        0,
        0,
        0,
    ]
    assert [name_count for _, _, name_count in steps] == [2] * 7 + [1, 0, 0, 0]


@example
def price_range_check(run):
    prices = [("CA", 100), ("NY", 200), ("TX", 50), ("nowhere", 80)]
    result = run(
        snapshot_lines=make_sales_export(
            *(("a", address, "turf cut", price) for address, price in prices)
        )
    )
    assert collect_tuples(result)[-2:] == [
        ("moat dredging", 0, None, None, 0, None, None, None),
        ("turf cut", 4, 90, True, 3, 1 / 3, 3, True),
    ]


@example
def price_geo_encoding(run):
    first_account = find_account_in_bucket(0)
    second_account = find_account_in_bucket(1)
    sales = [
        (first_account, "75001", "cut", 1),
        (first_account, "90001", "cut", 1),
        (second_account, "70000", "cut", math.e**2),
    ]
    result = run(
        snapshot_lines=make_sales_export(*sales, (second_account, "10000", "cut", 1))
    ).filter("fold = 0")
    assert collect_tuples(result, "zip", "prefix_used", "encoding") == [
        ("75001", 1, pytest.approx((2 + 20 * 1) / 21)),
        ("90001", 0, pytest.approx(1)),
    ]


@example
def price_interval_calibration(run):
    # The training quartiles are 2 and 8; the calibration prices are 1, 2 and 4 times the upper quartile.
    prices = {0: [1, 2, 4, 8, 16], 70: [8, 16, 32], 85: [2, 16, 17, 0.5]}
    sales = [
        (find_account_in_bucket(bucket), "TX", "cut", price)
        for bucket in prices
        for price in prices[bucket]
    ]
    [overall] = collect_tuples(
        run(snapshot_lines=make_sales_export(*sales)).filter("slice = 'all'")
    )
    assert overall == pytest.approx(("all", 4, math.log(2), 0.25, 0.5))


@example
def price_neighbour_fallback(run):
    sales = [(str(n % 10), "TX", "abcdefghi", 40) for n in range(30)]
    sales += [("a", "TX", name, 1) for name in ("abcdefghx", "abcd", "abcxxxxxx")]
    assert collect_tuples(
        run(snapshot_lines=make_sales_export(*sales)),
        "name_norm",
        "similarity",
        "suggested_price",
        "route",
    ) == [
        ("abcd", 3 / 6, 40, "model"),
        ("abcdefghx", round(7 / 9, 9), 40, "neighbour"),
        ("abcxxxxxx", None, None, "silent"),
    ]


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, side_by_side, job):
    def check(job):
        def run(options=None, **tables):
            return getattr(jobs, job)(
                spark, write_sources(tmp_path / job, **tables), **(options or {})
            )

        EXAMPLES[job](run)

    side_by_side(check)
