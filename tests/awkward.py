"""Generate raw tables that satisfy their key constraints while covering as many edge cases as possible.

Every value, including all names, addresses and bank details, is synthetic. Values are drawn from small
pools, so ties, collisions, duplicates, nulls and timestamps on window boundaries are common.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.clock import utc
from tallyhouse.plans.fit.verdicts import FLAGS

SNAPSHOT_ID = "2026-07-01T0000"
BOUNDARY_TIMESTAMPS = [
    utc(day)
    for day in (
        "2025-01-01 2025-07-01 2025-07-15 2026-03-16 2026-04-02 2026-04-03 2026-05-02 2026-06-01 2026-06-20 "
        "2026-06-24 2026-06-29 2026-07-01"
    ).split()
]

# The first few ids in each list share a 25-character prefix.
ACCOUNTS = [f"{max(index, 2):025d}-account-{index}" for index in range(60)]
USERS = [f"u{max(index, 1):024d}-user-{index}" for index in range(14)] + [
    f"cus_{n:028d}" for n in range(4)
]
PUBLIC_IDS = [user if user.startswith("cus_") else user[:25] for user in USERS]
CLIENTS = ["AB-01", "ab01", "cd-02", "ef-03"]
ITEM_NAMES = [
    "Turf cut",
    " turf cut\t",
    "TURF CUT\xa0",
    "Drain rodding",
    "Callout visit",
    "Crew hours",
] * 3
ITEM_NAMES += [
    "turf cut rear",
    "callout visits",
    "drain cut",
    "ümlaut 🌱",
    "x",
    "",
    " \n",
    None,
]
ADDRESSES = [
    "1 Elm Ct, Town, TX 75001",
    "12345 Oak St, ca,\n 90001-1234",
    "5 Fir Rd, WA98001 or NY",
    "MA 02101",
] * 3
ADDRESSES += [
    "7 Main St in Texas",
    "Washington St 75002",
    "123456 nowhere",
    "\xa0 ",
    None,
]
NOTES = [
    "Please CALL BACK",
    "our team will follow up",
    "a@b.example1x@c.example.org, see https://example.org/x?y=1\xa0now",
    "1111 2222-33334444 and x1111222233334444, 000-00-0000 000-000-0000",
    "(000) 000-0000 192.0.2.1 192.0.2.1234 12345678 123456789012345678 ZZ00TEST0000000000",
    " \t",
    "",
    None,
]
LINKS = [
    "https://example.org/a?x=1&utm_source=a%20b#top",
    "https://example.org/a#?utm_source=no",
    "https://example.org/B",
    "https://example.org/a?my_utm_source=1&utm_source=&utm_source=2",
    None,
]


class EdgeCaseTables:
    """Seeded test data generator with one method per raw table. ``all`` returns every table, keyed by name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        table_names = (
            "snapshot_lines invoice_versions billing_events product_events payment_orders web_charges ad_insights "
            "ad_snapshots fit_verdicts request_logs payout_accounts service_jobs estimate_versions "
            "saved_item_lines onboarding_answers work_notes"
        )
        return {name: getattr(self, name)() for name in table_names.split()}

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory: Callable, max_size: int = 3) -> list | None:
        return self.pick(
            None,
            *(
                [factory() for _ in range(self.random.randint(0, max_size))]
                for _ in range(7)
            ),
        )

    def flag(self) -> bool | None:
        return self.pick(True, False, None)

    def rarely(self) -> bool | None:
        return self.pick(True, *[False, None] * 5)

    def money(self) -> Decimal:
        return Decimal(
            self.pick(
                "0", "0.50", "1", "1.01", "-2.25", "40", "40", "2000", "99999999.99"
            )
        )

    def instant(self) -> datetime:
        offset_ms = self.pick(
            0,
            0,
            -1,
            1,
            1_800_000,
            86_400_000 * 7,
            -86_400_000 * 30,
            self.random.randrange(-(10**9), 10**9),
        )
        return self.pick(*BOUNDARY_TIMESTAMPS) + timedelta(milliseconds=offset_ms)

    def maybe_instant(self) -> datetime | None:
        return self.pick(
            None,
            utc("1926-06-15"),
            utc("2206-06-15"),
            *(self.instant() for _ in range(17)),
        )

    def keyed(
        self, count: int, key_columns: list[str], make_row: Callable[[int], dict]
    ) -> list[dict]:
        """Generate rows in random order. Rows that share a key are exact duplicates."""
        rows = list(
            {
                tuple(row[name] for name in key_columns): row
                for row in map(make_row, range(count))
            }.values()
        )
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def text(self, document: object) -> str | None:
        valid_json = json.dumps(document)
        return self.pick(
            None, valid_json[:-1], valid_json + " trailing", *[valid_json] * 17
        )

    def _number(self, *values: float):
        value = self.pick(*values)
        return self.pick(
            None,
            {"$numberDecimal": "n/a"},
            *[value, {"$numberDecimal": f"{value:.2f}"}] * 9,
        )

    def _date(self, fixed_time: datetime | None = None):
        timestamp = fixed_time or self.maybe_instant()
        encoded = timestamp and {
            "$date": {"$numberLong": str(round(timestamp.timestamp() * 1000))}
        }
        return (
            encoded
            if fixed_time
            else self.pick(
                "yesterday", {"$date": {"$numberLong": "soon"}}, *[encoded] * 30
            )
        )

    def _master(self, index: int) -> dict:
        def make_link() -> dict:
            platform = self.pick(1, 3, {"$numberInt": "3"}, {"$numberLong": "1"}, None)
            user = self.pick(
                USERS[index], USERS[index], USERS[-index], "link-only", None
            )
            details = {
                "Product": self.pick("invoices", None),
                "IsFirstLink": self.flag(),
                "CreatedAt": self._date(),
            }
            return {"PlatformId": user, "Platform": platform} | details

        def make_account_entry() -> dict:
            meta = self.pick(None, {"AssignedBy": {"PlatformId": USERS[0]}})
            return {
                "AccountId": self.pick(None, "erased", *ACCOUNTS[:30]),
                "OwnedAccountMeta": meta,
            }

        return {
            "_id": f"master-{index}",
            "DeletedAt": self.pick(None, None, self._date()),
            "PlatformUserLinks": self.some(make_link, 4),
            "OwnedAccounts": self.some(make_account_entry),
            "MemberAccounts": self.some(make_account_entry, 1),
        }

    def _invoice(self, index: int) -> dict:
        def make_item() -> dict:
            name = self.pick(*ITEM_NAMES)
            price = (
                self._number(1, 1, 5, 900)
                if name == "Crew hours"
                else self._number(0, -5, 40, 40, 55.5, 80, 150)
            )
            discount = self.pick(None, {"Type": "percent", "Value": self._number(10)})
            return {
                "Name": name,
                "Quantity": self._number(1, 2.5),
                "UnitPrice": price,
                "Discount": discount,
            }

        client = self.pick(None, "", *CLIENTS * 3)
        return self.pick({"ClientId": client}, {"Client": {"CatalogId": client}}) | {
            "_id": f"INV-{index}",
            "AccountId": self.pick(None, *ACCOUNTS, *ACCOUNTS[3:4] * 20),
            "Date": self._date(),
            "CreatedTime": self._date(),
            "TotalAmount": self._number(0, -40, 40, 40, 2000, 8000),
            "CurrencyCode": self.pick(None, "usd", *["USD"] * 12),
            "Items": self.some(make_item, 6),
            "Notes": self.pick(*NOTES),
            "IsDeleted": self.rarely(),
        }

    def _route_invoices(self) -> list[dict]:
        return [
            {
                "_id": f"route-{account}-{client}-{visit}",
                "AccountId": account,
                "ClientId": client,
                "Date": self._date(
                    BOUNDARY_TIMESTAMPS[3] + timedelta(days=interval_days * visit)
                ),
                "TotalAmount": 40,
                "Items": [{"Name": "Turf cut", "UnitPrice": 40}],
            }
            for account, interval_days in zip(
                ACCOUNTS[4:], [0, 4.9, 5, 11, 22, 7] * 3, strict=False
            )
            for client in CLIENTS[2:]
            for visit in range(self.pick(2, 3, 4))
        ]

    def snapshot_lines(self) -> list[dict]:
        device_ids = [
            None,
            None,
            "",
            "00000000-0000-0000-0000-000000000000",
            *(f"{c}{n}" for c in "dD" for n in range(60)),
        ]
        collections = {
            "accounts": [
                {
                    "_id": account,
                    "BusinessName": self.pick(
                        None,
                        "",
                        "Turf & Co",
                        'The "Best"\tCo',
                        '"a""b"',
                        '"a"b"',
                        '"',
                        "A\nB",
                    ),
                    "CreatedTime": self._date(),
                    "CurrencyCode": self.pick(None, "USD", "EUR", ""),
                    "TimeZone": self.pick(
                        None, "Nowhere/Unset", "America/New_York", "Australia/Adelaide"
                    ),
                    "IsDeleted": self.rarely(),
                    "IsTechnical": self.rarely(),
                }
                for account in ACCOUNTS[:55] + ACCOUNTS[:9]
            ],
            "accountIdentifiers": [
                {"_id": account, "UserId": self.pick(None, *USERS[:-2])}
                | {
                    name: self.pick(*device_ids)
                    for name in ("FirebaseId", "Idfa", "VendorId", "AppsflyerId")
                }
                for account in ACCOUNTS[1:]
            ],
            "clients": [
                {
                    "_id": f"{account}|{client}",
                    "AccountId": account,
                    "Info": self.some(
                        lambda: {
                            "Name": self.pick(None, "Vince", "Ann", "Bo", "Cy LTD"),
                            "Address": self.pick(*ADDRESSES),
                        }
                    ),
                    "DeletedAt": self.pick(self._date(), *[None] * 12),
                }
                for account in ACCOUNTS
                for client in CLIENTS
            ],
            "estimates": [
                {
                    "_id": self.pick(f"EST-{index}", f"INV-{index}"),
                    "AccountId": self.pick(
                        None, "estimates-only", *ACCOUNTS[:9], *ACCOUNTS[3:4] * 9
                    ),
                    "Date": self._date(),
                    "InvoiceId": self.pick(None, f"inv{index}"),
                    "IsDeleted": self.rarely(),
                }
                for index in range(120)
            ],
            "invoices": [self._invoice(index % 1100) for index in range(1150)]
            + self._route_invoices(),
        }
        exports = {
            (SNAPSHOT_ID, name): documents for name, documents in collections.items()
        }
        older_ids = [
            "2026-06-01T0000",
            "2026-06-08T0000",
            "2026-06-08T1200",
            "2026-06-15T0000",
            "2025-13-45",
            "1st",
        ]
        for snapshot_id in (
            *older_ids,
            "2026-06-20T0000",
            SNAPSHOT_ID,
            "2026-07-02T0000",
        ):
            exports[snapshot_id, "masterUser"] = [
                self._master(index) for index in range(12)
            ]

        lines = [
            (snapshot_id, ".complete", "")
            for snapshot_id in (*older_ids, SNAPSHOT_ID, SNAPSHOT_ID, "2026-06-25T0000")
        ]
        for export_key, documents in exports.items():
            texts = [
                json.dumps(
                    doc, separators=self.pick(None, (",", ":")), ensure_ascii=False
                )
                for doc in documents
            ]
            malformed = [
                "",
                "[]",
                '{"_id":7}',
                '{"_id":null}',
                '{"x":{"_id":"a"}}',
                "{'_id':'a'}",
                f" {texts[0]}",
            ]
            lines += [
                (*export_key, text)
                for text in (
                    *texts,
                    *malformed,
                    texts[0],
                    texts[1][:-1],
                    texts[2] + "}",
                )
            ]
        return [
            dict(zip(("snapshot_id", "collection_name", "raw_line"), line, strict=True))
            for line in lines
        ]

    def invoice_versions(self) -> list[dict]:
        def make_version(_: int) -> dict:
            return {
                "invoice_id": f"{self.pick('INV-', 'INV-', 'inv')}{self.random.randrange(250)}",
                "version_no": self.pick(-1, 1, 2, 3, 9_999, 10_000, 50_000),
                "account_id": self.pick("unknown", *ACCOUNTS[:12], *ACCOUNTS[3:4] * 12),
                "client_id": self.pick(None, "", ' a,"b"\r\nc\\ ', *CLIENTS),
                "modified_time": self.instant(),
                "due_days": self.pick(None, 0, 7, 30),
                "status": self.pick(
                    "NotPaid", "NotPaid", "Paid", "PaidByCard", "Refunded"
                ),
                "mail_status": self.pick(
                    None, "Sent", "Opened", "MarkedAsSent", "Error"
                ),
                "sent_method": self.pick(None, None, "Email", "Manual"),
                "currency_code": self.pick(None, "USD", "EUR"),
                "total_amount": self.pick(None, self.money(), self.money()),
                "received_payments": self.some(
                    lambda: self.pick(None, self.money()), 2
                ),
                "is_deleted": self.rarely(),
                "actor_type": self.pick(None, "User"),
            } | {
                name: self.maybe_instant()
                for name in (
                    "created_time",
                    "invoice_date",
                    "paid_date",
                    "marked_paid_date",
                )
            }

        return self.keyed(1200, ["invoice_id", "version_no"], make_version)

    def billing_events(self) -> list[dict]:
        durations = [None, "1w", "P1M", "y", "31d", "7D", "0d", "set"]
        products = [
            "a.plus.1weekly",
            "FSM_Team.quarterly",
            "invoicing.plus",
            "w.prod_1.price_1",
            "bare",
            None,
        ]

        def make_event(index: int) -> dict:
            values = {
                "product_id": {
                    "string_value": self.pick(*products, f"rare{index % 40}.1yearly")
                },
                "original_transaction_id": {
                    "string_value": self.pick(None, "1", "1", "2", "3")
                },
                "subscription_duration": {"string_value": self.pick(*durations)},
                "trial_duration": {"string_value": self.pick(*durations, *[None] * 30)},
                "store_country": {"string_value": self.pick(None, "US", "DE")},
                "offer_metadata.trial_price": {
                    "string_value": self.pick("99", "199", "free", "5\n", *[None] * 9)
                },
                "is_in_intro_offer_period": {"int_value": self.pick(None, 0, 1, 2)},
                "renew_enabled": {"int_value": self.pick(None, 0, 1, 2)},
                "user_price": {"numeric_value": self.pick(None, self.money())},
            }
            params = [
                {"key": key, "value": value}
                for key, value in values.items()
                if self.random.random() < 0.9
            ]
            params.insert(
                self.pick(0, 9), {"key": self.pick(None, *values), "value": None}
            )
            event_names = [
                "subscription_paid",
                "trial_started",
                "renew_state_changed",
            ] * 5 + ["renew_product_changed", "other"]
            return {
                "feed": self.pick("ios", "android", "web_invoices", "web_field"),
                "event_time": self.pick(
                    self.instant(),
                    utc("2026-05-25") + timedelta(hours=12 * (index % 75)),
                ),
                "event_name": self.pick(
                    "subscription_expired", "subscription_cancelled", *event_names
                ),
                "event_params": self.pick(None, *[params] * 20),
                "account_id": self.pick(None, "stranger", "link-only", *PUBLIC_IDS),
                "server_time": self.maybe_instant(),
                "revenue": self.pick(None, self.money()),
                "firebase_id": self.pick(None, "a", "B"),
            }

        events = [make_event(index) for index in range(900)]
        return events + events[:60]

    def product_events(self) -> list[dict]:
        types = [
            "Create invoice",
            "Tap send invoice",
            "Send invoice",
            "Send estimate",
            "Payment received",
        ] * 2
        types += [
            "Subscription paid",
            "Trial started",
            "Create job",
            "fit.cohort_assigned",
            "fit_trial_started",
        ]
        types += [
            "fit.proposal_shown",
            "fit.proposal_clicked",
            "fit.proposal_dismissed",
        ]

        def make_event(index: int) -> dict:
            in_burst = index % 10 == 0
            event_time = (
                BOUNDARY_TIMESTAMPS[7] + timedelta(hours=self.random.randrange(50))
                if in_burst
                else self.instant()
            )
            properties = {
                "application": self.pick(
                    "mail_server", "mail_server", "mail_server", "share", None
                ),
                "mail_status": self.pick("error", "sent", "sent", None),
                "is_first_time": self.flag(),
                "value_usd": self.pick(None, 3, 7.99, "7.99", True),
                "cohort": self.pick("control", "treatment", "other"),
                "experiment_id": self.pick("one", "two", None),
                "recommended_offer": self.pick("visits", "folders", None),
                "entry_path": self.pick("fit_proposal", "paywall", "paywall", None),
            }
            attribution = {
                name: self.pick(None, "1", "2", "9")
                for name in ("[Ads | AF] ad_id", "initial_[Ads | AF] campaign_id")
            }
            return {
                "insert_id": f"event-{index}",
                "source_project": self.pick("ios", "web"),
                "event_time": event_time,
                "upload_time": self.pick(event_time, self.instant()),
                "event_type": "Send invoice" if in_burst else self.pick(*types),
                "user_id": self.pick(None, ACCOUNTS[5][:25], *PUBLIC_IDS[:-3]),
                "account_id": (
                    ACCOUNTS[3][:25]
                    if in_burst
                    else self.pick(None, *(account[:25] for account in ACCOUNTS[:14]))
                ),
                "device_id": self.pick(None, "phone", "phone"),
                "platform": self.pick(None, "iOS", "Web", "Web", "Web"),
                "app_version": self.pick(None, "1", "2"),
                "country": self.pick(None, "US", "us"),
                "event_properties": self.text(properties),
                "user_properties": self.text(
                    attribution | {"plan": self.pick(None, "free", "paid")}
                ),
            }

        return self.keyed(1500, ["insert_id"], make_event)

    def payment_orders(self) -> list[dict]:
        def make_order_state(_: int) -> dict:
            updated_at = self.pick(
                utc("2024-04-07"),
                utc("2024-04-08"),
                *(self.instant() for _ in range(20)),
            )
            return {
                "id": self.random.randrange(200),
                "account_id": self.pick("unknown", ACCOUNTS[0], *ACCOUNTS[3:5] * 3),
                "status": self.pick(0, 1, 3, 3, 3, 4, 9),
                "payment_provider": 1,
                "entity_type": self.pick(0, 1, 1, 2),
                "entity_id": self.pick(
                    None,
                    f"inv-{self.random.randrange(40)}",
                    f"INV{self.random.randrange(40)}",
                ),
                "amount": self.money(),
                "currency_code": self.pick(0, 0, 1, 4, 77, -1),
                "client_fee_amount": self.pick(None, self.money()),
                "created_at": self.instant(),
                "updated_at": updated_at,
                "visible_at": updated_at + timedelta(hours=self.pick(0, 1, 48, 900)),
            }

        return self.keyed(400, ["id", "updated_at"], make_order_state)

    def web_charges(self) -> list[dict]:
        def make_transaction(_: int) -> dict:
            return {
                "txn_id": f"txn-{self.random.randrange(80)}",
                "pulled_at": self.instant(),
                "txn_type": self.pick("charge", "charge", "refund", "payout"),
                "customer_id": self.pick(None, "stranger", *PUBLIC_IDS[-6:]),
                "amount": self.pick(1, 999, -250, 10**12),
                "currency": self.pick("usd", "USD", "eur"),
                "status": self.pick("succeeded", "succeeded", "failed"),
                "created": self.instant(),
            }

        return self.keyed(200, ["txn_id", "pulled_at"], make_transaction)

    def _ad(self) -> dict:
        parent_ids = {
            "source_account": self.pick("a", "b"),
            "campaign_id": self.pick("1", "2"),
            "adset_id": "1",
        }
        return {
            "ad_id": str(self.pick(1, 2, self.random.randrange(10, 50)))
        } | parent_ids

    def ad_insights(self) -> list[dict]:
        def make_action() -> dict:
            return {
                "action_type": self.pick("omni_purchase", "purchase"),
                "value": self.pick("2", "07", "1.5", "-1", None),
            }

        def make_insight(_: int) -> dict:
            return self._ad() | {
                "report_date": self.pick(*BOUNDARY_TIMESTAMPS[7:]).date()
                - timedelta(days=self.pick(0, 1)),
                "pulled_at": self.instant(),
                "impressions": self.pick(0, 100),
                "click_count": self.pick(None, 0, 3),
                "spend": self.money(),
                "actions": self.text(
                    self.pick(
                        make_action(), self.some(make_action), self.some(make_action)
                    )
                ),
            }

        return self.keyed(250, ["ad_id", "report_date", "pulled_at"], make_insight)

    def ad_snapshots(self) -> list[dict]:
        def make_link() -> dict:
            return {"link": self.pick(*LINKS)}

        def make_snapshot(_: int) -> dict:
            story_spec = {
                "link_data": self.pick(
                    None,
                    make_link(),
                    make_link() | {"child_attachments": self.some(make_link)},
                ),
                "video_data": self.pick(
                    None, None, {}, {"call_to_action": {"value": make_link()}}
                ),
            }
            feed_spec = {
                "link_urls": self.some(lambda: {"website_url": self.pick(*LINKS)}, 2),
                "call_to_actions": self.some(lambda: {"value": make_link()}, 2),
            }
            return self._ad() | {
                "snapshot_at": self.instant(),
                "ad_name": self.pick(None, "spring"),
                "ad_status": self.pick("ACTIVE", "ACTIVE", "PAUSED"),
                "adset_status": self.pick(None, "ACTIVE", "PAUSED"),
                "campaign_status": self.pick(None, "ARCHIVED"),
                "creative_id": self.pick(None, "1"),
                "object_story_spec": self.text(story_spec),
                "asset_feed_spec": self.text(self.pick({}, feed_spec)),
            }

        return self.keyed(250, ["ad_id", "snapshot_at"], make_snapshot)

    def fit_verdicts(self) -> list[dict]:
        def make_verdict(_: int) -> dict:
            return {
                name: self.pick(None, *[True] * 14, *[False] * 6) for name in FLAGS
            } | {
                "account_id": self.pick("unknown", *ACCOUNTS),
                "judge": self.pick(
                    *["model_a"] * 4,
                    "model_b",
                    "model_b",
                    "model_c",
                    "model_c",
                    "human",
                ),
                "judged_at": self.instant(),
                "prompt_version": self.pick(None, 6, 7, 7, 7),
                "industry": self.pick(
                    None,
                    "Cleaning",
                    "cleaning",
                    "cleaning",
                    "hvac",
                    "other",
                    "other",
                    "other",
                ),
                "specialization": self.pick(
                    None, " Unspecified", "\xa0", *["signs", " signs\n"] * 5
                ),
                "difficulty": self.pick(None, 0, 1, 1, 2),
                "expected_tier": self.pick(None, "none", "weak", "strong"),
                "dims": self.some(lambda: self.pick(None, "scheduling", "wording")),
            }

        single_judge_verdict = make_verdict(0) | {
            "account_id": "unlabelled",
            "judge": "model_z",
        }
        return [
            single_judge_verdict,
            *self.keyed(400, ["account_id", "judge", "judged_at"], make_verdict),
        ]

    def request_logs(self) -> list[dict]:
        messages = [
            None,
            "",
            "Can't reach (db-1) 'x' after 3s",
            'Bad "id" (open\tÉclair no.5',
            "it's (a) fault's end",
        ]

        def make_log_entry(index: int) -> dict:
            timestamp = BOUNDARY_TIMESTAMPS[10] + timedelta(
                minutes=self.pick(-30, 0, 1, 5, 30, 60),
                microseconds=self.pick(-1, 0, 0, 1),
            )
            return {
                "log_id": f"log-{index}",
                "ts": timestamp,
                "received_at": timestamp
                + timedelta(minutes=self.pick(-500, 0, 0, 2000)),
                "container": self.pick(
                    "invoices-api", "invoices-api", "auth-api", "mail-worker"
                ),
                "severity": self.pick("INFO", "INFO", "ERROR"),
                "trace_id": self.pick(None, "hot", f"trace-{index % 40}"),
                "account_id": self.pick(None, ACCOUNTS[0], self.pick(*ACCOUNTS[:30])),
                "master_user_id": self.pick(None, f"master-{index % 25}"),
                "http_method": self.pick("POST", "POST", None),
                "route": self.pick(
                    None,
                    "",
                    "/health",
                    "/api/invitations",
                    "/api/invitations/a",
                    f"/r{index % 15}",
                ),
                "status_code": self.pick(None, 200, 299, 300, 400, 403, 500, 600),
                "elapsed_ms": self.pick(
                    None,
                    float("nan"),
                    float("inf"),
                    -1.0,
                    5.0,
                    5.5,
                    100.0,
                    700.0,
                    20_000.0,
                ),
                "error_code": self.pick(None, "magic_link_used", "expired"),
                "issue_id": self.pick(None, None, None, "7"),
                "error_type": self.pick(None, "Timeout"),
                "top_frame": self.pick(None, "Mailer.Post"),
                "message": self.pick(*messages),
                "memory_bytes": self.pick(None, index % 17),
            }

        return self.keyed(700, ["log_id"], make_log_entry)

    def payout_accounts(self) -> list[dict]:
        fields = [
            None,
            "business_profile.url",
            "business_profile.product_description",
            "company.name",
            "external_account",
        ]
        return [
            {
                "payout_account_id": f"payout-{index}",
                "account_id": self.pick(None, *ACCOUNTS),
                "created": self.instant(),
                "country": self.pick(None, "unknown", "US"),
                "capabilities": self.some(lambda: "card"),
                "details_submitted": self.pick(True, False),
                "charges_enabled": self.pick(True, False, False, False),
                "ever_charged": self.flag(),
                "tos_accepted_at": self.maybe_instant(),
                "currently_due": self.some(lambda: self.pick(*fields)),
                "past_due": self.some(lambda: self.pick(*fields[:3])),
                "error_codes": self.some(
                    lambda: self.pick(None, "invalid_url_website_inaccessible"), 1
                ),
                "disabled_reason": self.pick(
                    None, None, None, "rejected", "rejected.fraud", "under_review"
                ),
            }
            for index in range(250)
        ]

    def _agreement(self) -> dict:
        dates = [
            None,
            date(2025, 10, 31),
            date(2026, 3, 8),
            date(2026, 4, 1),
            date(2026, 6, 30),
            date(2026, 10, 1),
        ]
        return {
            "status": self.pick("active", "active", "active", "stopped", None),
            "freq": self.pick("daily", "weekly", "monthly", "yearly"),
            "step": self.pick(None, 0, 1, 1, 1, 2, 3),
            "weekdays": self.some(lambda: self.pick(None, 1, 3, 7, 9)),
            "month_day": self.pick(None, 1, 31, 31, 32),
            "start_date": self.pick(*dates),
            "end_date": self.pick(None, self.pick(*dates)),
            "local_minute": self.pick(None, 0, 90, 150, 1439, 1440),
            "time_zone": self.pick(
                None, "Nowhere/Unset", "America/New_York", "Australia/Adelaide"
            ),
            "cadence": self.pick(
                "monthly", "monthly", "quarterly", "annual", "weekly", None
            ),
            "planned_through": self.pick(None, self.instant()),
            "billed_through": self.pick(None, self.pick(*dates)),
        }

    def service_jobs(self) -> list[dict]:
        def make_amounts(*field_names: str) -> dict:
            return {
                name: self.pick(None, self.money(), self.money())
                for name in field_names
            }

        def make_visit() -> dict:
            status = self.pick("Completed", "Completed", None)
            skipped_at = self.pick(None, None, self.instant())
            return {
                "visit_time": self.maybe_instant(),
                "status": status,
                "skipped_at": skipped_at,
            }

        return [
            {
                "job_id": f"job-{index}",
                "account_id": self.pick(*ACCOUNTS[:20]),
                "status": self.pick(
                    "unscheduled",
                    "scheduled",
                    "inProgress",
                    "readyForInvoice",
                    "invoiced",
                    "paid",
                    "odd",
                ),
                "is_deleted": self.rarely(),
                "created_time": self.instant(),
                "completed_time": self.pick(*[None] * 9, self.instant()),
                "currency_code": self.pick(None, "EUR"),
                "line_items": self.some(
                    lambda: make_amounts("quantity", "unit_price", "discount")
                ),
                "invoice": self.pick(
                    None,
                    make_amounts("total_amount", "total_due")
                    | {"currency_code": self.pick(None, "GBP")},
                ),
                "agreement": self.pick(None, self._agreement(), self._agreement()),
                "visits": self.some(make_visit, 12),
            }
            for index in range(400)
        ]

    def estimate_versions(self) -> list[dict]:
        def make_version(_: int) -> dict:
            return {
                "estimate_id": f"EST-{self.random.randrange(150)}",
                "version_no": self.pick(1, 2, 3),
                "account_id": self.pick("erased", *ACCOUNTS[:12]),
                "client_id": self.pick(None, "", *CLIENTS),
                "created_time": self.maybe_instant(),
                "modified_time": self.instant(),
                "status": self.pick(
                    "Unknown", "Draft", "draft", "Sent", "Approved", "Canceled", "Done"
                ),
                "currency_code": self.pick(None, "USD", "EUR"),
                "total_amount": self.pick(None, self.money(), self.money()),
                "is_deleted": self.rarely(),
            }

        return self.keyed(300, ["estimate_id", "version_no"], make_version)

    def saved_item_lines(self) -> list[dict]:
        def make_line(index: int) -> dict:
            types = {
                name: self.pick(None, 0, 1, {"$numberInt": "2"}, 9)
                for name in ("Type", "UnitType")
            }
            info = {
                "Name": self.pick(*ITEM_NAMES),
                "Price": self._number(0, -5, 40),
                "Taxable": self.flag(),
            } | types
            item = {
                "_id": f"item-{index % 170}",
                "AccountId": self.pick(None, *ACCOUNTS),
                "CreatedAt": self._date(),
            }
            item |= {
                "Info": self.pick(None, *[info] * 9),
                "DeletedAt": self.pick(*[None] * 9, False, self._date()),
            }
            return {
                "snapshot_id": self.pick("2020-01-01T0000", *[SNAPSHOT_ID] * 9),
                "raw_line": self.text(item) or "",
            }

        return [make_line(index) for index in range(200)]

    def onboarding_answers(self) -> list[dict]:
        choices = {
            "industry": ("hvac", "cleaning"),
            "team_size": ("solo", "2-5"),
            "job_mix": ("mixed", "one_off"),
        }
        return [
            {"account_id": account}
            | {
                question: self.pick(None, "", *answers)
                for question, answers in choices.items()
            }
            for account in ["erased", *ACCOUNTS[::2]]
        ]

    def work_notes(self) -> list[dict]:
        entity_spans = (
            None,
            [],
            [{"start": 0, "stop": 900, "kind": "PERSON"}],
            [None, {"start": None, "kind": "LOCATION"}],
        )
        return [
            {
                "note_id": index,
                "account_id": self.pick(*ACCOUNTS),
                "body": self.pick(*NOTES),
                "marks": self.pick(*entity_spans),
            }
            for index in range(80)
        ]
