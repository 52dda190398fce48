from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.clock import utc
from tallyhouse.functions import (
    addresses,
    billing,
    extended_json,
    ids,
    json_text,
    money,
    text,
    times,
    urls,
)
from tallyhouse.functions.fingerprints import message_template
from tests.support import make_df, collect_dicts


@pytest.fixture
def assert_maps(spark):
    """Assert that a function applied to a string column maps each key of ``cases`` to its value."""

    def check(column_fn, cases):
        input_df = make_df(spark, "given string", [(value,) for value in cases])
        results = collect_dicts(input_df.withColumn("result", column_fn("given")))
        assert {row["given"]: row["result"] for row in results} == cases

    return check


def test_parses_durations_to_days(assert_maps):
    cases = {
        "1w": 7,
        "P3M": 93,
        "y": 365,
        "31d": 31,
        "2 weeks 3 days": 14,
        "set": None,
        "": None,
        None: None,
    }
    assert_maps(
        billing.duration_days, cases | {"99999999999d": None, "99999999y": None}
    )


def test_product_type_uses_highest_plan_in_product_id(assert_maps):
    assert_maps(
        billing.product_type,
        {
            "a.PLUS.fsm_solo": "fsm_solo",
            "plus": "plus",
            "x": "unknown",
            None: "unknown",
        },
    )


def test_parses_plain_and_extended_json_numbers(assert_maps):
    valid_cases = {
        "3": 3.0,
        "-1.5E2": -150.0,
        '{"$numberInt":"3"}': 3.0,
        '{ "$numberDecimal": "1.50" }': 1.5,
    }
    valid_cases |= {"1e100": 1e100, '{"$numberDouble":"1.5E+300"}': 1.5e300}
    invalid_inputs = [
        "true",
        '"3"',
        "1e999",
        '{"$numberDouble":"1e999"}',
        '{"$numberDouble":"NaN"}',
        '{"$numberInt":"1d"}',
    ]
    invalid_inputs += ['{"$numberDecimal":"n/a"}', '{"other":"3"}', "[3]", "null", None]
    assert_maps(
        lambda column: extended_json.parse_number(json_text.parse_variant(column)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_json_string_returns_null_for_non_string_values(assert_maps):
    cases = {
        '{"plan":"plus"}': "plus",
        '{"plan":{"a":1}}': None,
        '{"plan":1}': None,
        '{"plan":null}': None,
    }
    assert_maps(lambda column: json_text.json_string(column, "plan"), cases)


def test_json_property_returns_null_for_malformed_json(assert_maps):
    cases = {
        '{"a [b]":"x"}': "x",
        '{"a [b]":1,"a [b]":2}': "2",
        '{"a [b]":null}': None,
        None: None,
    }
    malformed = [
        '{"a [b]":"x"',
        '{"a [b]":"x"} more',
        '{"a [b]":"x"},{}',
        "{'a [b]':'x'}",
    ]
    malformed += ['{"a [b]":"x"}}] junk', '{"a [b]":"x"}] junk', '{"a [b]":"x"},"end"]']
    assert_maps(
        lambda column: json_text.json_property(column, "a [b]"),
        cases | dict.fromkeys(malformed),
    )


def test_normalised_lowercases_and_trims_unicode_whitespace(assert_maps):
    assert_maps(
        text.normalised,
        {"\xa0Turf  Cut\t\N{EM SPACE}": "turf  cut", " \n": None, None: None},
    )


def test_trigrams_count_code_points(assert_maps):
    assert_maps(
        text.trigrams,
        {"a": [" a "], "aaaa": [" aa", "aaa", "aa "], "🌱x": [" 🌱x", "🌱x "]},
    )


def test_extracts_state_and_zip_code_from_address(assert_maps):
    cases = {
        "1 Elm Ct, Salem or,\xa097301 IN": "OR",
        "1 Elm Ct, Salem": None,
        "TX75001": None,
        "TX 750011": None,
    }
    assert_maps(addresses.state_before_zip, cases)
    assert_maps(addresses.last_state_code, {"1 Elm Ct, Salem": "CT", "Texas": None})
    assert_maps(
        addresses.last_state_name,
        {"Washington St, West Virginia": "WEST VIRGINIA", "Texasville": None},
    )
    assert_maps(
        addresses.zip_code, {"12345 Elm St 75001-1234": "75001", "123456": None}
    )


def test_message_template_strips_variable_tokens(assert_maps):
    cases = {
        "No 'a (b' in (c 'd) v2,  Re-try!": "no in retry",
        'Open "x': "open x",
        "404": "",
        None: "",
    }
    assert_maps(message_template, cases)


def test_extracts_query_parameter_and_base_url(assert_maps):
    cases = {
        "h://a?xs=1&s=%20&s=3#f": "%20",
        "h://a?s=": "",
        "h://a#?s=1": None,
        "h://a/{{id}}": None,
    }
    assert_maps(lambda url: urls.query_parameter(url, "s"), cases)
    assert_maps(urls.without_query, {"h://a/b#c?d": "h://a/b", "h://A": "h://A"})


def test_web_ids_are_not_truncated(assert_maps):
    full_id = "cus_" + "1" * 28
    assert_maps(
        lambda column: ids.public_id(F.col(column), F.lit(3)), {full_id: full_id}
    )
    assert_maps(
        lambda column: ids.public_id(F.col(column), F.lit(None)),
        {full_id: full_id[:25]},
    )


def test_percent_bucket_matches_sha256_test_vector(assert_maps):
    assert_maps(
        lambda column: ids.percent_bucket(column, "c"), {"ab": 0xBA7816BF % 100}
    )


def test_content_hash_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs_df = make_df(
        spark,
        "a string, b string",
        [("x", None), ("x", ""), (None, "x"), ("x|", "y"), ("x", "|y")],
    )
    assert pairs_df.select(ids.content_hash("a", "b")).distinct().count() == 5


def test_minor_units_convert_to_exact_decimals(assert_maps):
    assert_maps(
        money.from_minor_units,
        {"199": Decimal("1.99"), "-1": Decimal("-0.01"), "9" * 30: None},
    )


def test_unknown_time_zones_fall_back_to_utc(assert_maps):
    assert_maps(
        times.zone_or_utc,
        {
            "Europe/Berlin": "Europe/Berlin",
            "Nowhere/Unset": "UTC",
            "": "UTC",
            None: "UTC",
        },
    )


def test_weeks_start_on_monday(assert_maps):
    assert_maps(
        times.week_start,
        {"2026-06-28": date(2026, 6, 22), "2026-06-29": date(2026, 6, 29)},
    )


def test_add_days_returns_null_on_overflow(assert_maps):
    start = F.lit(utc("2026-03-01"))
    assert_maps(
        lambda days: times.add_days(start, days),
        {"31": utc("2026-04-01"), "2000000000": None, None: None},
    )
