"""Tests for PII detection. All addresses and numbers are synthetic or published examples of their formats."""

import re
from random import Random

from tallyhouse.llm.pii import BASE_RECOGNISERS, find_pii
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.support import get_physical_plan, collect_dicts, collect_tuples


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_text(spark, texts, *recognisers):
    rows = collect_dicts(
        find_pii(make_documents_df(spark, enumerate(texts)), *recognisers)
    )
    return {
        texts[row["doc_id"]]: [tuple(span.values()) for span in row["spans"]]
        for row in rows
    }


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        *"@.-+ _()😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "0",
        "12",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010 99",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "999.1.1.1.1",
        "😀 x@y.z " * 700,
    ]
    for text, spans in spans_by_text(spark, texts, BASE_RECOGNISERS).items():
        assert [span[:3] for span in spans] == find_reference_spans(text), text


def test_validates_additional_pii_types_by_checksum_and_context(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 4, 31, 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "routing 123456780": [("routing_number", 8, 17, 0.65)],
        "routing 123456781": [],
        "we sold 123456780": [],
        "SSN: 123-45-6789": [("social_security_number", 5, 16, 0.75)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 5, 19, 0.65)],
        "212-555-0100 (mobile)": [("local_phone", 0, 12, 0.65)],
        "call +1 (212) 555-0100": [("phone", 5, 22, 1.0)],
        "at 10.0.0.1": [("ip", 3, 11, 0.65)],
        "version 10.0.0.1": [("ip", 8, 16, 0.5)],
    }
    assert spans_by_text(spark, list(expected)) == expected


def test_long_runs_neither_overflow_the_stack_nor_take_quadratic_time(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
        "a@" + "b." * 150_000,
    ]
    actual = spans_by_text(spark, [f"{run} x@y.z" for run in runs])
    assert [actual[f"{run} x@y.z"][-1][:3] for run in runs] == [
        ("email", len(run) + 1, len(run) + 6) for run in runs
    ]


def test_handles_edge_case_rows_and_empty_table_without_python_workers_or_shuffle(
    spark,
):
    result_df = find_pii(make_documents_df(spark, EDGE_CASE_ROWS))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert collect_tuples(result_df) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_pii(make_documents_df(spark, [])).collect() == []
