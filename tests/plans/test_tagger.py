"""Tests for the named-entity tagger for people and locations. All names and locations in this file are fictional."""

from dataclasses import replace

import pytest
from tallyhouse.plans.privacy.release import release_notes
from tests.support import make_df, collect_tuples

NOTES_SCHEMA = "note_id int, account_id string, notes string"
MARKED_NOTES_SCHEMA = (
    f"{NOTES_SCHEMA}, marks array<struct<start: int, stop: int, kind: string>>"
)
CLIENTS_SCHEMA = "account_id string, info array<struct<name: string, address: string>>"


def make_notes_with_distinct_accounts(spark, texts):
    return make_df(
        spark,
        NOTES_SCHEMA,
        [(note_id, f"account {note_id}", text) for note_id, text in enumerate(texts)],
    )


def test_without_tagger_releases_only_blank_notes_and_notes_with_valid_annotations(
    spark,
):
    text = "🌿 Qib, Zorn 000-000-0000"
    person_span = (2, 5, "PERSON")
    location_span = (7, 11, "LOCATION")
    invalid_annotations = [
        None,
        [person_span, (4, 9, "PERSON")],
        [person_span, None],
        [(2, 99, "PERSON")],
        [(2, 5, None)],
    ]
    rows = [
        (note_id, "a", text, spans)
        for note_id, spans in enumerate(
            [[location_span, person_span, person_span], [], *invalid_annotations]
        )
    ]
    released_df = release_notes(
        make_df(spark, MARKED_NOTES_SCHEMA, [*rows, (7, "a", "", None)]), None
    )
    assert collect_tuples(released_df, "note_id", "status", "redacted") == [
        (0, "reviewed", "🌿 [PERSON], [LOCATION] [PHONE_NUMBER]"),
        (1, "reviewed", "🌿 Qib, Zorn [PHONE_NUMBER]"),
        *((note_id, "withheld", None) for note_id in range(2, 7)),
        (7, "tagged", ""),
    ]
