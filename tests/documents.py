"""Helpers for building small snapshot exports in tests."""

import json

from tallyhouse.clock import utc


def make_extended_json_date(text: str) -> dict:
    return {"$date": {"$numberLong": str(round(utc(text).timestamp() * 1000))}}


def make_export_lines(
    snapshot_id: str = "2026-07-01T0000",
    complete: bool = True,
    **collections: list[dict]
) -> list[tuple]:
    """Build ``snapshot_lines`` rows from each collection's documents, adding a completion marker if ``complete``."""
    lines = [
        (snapshot_id, collection, json.dumps(doc))
        for collection, docs in collections.items()
        for doc in docs
    ]
    return lines + [(snapshot_id, ".complete", "")] * complete
