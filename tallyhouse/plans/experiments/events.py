"""Product events for the proposal experiment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import json_property

ASSIGNED = "fit.cohort_assigned"
SHOWN = "fit.proposal_shown"
CLICKED = "fit.proposal_clicked"
DISMISSED = "fit.proposal_dismissed"
TRIAL_STARTED = "fit_trial_started"

# Period after an assignment or impression in which a trial is attributed to it. Both bounds are inclusive.
ATTRIBUTION_WINDOW = timedelta(days=30)


def select_account_events(
    events: DataFrame, *event_types: str, **properties: str
) -> DataFrame:
    """Filter events by type and non-null account id, and extract properties as columns. Supports streaming."""
    account_events = events.filter(
        F.col("event_type").isin(*event_types) & F.isnotnull("account_id")
    )
    property_cols = [
        json_property("event_properties", key).alias(name)
        for name, key in properties.items()
    ]
    return account_events.select(
        "insert_id",
        "account_id",
        "event_time",
        "upload_time",
        "event_type",
        *property_cols
    )
