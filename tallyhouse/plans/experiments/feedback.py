"""Measure how accounts respond to the offers they are shown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label, share_where
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.experiments.events import (
    CLICKED,
    DISMISSED,
    SHOWN,
    TRIAL_STARTED,
    select_account_events,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

OUTCOMES = ("accepted", "clicked", "dismissed", "ignored")
_ACCOUNT_OFFER_KEY = ["account_id", "offer"]


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def get_offer_responses(offer_events: DataFrame) -> DataFrame:
    """Return each shown (account, offer) pair with its first click and dismissal since the first impression."""
    first_impressions = (
        offer_events.filter(_is_event_type(SHOWN))
        .groupBy(*_ACCOUNT_OFFER_KEY)
        .agg(F.min("event_time").alias("first_shown"))
    )
    return (
        join_dimension(offer_events, first_impressions, _ACCOUNT_OFFER_KEY, "inner")
        .filter(F.col("event_time") >= F.col("first_shown"))
        .groupBy(*_ACCOUNT_OFFER_KEY)
        .agg(
            F.count_if(_is_event_type(SHOWN)).alias("showings"),
            F.min(F.when(_is_event_type(CLICKED), F.col("event_time"))).alias(
                "clicked_at"
            ),
            F.min(F.when(_is_event_type(DISMISSED), F.col("event_time"))).alias(
                "dismissed_at"
            ),
        )
    )


def proposal_feedback(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute response metrics per offer, and store dismissals in ``proposal_do_not_show``."""
    events = read_raw(spark, source_dir, "product_events")
    offer_events = select_account_events(
        events, SHOWN, CLICKED, DISMISSED, offer="recommended_offer"
    )
    offer_events = stage(offer_events.distinct()).filter(F.isnotnull("offer"))
    responses = stage(get_offer_responses(offer_events))
    suppression_table = Warehouse(spark, warehouse_dir).table("proposal_do_not_show")
    dismissals = suppression_table.replace(
        responses.select(*_ACCOUNT_OFFER_KEY, "dismissed_at").dropna()
    )

    post_dismissal_impressions = (
        offer_events.filter(_is_event_type(SHOWN))
        .join(dismissals, _ACCOUNT_OFFER_KEY)
        .groupBy("offer")
        .agg(
            F.count_if(F.col("event_time") > F.col("dismissed_at")).alias(
                "shown_after_dismissal"
            )
        )
    )
    trials = (
        select_account_events(events, TRIAL_STARTED)
        .groupBy("account_id")
        .agg(F.max("event_time").alias("trial_at"))
    )
    outcome = first_matching_label(
        {
            "accepted": F.col("trial_at") >= F.col("clicked_at"),
            "clicked": F.isnotnull("clicked_at"),
            "dismissed": F.isnotnull("dismissed_at"),
        },
        "ignored",
    )
    offer_metrics = (
        responses.join(trials, "account_id", "left")
        .groupBy("offer")
        .agg(
            F.count("*").alias("accounts"),
            *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
            F.sum("showings").alias("showings"),
            share_where(F.isnotnull("clicked_at")).alias("click_rate"),
        )
    )
    report = offer_metrics.join(post_dismissal_impressions, "offer", "left").fillna(
        {"shown_after_dismissal": 0}
    )
    return report.select(
        "offer",
        "accounts",
        *OUTCOMES,
        "showings",
        "shown_after_dismissal",
        "click_rate",
    )
