"""Payout account onboarding funnel and drop-off reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import (
    first_matching_label,
    is_true,
    null_to_empty_array,
    share_of_group,
)
from tallyhouse.functions.times import MINUTE, elapsed, month_label
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.sources.raw import read_raw

# Field names and an error code from the payout provider's onboarding form.
DESCRIPTION_FIELD = "business_profile.product_description"
WEBSITE_FIELD = "business_profile.url"
IDENTITY_FIELDS = r"^(individual|company)\."
BANK_FIELD = "external_account"
UNREACHABLE_WEBSITE = "invalid_url_website_inaccessible"


def onboarding_stage() -> Column:
    """Return an attempt's funnel stage. Abandoned attempts map to the first form page with fields still due."""
    is_submitted = F.col("details_submitted")
    return first_matching_label(
        {
            "connected": F.col("charges_enabled"),
            "restricted_later": is_submitted & F.col("ever_charged"),
            "never_enabled": is_submitted,
            "never_started": F.array_size(null_to_empty_array("capabilities")) == 0,
            "left_at_business": F.array_contains("currently_due", DESCRIPTION_FIELD),
            "left_at_identity": F.exists(
                "currently_due", lambda field: field.rlike(IDENTITY_FIELDS)
            ),
            "left_at_bank": F.array_contains("currently_due", BANK_FIELD),
        },
        "left_at_terms",
    )


def _never_enabled_reason() -> Column:
    return first_matching_label(
        {
            "rejected": F.col("disabled_reason").startswith("rejected."),
            "under_review": F.col("disabled_reason") == "under_review",
            "other_requirement": ~is_true(F.array_contains("past_due", WEBSITE_FIELD)),
            "website_and_more": F.exists(
                "past_due", lambda field: field != WEBSITE_FIELD
            ),
            "website_refused": F.array_contains("error_codes", UNREACHABLE_WEBSITE),
        },
        "website_missing",
    )


def payout_onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report attempts and form completion times per funnel stage: overall, by month and by country."""
    dimensions = {
        "all": "all",
        "month": month_label("created"),
        "country": F.coalesce("country", F.lit("unknown")),
    }
    attempts = read_raw(spark, source_dir, "payout_accounts").select(
        stack_rows(
            {"cut": dimension, "segment": segment}
            for dimension, segment in dimensions.items()
        ),
        onboarding_stage().alias("stage"),
        elapsed("created", "tos_accepted_at", MINUTE).alias("minutes"),
    )
    group_keys = ["cut", "segment", "stage"]
    counts = attempts.groupBy(*group_keys).agg(F.count("*").alias("attempts"))
    quantiles = {"minutes_p10": 0.1, "minutes_p50": 0.5, "minutes_p90": 0.9}
    durations = exact_quantiles(
        attempts.filter(F.col("minutes") >= 0), group_keys, "minutes", quantiles
    )
    shares = counts.withColumn(
        "percent", 100 * share_of_group("attempts", "cut", "segment")
    )
    return shares.join(durations, group_keys, "left")


def payout_loss_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fields missing from abandoned attempts and the reasons submitted ones were never enabled."""
    stage = onboarding_stage()
    is_abandoned = stage.startswith("left_at_")
    missing_fields = F.array_distinct(F.array_compact("currently_due"))
    failed_attempts = (
        read_raw(spark, source_dir, "payout_accounts")
        .filter(is_abandoned | (stage == "never_enabled"))
        .select(
            F.when(is_abandoned, "missing_field")
            .otherwise("never_enabled")
            .alias("kind"),
            F.when(is_abandoned, missing_fields)
            .otherwise(F.array(_never_enabled_reason()))
            .alias("reasons"),
        )
    )
    totals_by_kind = failed_attempts.groupBy("kind").agg(F.count("*").alias("base"))
    return (
        failed_attempts.select("kind", F.explode("reasons").alias("reason"))
        .groupBy("kind", "reason")
        .agg(F.count("*").alias("attempts"))
        .join(totals_by_kind, "kind")
        .select(
            "kind",
            "reason",
            "attempts",
            (100 * F.col("attempts") / F.col("base")).alias("percent"),
        )
    )


def connected_accounts_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count onboarding attempts, accounts with an attempt and accounts enabled for card payments, per country."""
    connected_account_id = F.when(F.col("charges_enabled"), F.col("account_id"))
    return (
        read_raw(spark, source_dir, "payout_accounts")
        .filter(F.isnotnull("account_id"))
        .groupBy(F.coalesce("country", F.lit("unknown")).alias("country"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("account_id").alias("accounts_trying"),
            F.count_distinct(connected_account_id).alias("accounts_connected"),
        )
    )
