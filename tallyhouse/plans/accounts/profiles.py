"""Account profile dimension: the business attributes used to segment reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.addresses import state_before_zip
from tallyhouse.functions.logic import is_true, share_where
from tallyhouse.functions.text import empty_to_null, has_content
from tallyhouse.operators.picks import most_frequent_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.fit.verdicts import read_all_verdicts, get_latest_verdicts
from tallyhouse.sources.raw import read_raw

PROFILES_TABLE = "dim_account_profile"


def infer_home_states(clients: DataFrame) -> DataFrame:
    """Infer each account's ``state`` as the most frequent state preceding a ZIP code in its clients' addresses."""
    state = state_before_zip(F.get(F.filter("info.address", has_content), 0)).alias(
        "state"
    )
    return most_frequent_per_key(
        clients.select("account_id", state), ["account_id"], "state", 1
    ).select("account_id", "state")


def account_profile_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each customer account's industry, onboarding answers and home state, and report column fill rates.

    The classified and self-reported industries are separate columns; neither is a fallback for the other.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    classifications = get_latest_verdicts(
        read_all_verdicts(source_dir, export.warehouse)
    ).select(
        "account_id",
        "industry",
        "specialization",
        is_true("recurring_billing").alias("is_recurring"),
    )
    answers = read_raw(spark, source_dir, "onboarding_answers").select(
        "account_id",
        empty_to_null("industry").alias("onboarding_industry"),
        *(empty_to_null(name).alias(name) for name in ("team_size", "job_mix")),
    )
    profiles = export.customer_accounts().select("account_id")
    for attributes in (classifications, answers, infer_home_states(export.clients())):
        profiles = profiles.join(attributes, "account_id", "left")

    stored_profiles = export.store(PROFILES_TABLE, profiles)
    fill_rates = stored_profiles.agg(
        *(
            share_where(F.isnotnull(name)).alias(name)
            for name in stored_profiles.columns[1:]
        )
    )
    export.warehouse.report("account_profile_dim", fill_rates.first().asDict())
    return stored_profiles
