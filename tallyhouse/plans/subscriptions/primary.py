"""Select the primary subscription for each account or user."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import spellings
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_non_null, first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.bridges import (
    extract_account_roles,
    extract_owned_accounts,
    extract_platform_links,
)
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.subscriptions.mart import (
    get_billing_lineage,
    load_resolved_subscriptions,
    read_if_current,
)
from tallyhouse.plans.subscriptions.states import SUBSCRIPTION_KEY
from tallyhouse.sources.scratch import stage

CURRENT_PLAN_TABLE = "mart_account_current_plan"
_PLAN_COLUMNS = [
    "product_id",
    "product_type",
    "status",
    "is_active",
    "is_trial",
    "started_at",
    "expires_at",
    "auto_renew",
]


def _select_primary_per_key(
    candidates: DataFrame, key: str, *tie_breakers: str
) -> DataFrame:
    order = [
        F.desc("is_active"),
        F.desc_nulls_first("expires_at"),
        *SUBSCRIPTION_KEY,
        *tie_breakers,
    ]
    return first_per_key(candidates, [key], order)


def stage_plan_candidates(subscriptions: DataFrame) -> DataFrame:
    """Stage resolved subscriptions with only the columns that ``select_account_plans`` needs."""
    return stage(
        subscriptions.select(*SUBSCRIPTION_KEY, "platform_user_id", *_PLAN_COLUMNS)
    )


def select_account_plans(subscriptions: DataFrame, identities: Identities) -> DataFrame:
    """Select each account's primary subscription, preferring active ones, then the latest expiry.

    Owned accounts get subscriptions through their owner's first platform links. Accounts not listed by any
    master user are matched on their own user ID. Candidates are reduced to one per key before each join to
    avoid a fan-out of subscriptions by accounts.
    """
    first_links = extract_platform_links(identities.masters).filter("is_first_link")
    user_plans = _select_primary_per_key(subscriptions, "platform_user_id")
    linked_plans = join_dimension(first_links, user_plans, "platform_user_id", "inner")
    master_plans = _select_primary_per_key(
        linked_plans.select("master_user_id", *subscriptions.columns), "master_user_id"
    )
    owner_plans = join_dimension(
        extract_owned_accounts(identities.masters),
        master_plans,
        "master_user_id",
        "inner",
    )

    linked_accounts = (
        extract_account_roles(identities.masters).select("account_id").distinct()
    )
    unlinked_accounts = identities.identifiers.join(
        linked_accounts, "account_id", "left_anti"
    )
    subscriber_ids = unlinked_accounts.select(
        "account_id", F.explode(spellings("user_id")).alias("subscriber_id")
    )
    direct_plans = join_dimension(
        subscriber_ids,
        _select_primary_per_key(subscriptions, "subscriber_id"),
        "subscriber_id",
        "inner",
    )

    candidates = owner_plans.unionByName(direct_plans, allowMissingColumns=True)
    plans = _select_primary_per_key(candidates, "account_id", "master_user_id")
    return plans.select("account_id", "master_user_id", "app_name", *_PLAN_COLUMNS)


def load_current_plans(
    spark: SparkSession, source_dir: str, export: Export, as_of: datetime
) -> DataFrame:
    """Load the output of ``select_account_plans`` for read-only jobs, reusing any up-to-date marts."""
    if (
        stored_plans := read_if_current(CURRENT_PLAN_TABLE, source_dir, export, as_of)
    ) is not None:
        return stored_plans
    identities = Identities.of(export)
    return select_account_plans(
        stage_plan_candidates(
            load_resolved_subscriptions(spark, source_dir, as_of, identities)
        ),
        identities,
    )


def account_current_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the table of each account's primary plan. One subscription may cover several accounts."""
    export = Export.open(spark, source_dir, warehouse_dir)
    lineage = get_billing_lineage(spark, source_dir, as_of)
    return export.store(
        CURRENT_PLAN_TABLE,
        load_current_plans(spark, source_dir, export, as_of),
        **lineage,
    )


def _primary_precedence() -> list[Column]:
    """Return ascending sort keys: active subscriptions by tier and latest expiry, then the rest by latest start."""
    is_active = F.col("is_active")
    sort_time = F.when(is_active, F.col("expires_at")).otherwise(F.col("started_at"))
    tier = F.when(is_active, F.col("tier_priority")).otherwise(0)
    return [~is_active, -tier, sort_time.isNull(), -F.unix_micros(sort_time)]


def user_primary_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Select each user's primary subscription by tier, as the app does, and flag duplicate renewing subscriptions."""
    identities = Identities.of(Export.open(spark, source_dir, warehouse_dir))
    plan_struct = F.struct(
        "app_name", "original_transaction_id", "product_type", "status", "expires_at"
    )
    return (
        load_resolved_subscriptions(spark, source_dir, as_of, identities)
        .filter(F.isnotnull("platform_user_id"))
        .groupBy("platform_user_id")
        .agg(
            first_non_null(
                plan_struct, *_primary_precedence(), *SUBSCRIPTION_KEY
            ).alias("plan"),
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("is_active") & F.col("auto_renew")).alias("renewing"),
        )
        .select("platform_user_id", "plan.*", "subscriptions", "renewing")
        .withColumn("has_duplicates", F.col("renewing") > 1)
    )
