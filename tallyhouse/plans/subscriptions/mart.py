"""The subscription mart: subscriptions resolved to their accounts and users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.billing import product_type, tier_priority
from tallyhouse.functions.ids import spellings
from tallyhouse.functions.logic import first_matching_label, share_where
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.bridges import (
    extract_platform_links,
    with_canonical_link,
)
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.subscriptions.catalogue import catalogue
from tallyhouse.plans.subscriptions.events import billing_events
from tallyhouse.plans.subscriptions.states import (
    SUBSCRIPTION_KEY,
    filter_lifecycle_events,
    get_states_as_of,
)
from tallyhouse.sources.raw import fingerprint_source
from tallyhouse.sources.scratch import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

SUBSCRIPTIONS_TABLE = "mart_account_subscriptions"
MART_COLUMNS = [
    *SUBSCRIPTION_KEY,
    "account_id",
    "resolved_via",
    "platform_user_id",
    "user_resolved_via",
    "master_user_id",
    "product_id",
    "product_type",
    "tier_priority",
    "store_country",
    "firebase_id",
    "sub_length_days",
    "paid_count",
    "started_at",
    "expires_at",
    "is_trial",
    "auto_renew",
    "status",
    "is_active",
]
_RESOLUTION_METHODS = {
    "resolved_via": ("identifiers", "first_link"),
    "user_resolved_via": ("master", "identifiers"),
}


def build_subscriber_directory(identities: Identities) -> DataFrame:
    """Build a lookup with one row per possible store subscriber ID: its account, user and resolution methods.

    The account comes from the identifiers, falling back to the master with this ID as its canonical link. The user
    is the linked master's canonical user, falling back to the identifiers. Ties are broken by the smallest ID.
    """
    masters = with_canonical_link(identities.masters)
    candidates = [
        identities.identifiers.select(
            F.explode(spellings("user_id")).alias("subscriber_id"),
            F.struct("account_id", "user_id").alias("identified"),
        ),
        masters.select(
            F.col("canonical.public_id").alias("subscriber_id"),
            F.array_min("accounts.account_id").alias("owned"),
        ),
        extract_platform_links(masters, "canonical").select(
            F.col("public_id").alias("subscriber_id"),
            F.struct("master_user_id", "canonical.platform_user_id").alias("linked"),
        ),
    ]
    best_matches = (
        union_all(candidates)
        .filter(F.isnotnull("subscriber_id"))
        .groupBy("subscriber_id")
        .agg(*(F.min(name).alias(name) for name in ("identified", "owned", "linked")))
    )
    has_identifier = F.isnotnull("identified")
    return best_matches.select(
        "subscriber_id",
        F.coalesce("identified.account_id", "owned").alias("account_id"),
        first_matching_label(
            {"identifiers": has_identifier, "first_link": F.isnotnull("owned")}
        ).alias("resolved_via"),
        F.coalesce("linked.platform_user_id", "identified.user_id").alias(
            "platform_user_id"
        ),
        first_matching_label(
            {"master": F.isnotnull("linked"), "identifiers": has_identifier}
        ).alias("user_resolved_via"),
        "linked.master_user_id",
    )


def resolve_subscribers(subscriptions: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the subscriber's resolved IDs and the plan tier without dropping or duplicating rows."""
    resolved = join_dimension(subscriptions, directory, "subscriber_id")
    with_product_type = resolved.withColumn("product_type", product_type("product_id"))
    return with_product_type.withColumn("tier_priority", tier_priority("product_type"))


def get_billing_lineage(
    spark: SparkSession, source_dir: str, as_of: datetime
) -> dict[str, str]:
    """Return lineage metadata, excluding the export, for a table derived from billing events."""
    return {
        "as_of": as_of.isoformat(),
        "billing_events": fingerprint_source(spark, source_dir, "billing_events"),
    }


def read_if_current(
    table_name: str, source_dir: str, export: Export, as_of: datetime
) -> DataFrame | None:
    """Read a table if it was built from the same export, billing events and ``as_of``; otherwise return None."""
    if not export.warehouse.table(table_name).exists:
        return None
    return export.stored(
        table_name, **get_billing_lineage(export.warehouse.spark, source_dir, as_of)
    )


def load_resolved_subscriptions(
    spark: SparkSession, source_dir: str, as_of: datetime, identities: Identities
) -> DataFrame:
    """Load the subscription mart with all fact columns for read-only jobs, recomputing it if missing or stale."""
    if (
        stored := read_if_current(
            SUBSCRIPTIONS_TABLE, source_dir, identities.export, as_of
        )
    ) is not None:
        return stored
    states = get_states_as_of(billing_events(spark, source_dir), as_of)
    return resolve_subscribers(states, build_subscriber_directory(identities))


def account_subscriptions_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the catalogue and then the subscription mart, and report the share resolved by each method."""
    events = billing_events(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lineage = get_billing_lineage(spark, source_dir, as_of)
    products, identities = run_concurrently(
        spark,
        lambda: warehouse.table("mart_sku_catalogue").replace(
            catalogue(filter_lifecycle_events(events, as_of))
        ),
        lambda: Identities.of(Export.open(spark, source_dir, warehouse_dir)),
    )
    mart = resolve_subscribers(
        get_states_as_of(events, as_of, products),
        build_subscriber_directory(identities),
    )
    table = warehouse.table(SUBSCRIPTIONS_TABLE, cluster_by=["account_id"])
    stored = table.replace(
        mart, {"snapshot_id": identities.export.snapshot_id} | lineage
    ).select(*MART_COLUMNS)
    shares = [
        share_where(F.col(column).eqNullSafe(method)).alias(f"{column}_{method}")
        for column, methods in _RESOLUTION_METHODS.items()
        for method in methods
    ]
    metrics = stored.agg(F.count("*").alias("subscriptions"), *shares).first()
    warehouse.report("account_subscriptions_rebuild", metrics.asDict())
    return stored
