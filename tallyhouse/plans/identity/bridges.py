"""Bridge tables from master users to their platform users and accounts.

Each array column is exploded separately to avoid a cross product of links and accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.documents.export import Export
from tallyhouse.sources.scratch import run_concurrently, stage

_IDENTITY_COLUMNS = ("platform_user_id", "public_id", "platform", "product")


def extract_platform_links(masters: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per link with a non-null platform user id, including the master's ``extra_columns``."""
    links = masters.select("master_user_id", *extra_columns, F.inline("links"))
    return links.filter(F.isnotnull("platform_user_id")).withColumn(
        "is_first_link", is_true("is_first_link")
    )


def extract_account_roles(masters: DataFrame) -> DataFrame:
    """Explode each master's owned accounts and memberships into one row per entry."""
    ids_by_role = stack_rows(
        [
            {"role": "owned", "ids": F.col("accounts.account_id")},
            {"role": "member", "ids": F.col("member_of")},
        ]
    )
    return (
        masters.select("master_user_id", "user_deleted", ids_by_role)
        .select(
            "master_user_id",
            F.explode("ids").alias("account_id"),
            "role",
            "user_deleted",
        )
        .filter(F.isnotnull("account_id"))
    )


def extract_owned_accounts(masters: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per master and distinct owned account, including the master's ``extra_columns``."""
    owned_account_id = F.explode(F.array_distinct("accounts.account_id")).alias(
        "account_id"
    )
    return masters.select("master_user_id", owned_account_id, *extra_columns).filter(
        F.isnotnull("account_id")
    )


def with_canonical_link(masters: DataFrame) -> DataFrame:
    """Add each master's ``canonical`` link: the one flagged ``is_first_link``, falling back to the oldest."""

    def build_sort_key(link: Column) -> Column:
        sort_fields = [~is_true(link["is_first_link"])]
        for name in ("created_at", "platform_user_id", "platform", "product"):
            sort_fields += [link[name].isNull(), link[name]]
        return F.when(
            link["platform_user_id"].isNotNull(),
            F.struct(*sort_fields, link.alias("link")),
        )

    return masters.withColumn(
        "canonical", F.array_min(F.transform("links", build_sort_key))["link"]
    )


def master_platform_links(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the bridge table from master users to their platform users."""
    export = Export.open(spark, source_dir, warehouse_dir)
    return export.store("bridge_master_links", extract_platform_links(export.masters()))


def master_owned_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the bridge table from master users to the accounts they own or are members of."""
    export = Export.open(spark, source_dir, warehouse_dir)
    return export.store(
        "bridge_master_accounts", extract_account_roles(export.masters())
    )


def first_link_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attach each master's canonical platform identity to every account that it owns.

    Also writes ``map_canonical_links``, which maps each link to its master's canonical link.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    masters = stage(with_canonical_link(export.masters()))
    accounts = extract_owned_accounts(
        masters, *(f"canonical.{name}" for name in _IDENTITY_COLUMNS), "user_deleted"
    )
    link_map = extract_platform_links(masters, "canonical").select(
        "master_user_id",
        *_IDENTITY_COLUMNS,
        *(
            F.col(f"canonical.{name}").alias(f"canonical_{name}")
            for name in _IDENTITY_COLUMNS
        ),
    )
    stored_accounts, _ = run_concurrently(
        spark,
        lambda: export.store("bridge_first_link_accounts", accounts),
        lambda: export.store("map_canonical_links", link_map),
    )
    return stored_accounts
