"""Resolution of the app-side and server-side user ids used to track a sign-in's events.

An app reports events under the id that it receives at sign-in, while servers report an account's events under its
owner. When the ids differ, product analytics counts one person as two users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ids import public_id
from tallyhouse.functions.logic import first_matching_label, is_true, share_where
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.bridges import (
    extract_owned_accounts,
    extract_platform_links,
)
from tallyhouse.plans.identity.dimensions import Identities


def _get_earliest_links(
    links: DataFrame, keys: list[str], column: str, alias: str
) -> DataFrame:
    order_by = [
        F.asc_nulls_last(name)
        for name in ("created_at", "platform_user_id", "platform")
    ]
    return first_per_key(links, keys, order_by).select(
        *keys, F.col(column).alias(alias)
    )


def resolve_sign_ins(sign_ins: DataFrame, identities: Identities) -> DataFrame:
    """Add app and server user ids to rows of ``master_user_id, account_id, platform, product, supplied_id``.

    ``user_platform_id`` is the first non-null of the client-supplied id, the id on the master's earliest link for the
    platform and product, and the master user id. ``id_source`` records which, and ``app_user_id`` is its public form.

    ``server_user_id`` is the first non-null of the public id on the owner's earliest link for the product, the owner's
    id, and the account's user id. With multiple owners, the lowest id is used. Links and accounts of deleted masters
    are ignored. ``is_split`` is true if the two ids differ or either is null. No rows are dropped or duplicated.
    """
    masters = identities.masters.filter(~F.col("user_deleted"))
    links = extract_platform_links(masters)
    link_keys = ["master_user_id", "platform", "product"]
    owner_links = _get_earliest_links(
        links, ["master_user_id", "product"], "public_id", "_owner_link"
    )
    owners = (
        extract_owned_accounts(masters)
        .groupBy("account_id")
        .agg(F.min("master_user_id").alias("_owner"))
    )

    joined = join_dimension(
        sign_ins,
        _get_earliest_links(links, link_keys, "platform_user_id", "_link"),
        link_keys,
    )
    joined = join_dimension(joined, owners, "account_id")
    joined = join_dimension(
        joined,
        identities.identifiers.select("account_id", F.col("user_id").alias("_user")),
        "account_id",
    )
    joined = join_dimension(
        joined,
        owner_links.withColumnRenamed("master_user_id", "_owner"),
        ["_owner", "product"],
    )

    precedence = {
        "supplied": "supplied_id",
        "link": "_link",
        "master": "master_user_id",
    }
    user_platform_id = F.coalesce(*precedence.values())
    server_user_id = F.coalesce("_owner_link", "_owner", "_user")
    app_user_id = public_id(user_platform_id, F.col("platform"))
    return joined.select(
        *sign_ins.columns,
        user_platform_id.alias("user_platform_id"),
        first_matching_label(
            {source: F.isnotnull(column) for source, column in precedence.items()}
        ).alias("id_source"),
        app_user_id.alias("app_user_id"),
        server_user_id.alias("server_user_id"),
        (~is_true(app_user_id == server_user_id)).alias("is_split"),
    )


def sign_in_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the app and server user ids for each row of ``sign_ins.parquet``; report the mismatch rate by id source."""
    export = Export.open(spark, source_dir, warehouse_dir)
    resolved = resolve_sign_ins(
        spark.read.parquet(f"{source_dir}/sign_ins.parquet"), Identities.of(export)
    )
    stored_sign_ins = export.store("mart_sign_in_ids", resolved)
    source_stats = (
        stored_sign_ins.groupBy("id_source")
        .agg(F.count("*"), share_where(F.col("is_split")))
        .collect()
    )
    metrics = {
        source or "none": {"sign_ins": count, "split_share": share}
        for source, count, share in source_stats
    }
    export.warehouse.report("sign_in_audit", metrics)
    return stored_sign_ins
