"""Clustering of accounts by shared device ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.documents.export import Export
from tallyhouse.sources.scratch import stage

DEVICE_COLUMNS = ["firebase_id", "idfa", "vendor_id"]

# Placeholder ids that devices report when tracking is disabled.
PLACEHOLDER_IDS = ["", "00000000-0000-0000-0000-000000000000"]


def find_device_clusters(identifiers: DataFrame) -> DataFrame:
    """Return the accounts that share a device id with another account, with their cluster id and size."""
    devices = identifiers.unpivot("account_id", DEVICE_COLUMNS, "kind", "device")
    devices = devices.filter(~F.col("device").isin(PLACEHOLDER_IDS))
    # Linking a device's accounts to one hub account gives the same components as all pairs, with O(n) edges.
    shared_devices = (
        devices.groupBy("device", "kind")
        .agg(F.min("account_id").alias("hub"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = join_dimension(devices, shared_devices, ["device", "kind"], "inner").filter(
        "account_id != hub"
    )
    components = connected_components(edges.select("account_id", "hub").toDF("a", "b"))

    users = identifiers.select("account_id", "user_id")
    members = stage(
        components.withColumnRenamed("node", "account_id").join(users, "account_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("account_id").alias("cluster_id"),
        F.count("*").alias("accounts"),
        F.count_distinct("user_id").alias("users"),
    )
    return join_dimension(members, clusters, "component").select(
        "account_id", "cluster_id", "accounts", "users"
    )


def shared_device_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster accounts that share device ids, directly or transitively, as a signal of multi-account abuse."""
    return find_device_clusters(
        stage(
            Export.open(spark, source_dir, warehouse_dir)
            .identifiers()
            .drop("appsflyer_id")
        )
    )
