"""Account recommendations based on similar accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import short_id
from tallyhouse.functions.logic import is_true, null_to_empty_array
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import collect_ordered_list
from tallyhouse.operators.vector_search import NeighbourSearch
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import read_live_invoices, payment_delay
from tallyhouse.plans.metrics.measures import INVOICE_MEASURES
from tallyhouse.plans.metrics.rebuild import get_export_metrics
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

# Optional features, identified by the product event that records their use.
FEATURES = [
    "Create estimate",
    "Create job",
    "Export report",
    "Invite worker",
    "Payment fee changed",
]

NUM_NEIGHBOURS = 10
MIN_NEIGHBOURS_TO_RECOMMEND = 3
SLOW_PAYMENT_DAYS = 14


def build_standardised_vectors(metrics: DataFrame) -> DataFrame:
    """Build a vector of z-scores from each account's invoice measures. Null and constant measures become 0."""
    stats_exprs = [
        F.when(
            F.min(name) < F.max(name),
            F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation")),
        )
        for name in INVOICE_MEASURES
    ]
    z_scores = [
        (
            F.zeroifnull(F.try_divide(F.col(name) - stats.mean, F.lit(stats.deviation)))
            if stats
            else F.lit(0.0)
        )
        for name, stats in zip(
            INVOICE_MEASURES, metrics.agg(*stats_exprs).first(), strict=True
        )
    ]
    return metrics.select(
        F.col("account_id").alias("id"), F.array(*z_scores).alias("vector")
    )


def similar_account_recommendations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recommend unused features that similar accounts use, and upfront payment where clients pay slowly."""
    export = Export.open(spark, source_dir, warehouse_dir)
    metrics = stage(
        get_export_metrics(export, as_of).select("account_id", *INVOICE_MEASURES)
    )
    usage = (
        read_raw(spark, source_dir, "product_events")
        .filter(F.col("event_type").isin(FEATURES) & F.isnotnull("account_id"))
        .groupBy(F.col("account_id").alias("account_short"))
        .agg(F.collect_set("event_type").alias("uses"))
    )
    pairs = NeighbourSearch(limit=NUM_NEIGHBOURS).run(
        build_standardised_vectors(metrics)
    )
    popular_features = [
        F.when(
            F.count_if(F.array_contains("uses", feature))
            >= MIN_NEIGHBOURS_TO_RECOMMEND,
            feature,
        )
        for feature in sorted(FEATURES)
    ]
    neighbourhoods = (
        join_dimension(
            pairs.withColumn("account_short", short_id("neighbour_id")),
            usage,
            "account_short",
        )
        .groupBy(F.col("id").alias("account_id"))
        .agg(
            collect_ordered_list("neighbour_id", "neighbour_rank").alias("neighbours"),
            F.array(*popular_features).alias("popular"),
        )
    )
    invoices = read_live_invoices(spark, source_dir, warehouse_dir)
    delays = invoices.groupBy("account_id").agg(F.avg(payment_delay()).alias("delay"))
    return (
        metrics.withColumn("account_short", short_id("account_id"))
        .join(usage, "account_short", "left")
        .join(neighbourhoods, "account_id", "left")
        .join(delays, "account_id", "left")
        .select(
            "account_id",
            null_to_empty_array("neighbours").alias("neighbours"),
            F.array_except(
                F.array_compact(null_to_empty_array("popular")),
                null_to_empty_array("uses"),
            ).alias("recommended"),
            is_true(F.col("delay") > SLOW_PAYMENT_DAYS).alias("ask_upfront"),
        )
    )
