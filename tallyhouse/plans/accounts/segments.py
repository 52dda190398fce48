"""Account segment report, built only from stored marts."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, MONTH_FIRST_DAY, start_of_day
from tallyhouse.functions.ids import short_id
from tallyhouse.functions.times import in_time_range
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.accounts.profiles import PROFILES_TABLE
from tallyhouse.plans.daily.marts import Marts
from tallyhouse.plans.invoices.current import MIRROR_TABLE, is_paid
from tallyhouse.plans.metrics.rebuild import METRICS_TABLE
from tallyhouse.plans.subscriptions.primary import CURRENT_PLAN_TABLE
from tallyhouse.plans.usage.event_import import EVENTS_TABLE
from tallyhouse.plans.usage.events import SEND_INVOICE
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table, Warehouse

DIMENSIONS = ["industry", "team_size", "state"]


def _compute_account_stats(marts: dict[str, Table], month: date) -> DataFrame:
    """Return one row per profile, reading only the month's partitions of the large invoice and event tables."""
    month_key = f"{month:%Y-%m}"
    start = start_of_day(month.replace(day=1))
    invoice_counts = (
        marts[MIRROR_TABLE]
        .read([month_key])
        .filter(~F.col("is_deleted"))
        .groupBy("account_id")
    )
    invoice_counts = invoice_counts.agg(
        F.count("*").alias("invoices"), F.count_if(is_paid()).alias("paid_invoices")
    )

    events = marts[EVENTS_TABLE].read(
        [day for day in marts[EVENTS_TABLE].folders if day.startswith(month_key)]
    )
    in_month = in_time_range(
        "event_time", start, (start + timedelta(days=31)).replace(day=1)
    )
    senders = events.filter(in_month & (F.col("event_type") == SEND_INVOICE)).select(
        F.col("account_id").alias("sender")
    )
    profiles = marts[PROFILES_TABLE].read()
    active_accounts = (
        marts[METRICS_TABLE].read().select("account_id", "invoice_count_30d")
    )
    return (
        profiles.join(
            active_accounts.withColumn("is_active", F.lit(True)), "account_id", "left"
        )
        .join(
            marts[CURRENT_PLAN_TABLE].read().select("account_id", "status"),
            "account_id",
            "left",
        )
        .join(invoice_counts, "account_id", "left")
        .join(senders.distinct(), short_id("account_id") == F.col("sender"), "left")
    )


def account_segment_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    month: date = MONTH_FIRST_DAY,
) -> DataFrame:
    """Aggregate activity, plans and one month's invoicing by industry, team size and state.

    Missing or stale marts are rebuilt first; the report itself reads only marts. Null values form
    their own segment, so each dimension's counts add up to the ``all`` row.
    """
    marts = Marts(source_dir, Warehouse(spark, warehouse_dir), as_of).fresh(
        PROFILES_TABLE, METRICS_TABLE, CURRENT_PLAN_TABLE, MIRROR_TABLE, EVENTS_TABLE
    )
    dimension_cols = {name: F.col(name) for name in DIMENSIONS} | {
        "all": F.lit(None).cast("string")
    }
    segment_keys = [
        F.struct(F.lit(name).alias("dimension"), value.alias("segment"))
        for name, value in dimension_cols.items()
    ]
    account_segments = stage(_compute_account_stats(marts, month)).withColumn(
        "cut", F.explode(F.array(*segment_keys))
    )

    billing_counts = {
        "paying_accounts": F.count_if(F.col("status") == "active"),
        "invoices": F.zeroifnull(F.sum("invoices")),
        "paid_invoices": F.zeroifnull(F.sum("paid_invoices")),
        "sending_accounts": F.count("sender"),
    }
    counts = {
        "accounts": F.count("*"),
        "active_accounts": F.count("is_active"),
    } | billing_counts
    return (
        account_segments.groupBy("cut")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(
            exact_quantiles(
                account_segments,
                ["cut"],
                "invoice_count_30d",
                {"median_invoices_30d": 0.5},
            ),
            "cut",
            "left",
        )
        .select(
            "cut.*",
            "accounts",
            "active_accounts",
            "median_invoices_30d",
            *billing_counts,
        )
    )
