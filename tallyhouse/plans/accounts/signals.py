"""Account signals for administrative pain points, activation, churn and expansion."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import normalize_guid
from tallyhouse.functions.logic import first_matching_label, is_true, share_where
from tallyhouse.functions.times import DAY, HOUR, elapsed, in_time_range, zone_or_utc
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.field_work.jobs import live_jobs
from tallyhouse.plans.invoices.current import (
    MAX_PLAUSIBLE_DELAY_DAYS,
    is_paid,
    read_live_invoices,
    payment_delay,
    sent_method,
)
from tallyhouse.plans.metrics.measures import ACTIVITY_WINDOW, VOLUME_WINDOW
from tallyhouse.plans.subscriptions.primary import load_current_plans
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

EVENING_HOUR = 19
SATURDAY = 5

# Patterns in invoice notes that suggest unfinished work, and work done by several people.
CALLBACK_WORDING = "(?i)call back|follow up|return visit"
CREW_WORDING = "(?i)the crew|our team"

ACTIVATION_WINDOW = timedelta(days=7)
RENEWAL_NOTICE = timedelta(days=14)
BUSY_MONTH_INVOICES = 5
SETTLED_PLAN_DAYS = 2


def _compute_estimate_delays(estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each account's average number of days from an estimate to its corresponding invoice."""
    keyed_estimates = estimates.select(
        "account_id",
        normalize_guid(F.coalesce("invoice_id", "estimate_id")).alias("invoice_key"),
        "estimate_date",
    )
    delay_days = elapsed("estimate_date", "invoice_date", DAY)
    matched = keyed_estimates.join(invoices, ["account_id", "invoice_key"]).filter(
        delay_days.between(0, MAX_PLAUSIBLE_DELAY_DAYS)
    )
    return matched.groupBy("account_id").agg(
        F.avg(delay_days).alias("avg_estimate_days")
    )


def pain_signals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute pain point signals: after-hours invoicing, estimate delays, undated drafts and keywords in notes."""
    export = Export.open(spark, source_dir, warehouse_dir)
    invoices = stage(
        export.invoices().select(
            "account_id",
            normalize_guid("invoice_id").alias("invoice_key"),
            "invoice_date",
            "created_time",
            F.col("notes").rlike(CALLBACK_WORDING).alias("mentions_callback"),
            F.col("notes").rlike(CREW_WORDING).alias("mentions_crew"),
        )
    )
    time_zones = export.accounts().select(
        "account_id", zone_or_utc("time_zone").alias("zone")
    )
    local_time = F.from_utc_timestamp("created_time", F.col("zone"))
    return (
        join_dimension(invoices, time_zones, "account_id", "inner")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoices"),
            share_where(F.hour(local_time) >= EVENING_HOUR).alias("evening_share"),
            share_where(F.weekday(local_time) >= SATURDAY).alias("weekend_share"),
            F.count_if(F.isnull("invoice_date")).alias("undated_drafts"),
            F.count_if("mentions_callback").alias("callback_notes"),
            F.count_if("mentions_crew").alias("crew_notes"),
        )
        .join(
            _compute_estimate_delays(export.estimates(), invoices), "account_id", "left"
        )
    )


def activation_milestones(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """For accounts at least a week old, return hours to first invoice, send and payment, and the first missed step."""
    accounts = Export.open(spark, source_dir, warehouse_dir).customer_accounts()
    accounts = accounts.select("account_id", F.col("created_time").alias("signed_up"))
    accounts = stage(accounts.filter(F.col("signed_up") <= as_of - ACTIVATION_WINDOW))

    milestones = {
        "invoice": F.lit(True),
        "send": sent_method().isNotNull(),
        "paid": is_paid(),
    }
    hours = elapsed("signed_up", "modified_time", HOUR)
    milestone_hours = (
        read_raw(spark, source_dir, "invoice_versions")
        .join(accounts, "account_id")
        .filter(F.col("modified_time") >= F.col("signed_up"))
        .groupBy("account_id")
        .agg(
            *(
                F.min(F.when(condition, hours)).alias(f"hours_to_{name}")
                for name, condition in milestones.items()
            )
        )
    )
    missed = {
        name: ~is_true(F.col(f"hours_to_{name}") <= ACTIVATION_WINDOW / HOUR)
        for name in milestones
    }
    progress = accounts.select("account_id").join(milestone_hours, "account_id", "left")
    return progress.withColumns(
        {"missing_step": first_matching_label(missed), "activated": ~missed["send"]}
    )


def _compute_invoicing_trend(invoices: DataFrame, as_of: datetime) -> DataFrame:
    month_ago = as_of - VOLUME_WINDOW
    two_months_ago = as_of - 2 * VOLUME_WINDOW
    return invoices.groupBy("account_id").agg(
        F.count("*").alias("lifetime_invoices"),
        F.count_if(in_time_range("invoice_date", month_ago, as_of)).alias(
            "invoices_30d"
        ),
        F.count_if(in_time_range("invoice_date", two_months_ago, month_ago)).alias(
            "invoices_prev_30d"
        ),
        F.avg(payment_delay()).alias("avg_payment_delay"),
    )


def churn_expansion_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the churn, upgrade and plan mismatch features for every account with a plan."""
    export = Export.open(spark, source_dir, warehouse_dir)
    invoicing_trend = _compute_invoicing_trend(
        read_live_invoices(spark, source_dir, warehouse_dir), as_of
    )
    jobs = live_jobs(spark, source_dir).filter(
        in_time_range("created_time", as_of - ACTIVITY_WINDOW, as_of)
    )

    is_active = F.col("is_active")
    is_high_volume = F.col("invoices_30d") >= BUSY_MONTH_INVOICES
    has_field_plan = F.col("product_type").startswith("fsm_")
    mismatches = {
        "overpaying": has_field_plan & (F.col("jobs_90d") == 0),
        "outgrowing": ~has_field_plan & is_high_volume,
    }
    expires_soon = ~F.col("auto_renew") & (
        F.col("expires_at") <= as_of + RENEWAL_NOTICE
    )
    plan_days = F.floor(elapsed("started_at", F.lit(as_of), DAY)).cast("int")
    features = (
        load_current_plans(spark, source_dir, export, as_of)
        .join(invoicing_trend, "account_id", "left")
        .join(
            jobs.groupBy("account_id").agg(F.count("*").alias("jobs_90d")),
            "account_id",
            "left",
        )
        .fillna(
            0, ["lifetime_invoices", "invoices_30d", "invoices_prev_30d", "jobs_90d"]
        )
        .select(
            "account_id",
            "product_type",
            *invoicing_trend.columns[1:],
            "jobs_90d",
            plan_days.alias("plan_days"),
            is_true(is_active & expires_soon).alias("renewal_risk"),
            F.when(is_active, first_matching_label(mismatches)).alias("mismatch"),
            is_true(is_high_volume & (plan_days >= SETTLED_PLAN_DAYS)).alias(
                "show_flow"
            ),
        )
    )
    return export.store("mart_churn_features", features)
