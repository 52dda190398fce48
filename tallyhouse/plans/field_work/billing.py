"""Bill recurring agreements once per completed period."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import content_hash
from tallyhouse.functions.logic import decode, null_to_empty_array
from tallyhouse.functions.money import TOTAL_TYPE, array_sum
from tallyhouse.functions.times import month_start, month_starts, in_time_range
from tallyhouse.operators.merge import append_new, upsert
from tallyhouse.plans.field_work.jobs import active_agreements
from tallyhouse.sources.warehouse import Warehouse

MONTHS_PER_PERIOD = {"monthly": 1, "quarterly": 3, "annual": 12}


def _visit_work_date(visit: Column) -> Column:
    """Return the visit's local date if it was completed and not skipped, otherwise null."""
    is_completed = (visit["status"] == "Completed") & visit["skipped_at"].isNull()
    return F.when(
        is_completed,
        F.to_date(F.from_utc_timestamp(visit["visit_time"], F.col("time_zone"))),
    )


def build_due_claims(agreements: DataFrame, as_of_date: date) -> DataFrame:
    """Build one claim per agreement and calendar period that ends after ``billed_through`` and by ``as_of_date``.

    A job's line items cover one visit, so the period amount is their total times the number of completed visits.
    """
    months = F.col("months")
    unbilled_from = F.greatest("start_date", "billed_through")
    first_start = F.add_months(
        month_start(unbilled_from), -((F.month(unbilled_from) - 1) % months)
    )
    last_start = F.least("end_date", F.lit(as_of_date))
    periods = (
        agreements.withColumn("months", decode("cadence", MONTHS_PER_PERIOD))
        .filter(F.isnotnull("start_date") & F.isnotnull("months"))
        .withColumn("days_worked", F.transform("visits", _visit_work_date))
        .withColumn(
            "period_start", F.explode(month_starts(first_start, last_start, months))
        )
        .withColumn("period_end", F.add_months("period_start", months))
        .filter(F.col("period_end") <= as_of_date)
    )

    line_amounts = F.transform(
        "line_items", lambda line: line["quantity"] * line["unit_price"]
    )
    amount = F.col("completed_visits") * array_sum(line_amounts, "decimal(38,4)")
    is_billable = F.col("completed_visits") > 0
    dates_in_period = F.filter(
        "days_worked",
        lambda day: in_time_range(day, F.col("period_start"), F.col("period_end")),
    )
    visit_count = F.array_size(null_to_empty_array(dates_in_period)).cast("bigint")
    return periods.withColumn("completed_visits", visit_count).select(
        "job_id",
        "period_start",
        "period_end",
        "account_id",
        "completed_visits",
        F.when(is_billable, "created").otherwise("skipped").alias("claim_status"),
        F.when(is_billable, amount.cast(TOTAL_TYPE)).alias("amount"),
        F.when(is_billable, content_hash("job_id", "period_start")).alias("invoice_id"),
        "currency_code",
        "line_items",
    )


def build_draft_invoices(claims: DataFrame) -> DataFrame:
    """Build a draft invoice for each claim with an invoice id, multiplying line quantities by completed visits."""

    def scale_line_item(line: Column) -> Column:
        quantity = (
            (line["quantity"] * F.col("completed_visits"))
            .cast(TOTAL_TYPE)
            .alias("quantity")
        )
        return F.struct(
            line["name"].alias("name"), quantity, line["unit_price"].alias("unit_price")
        )

    return claims.filter(F.isnotnull("invoice_id")).select(
        "invoice_id",
        "account_id",
        "job_id",
        "period_start",
        "period_end",
        "currency_code",
        "amount",
        F.transform("line_items", scale_line_item).alias("line_items"),
    )


def agreement_period_billing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Bill every completed, unbilled period exactly once, and return all claims.

    Claims are written first, then draft invoices, then the cursor is advanced. Each step is idempotent and
    works from previously persisted output, so the next run completes an interrupted one.
    """
    agreements = active_agreements(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    claims = warehouse.table("agreement_claims")
    cursors = warehouse.table("agreement_billing_cursors")
    if cursors.exists:
        agreements = agreements.join(cursors.read(), "job_id", "left")
        agreements = agreements.withColumn(
            "billed_through", F.greatest("billed_through", "cursor")
        )

    append_new(
        claims, build_due_claims(agreements, as_of.date()), ["job_id", "period_start"]
    )
    stored_claims = claims.read()
    append_new(
        warehouse.table("agreement_draft_invoices"),
        build_draft_invoices(stored_claims),
        ["invoice_id"],
    )
    upsert(
        cursors,
        stored_claims.groupBy("job_id").agg(F.max("period_end").alias("cursor")),
        ["job_id"],
    )
    return stored_claims.drop("currency_code", "line_items")
