"""Overdue payment notifications for accounts, issued once per invoice."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, MONTH_FIRST_DAY, start_of_day
from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import add_days
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.invoices.current import is_unpaid
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

PUSH_ID = "overdue_invoice"
LAST_RUN = AS_OF.date()


def find_first_overdue_dates(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the first midnight run from ``first_day`` through ``last_day`` at which each invoice was overdue.

    Versions are scanned once, not once per day: each is valid from the first run that sees it until a run sees a
    higher version. Deduplicating to the highest version per day limits each invoice's window to one row per day.
    """

    def get_next_run_date(timestamp: ColumnOrName) -> Column:
        return F.greatest(F.date_add(F.to_date(timestamp), 1), F.lit(first_day))

    due_at = add_days("invoice_date", "due_days")
    is_past_due = (
        is_unpaid() & ~is_true("is_deleted") & (due_at < start_of_day(last_day))
    )
    visible_versions = versions.filter(
        F.col("modified_time") < start_of_day(last_day)
    ).select(
        "invoice_id",
        "account_id",
        "version_no",
        get_next_run_date("modified_time").alias("seen_on"),
        F.when(
            is_past_due, get_next_run_date(F.greatest("modified_time", due_at))
        ).alias("notified_on"),
    )
    newer_versions_window = (
        Window.partitionBy("invoice_id")
        .orderBy(F.desc("version_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overdue_versions = (
        first_per_key(
            visible_versions, ["invoice_id", "seen_on"], [F.desc("version_no")]
        )
        .withColumn("replaced_on", F.min("seen_on").over(newer_versions_window))
        .filter(
            F.isnotnull("notified_on")
            & ~is_true(F.col("replaced_on") <= F.col("notified_on"))
        )
    )
    notices = first_per_key(overdue_versions, ["invoice_id"], ["notified_on"])
    return notices.select(
        "invoice_id",
        "account_id",
        "notified_on",
        "version_no",
        F.lit(PUSH_ID).alias("push_id"),
    )


def overdue_invoice_notices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = MONTH_FIRST_DAY,
    last_day: date = LAST_RUN,
) -> DataFrame:
    """Update the outbox of overdue notices through the ``last_day`` run and return it.

    Missed days are backfilled in one pass, starting at ``first_day`` for a new outbox. Writes are append-only and
    idempotent: each invoice gets at most one notice, regardless of later changes or reruns.
    """
    versions = read_raw(spark, source_dir, "invoice_versions")
    outbox = Warehouse(spark, warehouse_dir).table("outbox_overdue_notices")
    one_day = timedelta(days=1)
    resume_date = (
        date.fromisoformat(outbox.state["day"]) + one_day
        if "day" in outbox.state
        else first_day
    )
    for start, end in ((resume_date, last_day - one_day), (last_day, last_day)):
        if start <= end:
            notices = find_first_overdue_dates(versions, start, end)
            outbox.create_if_absent(notices.schema).compact()
            outbox.write(
                notices.join(outbox.read(), "invoice_id", "left_anti"),
                state={"day": end.isoformat()},
            )
    return outbox.read()
