"""Schedule visits for recurring agreements."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import utc
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import month_start, week_start
from tallyhouse.plans.field_work.jobs import active_agreements
from tallyhouse.sources.warehouse import Warehouse

HORIZON = utc("2026-10-01")
_MINUTES_PER_DAY = 24 * 60


def _occurs_on(day: Column) -> Column:
    """Check whether ``day`` matches the recurrence rule. Monthly rules skip months that lack their ``month_day``."""
    start = F.col("start_date")
    frequency = F.col("freq")
    # Any null or out-of-range weekday invalidates the weekly rule.
    on_weekday = F.array_contains("weekdays", F.weekday(day) + 1) & F.forall(
        "weekdays", lambda x: x.between(1, 7)
    )
    on_month_day = F.dayofmonth(day) == F.col("month_day")
    periods_since_start = (
        F.when(frequency == "daily", F.datediff(day, start))
        .when(
            (frequency == "weekly") & on_weekday,
            F.floor(F.datediff(day, week_start(start)) / 7),
        )
        .when(
            (frequency == "monthly") & on_month_day,
            F.months_between(month_start(day), month_start(start)),
        )
    )
    return F.try_mod(periods_since_start, "step") == 0


def generate_occurrences(agreements: DataFrame, horizon: datetime) -> DataFrame:
    """Generate each agreement's visits after its ``planned_through``, up to and including ``horizon``.

    Visits keep their local wall-clock time. A time in a DST gap shifts forward by the length of the gap,
    and an ambiguous time in a DST overlap resolves to the first occurrence.
    """
    # A local date is at most one day away from the UTC date.
    first_day = F.greatest("start_date", F.date_sub(F.to_date("planned_through"), 1))
    last_day = F.least("end_date", F.lit(horizon.date() + timedelta(days=1)))
    minute = F.col("local_minute")
    is_valid = (
        F.isnotnull("start_date")
        & (F.col("step") >= 1)
        & minute.between(0, _MINUTES_PER_DAY - 1)
    )
    local_time = F.timestamp_add(
        "MINUTE", minute, F.col("local_date").cast("timestamp")
    )
    return (
        agreements.filter(is_valid & (first_day <= last_day))
        .withColumn("local_date", F.explode(F.sequence(first_day, last_day)))
        .filter(_occurs_on(F.col("local_date")))
        .withColumn("visit_time", F.to_utc_timestamp(local_time, F.col("time_zone")))
        .filter(
            ~is_true(F.col("visit_time") <= F.col("planned_through"))
            & (F.col("visit_time") <= horizon)
        )
        .select("job_id", "local_date", "account_id", "visit_time")
    )


def agreement_visit_generation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    horizon: datetime = HORIZON,
) -> DataFrame:
    """Append missing visits up to ``horizon`` to the visit plan, and return all planned visits.

    Visits and per-agreement cursors are two partitions of one table. A single commit appends the visits and
    overwrites the cursors, so no visit can be added twice.
    """
    agreements = active_agreements(spark, source_dir)
    plan = Warehouse(spark, warehouse_dir).table(
        "agreement_visit_plan", partition_by="entry", rebalance=False
    )
    new_cursors = agreements.select(
        "job_id", F.greatest("planned_through", F.lit(horizon)).alias("cursor")
    )
    if plan.exists:
        stored_cursors = plan.read(["cursor"]).select("job_id", "cursor")
        new_cursors = (
            new_cursors.unionByName(stored_cursors)
            .groupBy("job_id")
            .agg(F.max("cursor").alias("cursor"))
        )
        agreements = agreements.join(stored_cursors, "job_id", "left")
        agreements = agreements.withColumn(
            "planned_through", F.greatest("planned_through", "cursor")
        )

    visits = generate_occurrences(agreements, horizon)
    cursor_entries = new_cursors.withColumn("entry", F.lit("cursor"))
    entries = visits.withColumn("entry", F.lit("visit")).unionByName(
        cursor_entries, allowMissingColumns=True
    )
    plan.write(entries, replacing=["cursor"])
    return plan.read(["visit"]).select(*visits.columns)
