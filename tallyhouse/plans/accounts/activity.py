"""Monthly invoicing trends and anomaly detection, relative to each account's own history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.logic import first_matching_label, safe_divide
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.times import (
    MICROSECOND,
    month_start,
    month_starts,
    in_time_range,
)
from tallyhouse.plans.invoices.current import read_live_invoices
from tallyhouse.plans.invoices.reports import HISTORY_START

HISTORY_MONTHS, MINIMUM_HISTORY_MONTHS = 6, 4
ANOMALY_MAD_THRESHOLD = 3

# Enough precision and scale to represent the median absolute deviation of two-decimal amounts exactly.
_DECIMAL_TYPE = "decimal(31,4)"


def _median(sorted_array: str) -> Column:
    size = F.array_size(sorted_array)
    lower = F.get(sorted_array, F.shiftright(size - 1, 1))
    upper = F.get(sorted_array, F.shiftright(size, 1))
    return ((lower + upper) / 2).cast(_DECIMAL_TYPE)


def _with_anomaly_flag(
    monthly_series: DataFrame, value_col: str, flag_col: str
) -> DataFrame:
    """Flag outliers relative to the preceding months' median, using the median absolute deviation (MAD)."""
    history_window = (
        Window.partitionBy("account_id")
        .orderBy("month_start")
        .rowsBetween(-HISTORY_MONTHS, -1)
    )

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - F.col("centre"))

    is_anomaly = abs_deviation(F.col(value_col)) > ANOMALY_MAD_THRESHOLD * _median(
        "distances"
    )
    return (
        monthly_series.withColumn(
            "history", F.sort_array(F.collect_list(value_col).over(history_window))
        )
        .withColumn("centre", _median("history"))
        .withColumn("distances", F.sort_array(F.transform("history", abs_deviation)))
        .withColumn(
            flag_col,
            F.when(F.array_size("history") >= MINIMUM_HISTORY_MONTHS, is_anomaly),
        )
        .drop("history", "centre", "distances")
    )


def build_monthly_series(
    invoices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each account's monthly invoice count and amount from its first active month, filling gaps with zeros."""
    monthly_totals = (
        invoices.filter(in_time_range("invoice_date", start, end))
        .groupBy("account_id", month_start("invoice_date").alias("month"))
        .agg(F.count("*").alias("invoices"), total("total_amount").alias("amount"))
    )
    next_active_month = F.lead("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    has_invoices = F.col("month_start") == F.col("month")
    return (
        monthly_totals.withColumn(
            "until",
            F.coalesce(
                F.add_months(next_active_month, -1),
                month_start(F.lit(end - MICROSECOND)),
            ),
        )
        .withColumn(
            "month_start", F.explode(month_starts(F.col("month"), F.col("until")))
        )
        .select(
            "account_id",
            "month_start",
            F.when(has_invoices, F.col("invoices")).otherwise(0).alias("invoices"),
            F.when(has_invoices, F.col("amount"))
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("amount"),
        )
    )


def account_activity_monitor(
    spark: SparkSession,
    source_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each account's monthly invoice growth, red/amber/green health status and anomaly flags."""
    current = F.col("invoices")
    previous = F.lag("invoices").over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    health = first_matching_label(
        {
            "red": (current == 0) | (2 * current < previous),
            "amber": 10 * current < 9 * previous,
        },
        "green",
    )
    monthly_series = build_monthly_series(
        read_live_invoices(spark, source_dir, warehouse_dir), start, end
    ).withColumns(
        {
            "growth": safe_divide(current, previous) - 1,
            "health": F.when(previous.isNotNull(), health),
        }
    )
    return _with_anomaly_flag(
        _with_anomaly_flag(monthly_series, "invoices", "count_anomaly"),
        "amount",
        "amount_anomaly",
    )
