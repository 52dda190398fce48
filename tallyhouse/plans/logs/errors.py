"""Error analysis: impact by fingerprint, first error per trace, and surrounding account activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import message_template
from tallyhouse.functions.times import (
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    elapsed,
    time_bucket,
)
from tallyhouse.operators.joins import join_dimension, asof_join
from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.picks import collect_ordered_list
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

CONTEXT_WINDOW = timedelta(minutes=30)


def is_error() -> Column:
    return F.col("severity") == "ERROR"


def is_success() -> Column:
    return F.col("status_code").between(200, 299)


def error_signature() -> Column:
    """Identify an error by tracker issue ID, falling back to error type and top frame, then to message template."""
    return F.coalesce(
        F.concat(F.lit("issue:"), "issue_id"),
        F.concat(F.lit("frame:"), "error_type", F.lit("@"), "top_frame"),
        F.concat(F.lit("text:"), message_template("message")),
    )


def error_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group errors by fingerprint and day, showing whether each affects many accounts or one account repeatedly."""
    return (
        read_raw(spark, source_dir, "request_logs")
        .filter(is_error())
        .select("log_id", "ts", "account_id", error_signature().alias("signature"))
        .distinct()
        .groupBy("signature", F.to_date("ts").alias("log_day"), "account_id")
        .agg(F.count("*").alias("hits"), F.min("ts").alias("first_seen"))
        .groupBy(F.sha2("signature", 256).alias("fingerprint"), "log_day", "signature")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("account_id").alias("accounts"),
            F.max(F.when(F.isnull("account_id"), 0).otherwise(F.col("hits"))).alias(
                "top_account_hits"
            ),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn(
            "first_seen", F.min("first_seen").over(Window.partitionBy("signature"))
        )
    )


def failed_trace_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each failed trace across containers, including its first error and the preceding log message."""
    logs = read_raw(spark, source_dir, "request_logs").filter(F.isnotnull("trace_id"))
    logs = logs.select(
        "trace_id", "ts", "log_id", "container", "severity", "account_id", "message"
    )
    sort_key = F.struct("ts", "log_id").alias("place")
    first_errors = (
        logs.filter(is_error())
        .groupBy("trace_id")
        .agg(F.min(F.struct(sort_key, "container")).alias("failure"))
    )

    precedes_first_error = F.isnotnull("message") & (sort_key < F.col("failure.place"))
    aggregates = {
        "log_rows": (F.sum, F.lit(1)),
        "errors": (F.sum, is_error().cast("int")),
        "first": (F.min, sort_key),
        "last": (F.max, F.col("ts")),
        "identified": (
            F.min,
            F.when(F.isnotnull("account_id"), F.struct(sort_key, "account_id")),
        ),
        "preceding": (
            F.max,
            F.when(precedes_first_error, F.struct(sort_key, "message")),
        ),
    }
    return (
        join_dimension(logs, first_errors, "trace_id", "inner")
        .distinct()
        .groupBy("trace_id", "failure", "container")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .groupBy("trace_id", "failure")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
            collect_ordered_list("container", "first").alias("containers"),
        )
        .select(
            "trace_id",
            "log_rows",
            "errors",
            "containers",
            elapsed("first.ts", "last", MILLISECOND).alias("span_ms"),
            "identified.account_id",
            F.col("failure.place.log_id").alias("first_error_id"),
            F.col("failure.container").alias("first_error_container"),
            F.col("preceding.message").alias("preceding_message"),
        )
    )


def _count_surrounding_logs(logs: DataFrame, radius: timedelta) -> DataFrame:
    """Count the account's log rows within ``radius`` of each error, without a range self-join.

    Running totals per account are sampled at three boundaries per error: just before the window start, just
    before the error timestamp, and just after the window end. The counts are the differences between samples.
    """
    entries = logs.select(
        "account_id",
        F.col("ts").alias("moment"),
        F.lit(1).alias("rows"),
        is_error().cast("int").alias("errors"),
        F.when(F.isnotnull("route"), F.struct("ts", "log_id", "route")).alias(
            "request"
        ),
    )
    boundaries = {
        "opening": F.col("ts") - radius,
        "error": F.col("ts"),
        "closing": F.col("ts") + (radius + MICROSECOND),
    }
    boundary_rows = logs.filter(is_error()).select(
        "log_id",
        "account_id",
        "ts",
        stack_rows({"reading": name, "moment": ts} for name, ts in boundaries.items()),
    )
    running_totals = with_running_aggregates(
        entries.unionByName(boundary_rows, allowMissingColumns=True),
        keys=["account_id"],
        order=["moment", F.isnull("reading")],
        slice_by=time_bucket("moment", MINUTE),
        aggregates={
            "rows": (F.sum, "rows"),
            "errors": (F.sum, "errors"),
            "request": (F.max, "request"),
        },
    )

    def value_at(boundary: str, column: str) -> Column:
        return F.max(F.when(F.col("reading") == boundary, F.col(column)))

    last_request = value_at("error", "request")
    return (
        running_totals.filter(F.isnotnull("reading"))
        .fillna(0, ["rows", "errors"])
        .groupBy("log_id", "account_id", "ts")
        .agg(
            (value_at("error", "rows") - value_at("opening", "rows")).alias(
                "rows_before"
            ),
            (value_at("closing", "rows") - value_at("error", "rows") - 1).alias(
                "rows_after"
            ),
            (value_at("closing", "errors") - value_at("opening", "errors") - 1).alias(
                "other_errors"
            ),
            F.when(
                last_request["ts"] >= F.col("ts") - radius, last_request["route"]
            ).alias("previous_route"),
        )
    )


def error_neighbourhood(
    spark: SparkSession, source_dir: str, radius: timedelta = CONTEXT_WINDOW
) -> DataFrame:
    """Summarise account activity within ``radius`` of each error, including when the route next succeeded."""
    logs = read_raw(spark, source_dir, "request_logs").filter(F.isnotnull("account_id"))
    affected_logs = join_dimension(
        logs,
        logs.filter(is_error()).select("account_id").distinct(),
        "account_id",
        "left_semi",
    )
    logs = stage(
        affected_logs.select(
            "log_id", "account_id", "ts", "severity", "route", "status_code"
        ).distinct()
    )

    requests = logs.filter(F.isnotnull("route"))
    successes = {"recovered_at": requests.filter(is_success())}
    with_next_success = asof_join(
        requests.filter(is_error()),
        successes,
        ["account_id", "route"],
        "ts",
        "after",
        MINUTE,
    )
    recoveries = with_next_success.filter(
        F.col("recovered_at") <= F.col("ts") + radius
    ).select("log_id", "recovered_at")
    return _count_surrounding_logs(logs, radius).join(recoveries, "log_id", "left")
