"""Success and failure metrics for worker invitations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import safe_divide
from tallyhouse.operators.picks import most_frequent_per_key
from tallyhouse.plans.logs.errors import is_success
from tallyhouse.sources.raw import read_raw

INVITATION_ROUTES = "/api/invitations"

# Error codes that only mean the worker has already joined.
HARMLESS_ERRORS = [
    "user_already_in_tenant",
    "invitation_token_already_accepted",
    "magic_link_used",
]


def invite_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report outcomes per invitation endpoint by attempt and by distinct worker, since retries inflate attempts."""
    attempts = (
        read_raw(spark, source_dir, "request_logs")
        .filter(
            (F.col("http_method") == "POST")
            & F.col("route").startswith(INVITATION_ROUTES)
        )
        .filter(F.isnotnull("status_code"))
        .select("log_id", "route", "status_code", "error_code", "master_user_id")
        .distinct()
    )
    status = F.col("status_code")
    is_failure = ~is_success()
    count_conditions = {
        "attempts": F.lit(True),
        "status_2xx": is_success(),
        "status_400": status == 400,
        "status_403": status == 403,
        "status_other": is_failure & ~status.isin(400, 403),
        "harmless": is_failure & F.col("error_code").isin(HARMLESS_ERRORS),
    }
    has_user_id = F.isnotnull("master_user_id")
    has_succeeded = F.col("status_2xx") > 0
    route_stats = (
        attempts.groupBy("route", "master_user_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("route")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count_if(has_user_id).alias("workers"),
            F.count_if(has_user_id & has_succeeded).alias("workers_succeeded"),
            F.count_if(has_user_id & ~has_succeeded & (F.col("harmless") == 0)).alias(
                "workers_failed"
            ),
        )
    )
    top_errors = most_frequent_per_key(
        attempts.filter(is_failure), ["route"], "error_code", 1
    )
    return route_stats.join(top_errors, "route", "left").select(
        *route_stats.columns,
        F.col("error_code").alias("top_error"),
        safe_divide("count", F.col("attempts") - F.col("status_2xx")).alias(
            "top_error_share"
        ),
    )
