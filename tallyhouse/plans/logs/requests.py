"""Filters that select requests from service logs. All support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBE_ROUTES = ["/health", "/", ""]


def is_probe() -> Column:
    """Return whether a request is a health check."""
    return F.coalesce("route", F.lit("")).isin(PROBE_ROUTES)


def filter_api_requests(logs: DataFrame) -> DataFrame:
    """Return log rows that record a response from an API service."""
    requests = logs.filter(
        F.isnotnull("status_code") & F.col("container").endswith("-api")
    )
    return requests.select(
        "log_id", "ts", "container", "route", "status_code", "elapsed_ms"
    )


def filter_timed_requests(logs: DataFrame) -> DataFrame:
    """Return API requests with a finite duration, excluding health checks."""
    return filter_api_requests(
        logs.filter(~is_probe() & (F.abs("elapsed_ms") < float("inf")))
    )
