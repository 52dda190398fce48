"""Filter and enrich the invoice lines used to train price models."""

from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, utc
from tallyhouse.functions.addresses import last_state_code, state_before_zip, zip_code
from tallyhouse.functions.ids import normalize_guid
from tallyhouse.functions.logic import first_matching_label, safe_divide
from tallyhouse.functions.text import has_content, normalised
from tallyhouse.functions.times import in_time_range
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.documents.collections import line_items
from tallyhouse.plans.documents.export import Export

# Invoice dates outside this range are data entry errors.
EARLIEST_DATE = utc("2018-01-01")
POSTDATING_TOLERANCE = timedelta(days=30)

PRICE_LINES_TABLE = "src_price_line_items"
NAME_FREQUENCIES = (10, 100, 1000)
_CLIENT_KEY = ["account_id", "client_key"]


def get_client_locations(clients: DataFrame) -> DataFrame:
    """Return each client's first non-blank address, state and ZIP code. Tier 1 states are more reliable than tier 2."""
    address = F.get(F.filter("info.address", has_content), 0).alias("client_address")
    return (
        first_per_key(
            clients.select(*_CLIENT_KEY, "client_doc_id", address),
            _CLIENT_KEY,
            ["client_doc_id"],
        )
        .withColumn("sure_state", state_before_zip("client_address"))
        .withColumn(
            "state", F.coalesce("sure_state", last_state_code("client_address"))
        )
        .select(
            *_CLIENT_KEY,
            "client_address",
            "state",
            first_matching_label(
                {1: F.isnotnull("sure_state"), 2: F.isnotnull("state")}
            ).alias("state_tier"),
            zip_code("client_address").alias("zip"),
        )
    )


def get_lines_with_location(export: Export) -> DataFrame:
    """Return all invoice lines with their client's location, joined once per invoice rather than per line."""
    invoices = export.itemised_invoices().withColumn(
        "client_key", normalize_guid("client_id")
    )
    # Force a sort-merge join to avoid a broadcast: both sides grow with the export, and Spark underestimates
    # the size of their long ids.
    enriched_invoices = join_dimension(
        invoices, get_client_locations(export.clients()).hint("merge"), _CLIENT_KEY
    )
    return line_items(enriched_invoices).withColumn(
        "name_norm", normalised("item_name")
    )


def price_filters(as_of: datetime) -> dict[str, Column]:
    """Return the predicates a usable line must satisfy, in the order the coverage funnel applies them."""
    return {
        "named": F.isnotnull("name_norm"),
        "priced": F.col("unit_price") > 0,
        "has_client": F.isnotnull("client_id"),
        "has_address": F.isnotnull("client_address"),
        "sane_date": in_time_range(
            "invoice_date", EARLIEST_DATE, as_of + POSTDATING_TOLERANCE
        ),
        "usd": F.col("currency_code") == "USD",
    }


def _filter_lines(export: Export, as_of: datetime) -> DataFrame:
    usable_lines = get_lines_with_location(export).filter(
        reduce(and_, price_filters(as_of).values())
    )
    return usable_lines.select(
        "invoice_id",
        "line_no",
        "account_id",
        "invoice_date",
        "name_norm",
        "unit_price",
        "client_address",
        "state",
        "state_tier",
        "zip",
    )


def load_usable_lines(export: Export, as_of: datetime) -> DataFrame:
    """Return the lines that pass all filters, reading from the stored table if it is up to date."""
    stored_lines = export.stored(PRICE_LINES_TABLE, as_of=as_of.isoformat())
    return _filter_lines(export, as_of) if stored_lines is None else stored_lines


def price_line_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the cleaned price source table: USD lines with their client's address, state and ZIP code."""
    export = Export.open(spark, source_dir, warehouse_dir)
    return export.store(
        PRICE_LINES_TABLE,
        _filter_lines(export, as_of),
        month_of="invoice_date",
        as_of=as_of.isoformat(),
    )


def price_coverage_funnel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the lines and names remaining after each filter and name frequency threshold, in a single pass."""
    filters = (
        {"all": F.lit(True)}
        | price_filters(as_of)
        | {"has_state": F.isnotnull("state")}
    )
    cumulative_filters = zip(filters, accumulate(filters.values(), and_), strict=True)
    frequent_name_counts = {
        f"name_{min_count}": F.when(
            F.col("has_state") >= min_count, F.col("has_state")
        ).otherwise(0)
        for min_count in NAME_FREQUENCIES
    }
    steps = [*filters, *frequent_name_counts]
    totals = (
        get_lines_with_location(Export.open(spark, source_dir, warehouse_dir))
        .groupBy("name_norm")
        .agg(
            *(
                F.count_if(condition).alias(step)
                for step, condition in cumulative_filters
            )
        )
        .withColumns(frequent_name_counts)
        .agg(
            *(F.zeroifnull(F.sum(step)).alias(f"{step}_lines") for step in steps),
            *(
                F.count_if(F.isnotnull("name_norm") & (F.col(step) > 0)).alias(
                    f"{step}_names"
                )
                for step in steps
            ),
        )
    )
    step_rows = stack_rows(
        {
            "step_no": step_no,
            "step": step,
            "lines": F.col(f"{step}_lines"),
            "names": F.col(f"{step}_names"),
        }
        for step_no, step in enumerate(steps, start=1)
    )
    funnel = totals.select(step_rows, "priced_lines")
    return funnel.withColumn(
        "percent", 100 * safe_divide("lines", "priced_lines")
    ).drop("priced_lines")
