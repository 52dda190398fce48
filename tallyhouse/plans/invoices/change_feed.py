"""Paginated change feed that an account's devices use to sync its invoices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import utc
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.times import HOUR, time_bucket
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.invoices.current import get_latest_versions
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

FEED_START = utc("2025-07-01")
_FEED_ORDER = ["modified_time", "invoice_id"]
_PAGE_KEY = ["account_id", "page_no"]


def paginate(changes: DataFrame, page_size: int) -> DataFrame:
    """Split each account's changes into pages. Deleted invoices become tombstones with null status and amount."""
    change_counts = changes.groupBy("account_id").agg(F.count("*").alias("changes"))
    numbered = with_row_number(
        changes,
        ["account_id"],
        _FEED_ORDER,
        time_bucket("modified_time", HOUR),
        "number",
    )
    page_no = F.ceil(F.col("number") / page_size)
    is_active = ~is_true("is_deleted")
    return join_dimension(numbered, change_counts, "account_id").select(
        "account_id",
        page_no.alias("page_no"),
        ((F.col("number") - 1) % page_size + 1).cast("int").alias("position"),
        F.concat_ws("|", "account_id", "invoice_id").alias("item_id"),
        "modified_time",
        F.when(is_active, "updated").otherwise("deleted").alias("change"),
        F.when(is_active, F.col("status")).alias("status"),
        F.when(is_active, F.col("total_amount")).alias("total_amount"),
        (page_no * page_size < F.col("changes")).alias("has_more"),
    )


def invoice_change_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = FEED_START,
    page_size: int = 100,
) -> DataFrame:
    """Write every account's pages of changes since its cursor, or since ``start``, and advance the cursors.

    A cursor is a ``(modified_time, invoice_id)`` pair, so timestamp ties are neither skipped nor duplicated.
    Pages are written to one partition per run before the cursors advance; a retry overwrites an interrupted run's pages.
    """
    invoices = get_latest_versions(read_raw(spark, source_dir, "invoice_versions"))
    invoices = invoices.filter(F.col("modified_time") >= start).select(
        "account_id", *_FEED_ORDER, "is_deleted", "status", "total_amount"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    feed_position = F.struct(*_FEED_ORDER)
    cursors = warehouse.table("invoice_feed_cursors")
    cursors.create_if_absent(
        invoices.select("account_id", feed_position.alias("cursor")).schema
    )

    pending = invoices.join(cursors.read(), "account_id", "left").filter(
        ~is_true(feed_position <= F.col("cursor"))
    )
    changes = stage(pending.drop("cursor"))
    run_no = str(cursors.version)
    pages = warehouse.table(
        "invoice_feed_pages",
        "run_no",
        cluster_by=[*_PAGE_KEY, "position"],
        rebalance=False,
    )
    paginated_changes = paginate(changes, page_size).repartition(*_PAGE_KEY)
    pages.write(
        paginated_changes.withColumn("run_no", F.lit(run_no)), replacing=[run_no]
    )
    upsert(
        cursors,
        changes.groupBy("account_id").agg(F.max(feed_position).alias("cursor")),
        ["account_id"],
    )
    return pages.read([run_no]).drop("run_no")
