"""Jobs that overwrite the typed source tables from an export.

Each job takes a snapshot ID, defaulting to the latest completed export, and reads its raw lines directly
to avoid leaving a landing copy. If there is no completed export, the stored table is left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.documents import collections
from tallyhouse.plans.documents.export import Export
from tallyhouse.sources.exports import parse_lines
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import run_concurrently

SAVED_ITEMS_TABLE = "src_saved_items"


def load_accounts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the typed table of non-deleted accounts."""
    return Export.open(spark, source_dir, warehouse_dir, snapshot_id).load(
        "src_accounts"
    )


def load_clients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the typed table of non-deleted clients, with their contact details and a join key for invoices."""
    return Export.open(spark, source_dir, warehouse_dir, snapshot_id).load(
        "src_clients"
    )


def load_invoices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the typed table of non-deleted invoices, partitioned by invoice month."""
    return (
        Export.open(spark, source_dir, warehouse_dir, snapshot_id)
        .load("src_invoices")
        .drop("items")
    )


def load_estimates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the typed table of non-deleted estimates, flagging those converted to invoices."""
    return Export.open(spark, source_dir, warehouse_dir, snapshot_id).load(
        "src_estimates"
    )


def load_account_identifiers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the table that maps each account to its platform user and device IDs."""
    return Export.open(spark, source_dir, warehouse_dir, snapshot_id).load(
        "src_account_identifiers"
    )


def load_master_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load master users with their platform links and owned accounts as nested columns."""
    master_users = Export.open(spark, source_dir, warehouse_dir, snapshot_id).load(
        "src_master_users"
    )
    return master_users.drop("snapshot_id", "member_of")


def _read_saved_item_lines(source_dir: str, export: Export) -> DataFrame:
    """Read the export's raw saved-item lines, which are delivered separately from the other collections."""
    lines = read_raw(export.warehouse.spark, source_dir, "saved_item_lines")
    export_lines = lines.filter(F.col("snapshot_id") == export.snapshot_id)
    return export_lines.withColumn("collection_name", F.lit(collections.SAVED_ITEMS))


def read_saved_items(source_dir: str, export: Export) -> DataFrame:
    """Return the same rows as ``load_saved_items`` without writing to the warehouse."""
    stored_df = export.stored(SAVED_ITEMS_TABLE)
    return (
        collections.parse_saved_items(_read_saved_item_lines(source_dir, export))
        if stored_df is None
        else stored_df
    )


def load_saved_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Load the typed table of every account's price list, and quarantine the rejected lines with their reason."""
    export = Export.open(spark, source_dir, warehouse_dir, snapshot_id)
    lines = _read_saved_item_lines(source_dir, export)
    rejected_lines = parse_lines(lines).filter(F.isnotnull("rejection")).drop("doc_id")
    items, _ = run_concurrently(
        spark,
        lambda: export.store(SAVED_ITEMS_TABLE, collections.parse_saved_items(lines)),
        lambda: export.store("quarantine_saved_item_lines", rejected_lines),
    )
    return items


def invoice_line_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Build the mart with one row per line item of each non-deleted invoice, without filtering or cleaning."""
    export = Export.open(spark, source_dir, warehouse_dir, snapshot_id)
    line_items = collections.line_items(export.itemised_invoices()).select(
        "invoice_id",
        "line_no",
        "account_id",
        "invoice_date",
        "item_name",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("item_gross"),
        "discount_type",
        "discount_value",
    )
    return export.store("mart_invoice_line_items", line_items, month_of="invoice_date")
