"""CSV export of invoice statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, array_sum
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.invoices.current import is_paid, read_live_invoices, with_currency
from tallyhouse.sources.delimited import read_csv, write_csv
from tallyhouse.sources.warehouse import Warehouse


def build_statement_rows(invoices: DataFrame) -> DataFrame:
    """Build rows for the income statement (``all_clients``, paid invoices) and per-client statements (any status)."""
    scopes = F.array(
        F.when(is_paid(), "all_clients"), F.when(F.isnotnull("client_id"), "per_client")
    )
    amount_due = F.when(is_paid(), 0).otherwise(
        F.col("total_amount") - F.col("received")
    )
    return (
        invoices.withColumn("received", array_sum("received_payments"))
        .select(
            F.explode(scopes).alias("scope"),
            "invoice_id",
            "account_id",
            "client_id",
            "invoice_date",
            "status",
            "currency",
            "total_amount",
            "received",
            amount_due.cast(TOTAL_TYPE).alias("total_due"),
        )
        .filter(F.isnotnull("scope"))
    )


def invoice_csv_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all accounts' statements as CSV partitioned by scope, and return the rows read back from the files."""
    export = Export.open(spark, source_dir, warehouse_dir)
    statements = build_statement_rows(
        with_currency(read_live_invoices(spark, source_dir, warehouse_dir), export)
    )
    sorted_statements = statements.orderBy(
        "scope", "account_id", "invoice_date", "invoice_id"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    path = warehouse.deliver(
        "invoice_statements",
        lambda path: write_csv(sorted_statements, path, folder_per="scope"),
    )
    return read_csv(spark, path, statements.schema).select(*statements.columns)
