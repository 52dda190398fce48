"""Select the export snapshot for a run and access its typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_label
from tallyhouse.plans.documents import collections
from tallyhouse.sources.exports import choose_export
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

# Maps each typed table to its parser and the date column used for monthly partitioning, if any.
TYPED_TABLES = {
    "src_accounts": (collections.accounts, None),
    "src_account_identifiers": (collections.identifiers, None),
    "src_clients": (collections.clients, None),
    "src_estimates": (collections.estimates, "estimate_date"),
    "src_invoices": (collections.invoices, "invoice_date"),
    "src_master_users": (collections.master_users, None),
}


@dataclass(frozen=True)
class Export:
    """The raw lines of one export and the warehouse that stores the tables built from it.

    Completed exports are immutable, so a typed table already loaded from the same export is reused.
    Otherwise every call reparses the raw lines: stage any result that a query reads more than once. If there is
    no completed export, ``snapshot_id`` is None and all tables are empty.
    """

    lines: DataFrame
    snapshot_id: str | None
    warehouse: Warehouse

    @classmethod
    def choose(
        cls, lines: DataFrame, warehouse: Warehouse, snapshot_id: str | None = None
    ) -> "Export":
        """Select the export with ``snapshot_id`` from ``lines``, defaulting to the latest completed one."""
        selected_id = choose_export(lines, snapshot_id)
        return cls(
            lines.filter(F.col("snapshot_id") == selected_id), selected_id, warehouse
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        snapshot_id: str | None = None,
    ) -> "Export":
        return cls.choose(
            read_raw(spark, source_dir, "snapshot_lines"),
            Warehouse(spark, warehouse_dir),
            snapshot_id,
        )

    def store(
        self,
        name: str,
        rows: DataFrame,
        month_of: str | None = None,
        **build_settings: str
    ) -> DataFrame:
        """Overwrite a table with rows built from this export. If there is no export, leave the table unchanged."""
        if month_of:
            table = self.warehouse.table(
                name, partition_by="month", cluster_by=["account_id"]
            )
            rows = rows.withColumn("month", month_label(month_of))
        else:
            table = self.warehouse.table(name)
        if self.snapshot_id is not None:
            table.replace(rows, {"snapshot_id": self.snapshot_id} | build_settings)
        return table.create_if_absent(rows.schema).read().drop("month")

    def stored(self, name: str, **build_settings: str) -> DataFrame | None:
        """Return the stored table if it was built from this export with the same settings, otherwise None."""
        table = self.warehouse.table(name)
        is_current = (
            table.state.items()
            >= ({"snapshot_id": self.snapshot_id} | build_settings).items()
        )
        return table.read().drop("month") if is_current else None

    def load(self, name: str) -> DataFrame:
        """Parse one of the ``TYPED_TABLES`` from the raw lines and write it to the warehouse."""
        parse, month_of = TYPED_TABLES[name]
        rows = parse(self.lines)
        if parse is collections.estimates:
            rows = collections.mark_converted(rows, self.invoices())
        return self.store(name, rows, month_of)

    def _typed(self, name: str) -> DataFrame:
        stored_df, (parse, _) = self.stored(name), TYPED_TABLES[name]
        return parse(self.lines) if stored_df is None else stored_df

    def accounts(self) -> DataFrame:
        return self._typed("src_accounts")

    def customer_accounts(self) -> DataFrame:
        """Return non-deleted accounts, excluding technical accounts."""
        return self.accounts().filter(~F.col("is_technical"))

    def identifiers(self) -> DataFrame:
        return self._typed("src_account_identifiers")

    def clients(self) -> DataFrame:
        return self._typed("src_clients")

    def estimates(self) -> DataFrame:
        return self._typed("src_estimates").drop("converted")

    def invoices(self) -> DataFrame:
        return self.itemised_invoices().drop("items")

    def itemised_invoices(self) -> DataFrame:
        return self._typed("src_invoices")

    def masters(self) -> DataFrame:
        return self._typed("src_master_users").drop("snapshot_id")
