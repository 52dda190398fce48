"""Immutable training data snapshots, so every price model can be traced to the rows it was trained on."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import percent_bucket
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import price_line_items, load_usable_lines
from tallyhouse.plans.pricing.vocabulary import vocabulary
from tallyhouse.session import configure_session
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table, Warehouse

TASK = "price"
TRAIN_BELOW, CALIBRATION_BELOW = 70, 85
_COMPLETION_MARKER = "_finished.json"


def is_in_split(*split_names: str) -> Column:
    return F.col("split").isin(*split_names)


def build_training_data(lines: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Build the features, target, slice and split for line items with a non-null state.

    The data is split by account. Accounts reuse their own prices, so a row-level split would cause data leakage.
    """
    month = F.month("invoice_date")
    bucket = F.col("bucket")
    month_angle = 2 * math.pi * month / 12
    slice_conditions = {"unseen": F.isnull("name_id"), "suppressed": F.col("suppress")}
    split_conditions = {
        "train": bucket < TRAIN_BELOW,
        "calibration": bucket < CALIBRATION_BELOW,
    }
    return (
        lines.filter(F.isnotnull("state"))
        .join(vocabulary_df, "name_norm", "left")
        .withColumn("bucket", percent_bucket("account_id"))
        .select(
            "invoice_id",
            "line_no",
            "account_id",
            "name_norm",
            "name_id",
            first_matching_label(slice_conditions, "shown").alias("slice"),
            "state",
            month.alias("month_no"),
            F.round(F.sin(month_angle), 9).alias("month_sin"),
            F.round(F.cos(month_angle), 9).alias("month_cos"),
            "unit_price",
            F.log("unit_price").alias("log_price"),
            first_matching_label(split_conditions, "test").alias("split"),
        )
    )


def get_current_training_data(export: Export, as_of: datetime) -> DataFrame:
    """Return the rows a new extract would contain, for evaluations that do not need a snapshot."""
    lines = stage(load_usable_lines(export, as_of).drop("client_address", "zip"))
    return build_training_data(lines, stage(vocabulary(lines)))


@dataclass(frozen=True)
class Extract:
    """A snapshot in ``datasets/price/<run_id>``, valid and immutable once its completion marker is written."""

    warehouse: Warehouse
    run_id: str

    def _path(self, name: str) -> StoragePath:
        return self.warehouse.root / "datasets" / TASK / self.run_id / name

    def _table(self, name: str) -> Table:
        return Table(self._path(name))

    @property
    def is_finished(self) -> bool:
        return self._path(_COMPLETION_MARKER).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table from the finished extract: ``vocabulary``, ``vocabulary_rows`` or ``all_rows``."""
        if not self.is_finished:
            raise FileNotFoundError(f"the price extract {self.run_id} is not finished")
        return self._table(name).read()

    def freeze(self, source_dir: str, as_of: datetime) -> "Extract":
        """Build and write the line items, vocabulary and training rows, unless this run is already finished."""
        spark = configure_session(self.warehouse.spark)
        if not self.is_finished:
            lines = price_line_items(spark, source_dir, self.warehouse.root.uri, as_of)
            vocabulary_df = self._table("vocabulary").replace(vocabulary(lines))
            dataset = self._table("all_rows").replace(
                build_training_data(lines, vocabulary_df)
            )
            self._table("vocabulary_rows").replace(
                dataset.filter(F.isnotnull("name_id"))
            )
            self._path(_COMPLETION_MARKER).write_json({"as_of": as_of})
        return self


def default_run_id(as_of: datetime) -> str:
    return f"{as_of:%Y%m%dT%H%M%S}"


def price_training_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Snapshot the price training tables under ``run_id`` (derived from ``as_of`` by default) and return all rows."""
    extract = Extract(Warehouse(spark, warehouse_dir), run_id or default_run_id(as_of))
    return extract.freeze(source_dir, as_of).read("all_rows")
