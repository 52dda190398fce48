"""Vocabulary of item names used by enough accounts to yield meaningful price statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import load_usable_lines
from tallyhouse.sources.delimited import write_json_lines
from tallyhouse.sources.scratch import stage

MINIMUM_LINES = 30
MINIMUM_ACCOUNTS = 10

# Maximum ratio of interquartile range to median. Above this, a price suggestion would be misleading.
MAX_SPREAD = 2


def vocabulary(lines: DataFrame) -> DataFrame:
    """Return frequent item names with their price quartiles and IDs in name order. Reads ``lines`` twice."""
    frequent_names = stage(
        lines.groupBy("name_norm")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .filter(
            (F.col("lines") >= MINIMUM_LINES) & (F.col("accounts") >= MINIMUM_ACCOUNTS)
        )
    )
    quartiles = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}
    prices = exact_quantiles(
        lines.join(frequent_names, "name_norm", "left_semi"),
        ["name_norm"],
        "unit_price",
        quartiles,
    )
    return (
        with_row_number(
            frequent_names, [], ["name_norm"], F.substring("name_norm", 1, 2), "name_id"
        )
        .join(prices, "name_norm")
        .select("name_norm", "name_id", "lines", "accounts", *quartiles)
        .withColumn("rel_iqr", (F.col("p75") - F.col("p25")) / F.col("median_price"))
        .withColumn("suppress", F.col("rel_iqr") > MAX_SPREAD)
    )


def price_name_vocabulary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the vocabulary, flag names with too wide a price spread, and export it as JSON for the apps."""
    export = Export.open(spark, source_dir, warehouse_dir)
    lines = stage(
        load_usable_lines(export, as_of).select("account_id", "name_norm", "unit_price")
    )
    names = export.store("dim_price_names", vocabulary(lines))
    export.warehouse.deliver(
        "price_vocabulary", lambda path: write_json_lines(names, path)
    )
    return names
