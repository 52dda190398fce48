"""Enforce retention on date-partitioned tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import configure_session
from tallyhouse.sources.retention import GRACE_PERIOD, RETENTION_DAYS, apply_retention
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Table, Warehouse

DAY_TABLES = ("src_product_events", "src_ad_observations")


def _count_rows_per_day(df: DataFrame, table: Table, count_col: str) -> DataFrame:
    by_day = df.groupBy(
        F.lit(table.folder.name).alias("table_name"),
        F.col(table.partition_by).alias("partition_day"),
    )
    return by_day.agg(F.count("*").alias(count_col))


def retention_sweep(
    spark: SparkSession,
    warehouse_dir: str,
    tables: Sequence[str] = DAY_TABLES,
    sweep_days: Sequence[date] = (AS_OF.date(),),
    retention_days: int = RETENTION_DAYS,
    grace_days: int = GRACE_PERIOD.days,
) -> DataFrame:
    """Apply retention for each date in ``sweep_days``, and return one audit row per original partition.

    ``rows_on_disk`` counts the rows in all remaining files, including unreferenced ones. Each sweep reports the
    files and bytes it freed, and the directories from earlier runs that are due for storage lifecycle cleanup.
    """
    warehouse = Warehouse(configure_session(spark), warehouse_dir)
    targets = {name: warehouse.table(name) for name in tables}
    counts_before = stage(
        union_all(
            _count_rows_per_day(table.read(), table, "rows_loaded")
            for table in targets.values()
        )
    )

    dropped_partitions = []
    for run_date in sorted(sweep_days):
        results = {
            name: apply_retention(
                targets[name], run_date, retention_days, timedelta(days=grace_days)
            )
            for name in tables
        }
        warehouse.report("retention_sweep", {"day": run_date} | results)
        dropped_partitions += [
            (name, day, run_date)
            for name, result in results.items()
            for day in result["dropped"]
        ]

    dropped_df = spark.createDataFrame(
        dropped_partitions, "table_name string, partition_day string, dropped_on date"
    )
    counts_after = union_all(
        _count_rows_per_day(table.read_all_files(), table, "rows_on_disk")
        for table in targets.values()
    )
    join_keys = ["table_name", "partition_day"]
    dropped_df = dropped_df.withColumn("partition_day", F.to_date("partition_day"))
    return (
        counts_before.join(dropped_df, join_keys, "left")
        .join(counts_after, join_keys, "left")
        .fillna({"rows_on_disk": 0})
    )
