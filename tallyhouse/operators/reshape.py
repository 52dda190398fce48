"""Helpers for building and reshaping report DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of output names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as a report's fixed line items, entirely in the JVM."""
    return spark.range(1, numPartitions=1).select(stack_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
