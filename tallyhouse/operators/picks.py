"""Top-N selection, deduplication and ordered aggregates per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark pushes a rank limit of up to 1,000 into each map task (a partial ``WindowGroupLimit``),
    so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Tied rows must be interchangeable."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def most_frequent_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Return each key's most frequent non-null values with ``count`` and ``rank``. Ties go to the smaller value."""
    counts_df = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    return top_per_key(counts_df, keys, [F.desc("count"), value_col], limit)


def _sortable_struct(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    sort_keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order)]
    return F.when(
        F.isnotnull(value), F.struct(*sort_keys, as_column(value).alias("value"))
    )


def latest(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null value by ``order``. Ties go to the largest value."""
    return F.max(_sortable_struct(value, order))["value"]


def first_non_null(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Aggregate function: return the first non-null value by ``order``. Ties go to the smallest value."""
    return F.min(_sortable_struct(value, order))["value"]


def collect_ordered_list(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Aggregate function: collect non-null values into an array sorted by ``order``. Use only on bounded groups."""
    return F.sort_array(F.collect_list(_sortable_struct(value, order)))["value"]
