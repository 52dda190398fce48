"""Skew-resistant window functions that avoid sending all of a key's rows to one task.

Each takes ``slice_by``, an expression that is non-decreasing in ``order``, such as the hour of a timestamp.
Rows are partitioned by key and slice; only one or two rows per slice are combined across slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

type Aggregate = tuple[Callable[[str], Column], ColumnOrName]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    ``aggregates`` maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and its input.
    Each slice starts with a seed row that holds the aggregate of all preceding slices.
    """
    inputs = {name: as_column(value) for name, (_, value) in aggregates.items()}
    sliced_df = df.withColumns(inputs | {"_slice": slice_by, "_opening": F.lit(False)})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_slices_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_opening", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(~F.col("_opening"))
        .drop("_slice", "_opening")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_aggregates(
        df, keys, order, slice_by, {output_col: (F.sum, F.lit(1).cast("bigint"))}
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
    columns: list[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, or null for the first row of each key."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    current = F.struct(*columns)
    lagged_df = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": F.lag(current).over(slice_window),
            "_followed": F.lead(F.lit(True)).over(slice_window),
        }
    )
    # Move each slice's first and last rows into a shared null slice, where a second lag links each
    # first row to the last row of the preceding slice.
    is_interior = F.isnotnull("previous") & F.isnotnull("_followed")
    return (
        lagged_df.withColumn("_slice", F.when(is_interior, F.col("_slice")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(slice_window))
        )
        .drop("_slice", "_followed")
    )
