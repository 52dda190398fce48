"""Exact quantiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _log_bin(value: Column, resolution: int) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. At resolution 512, bins are about 0.2% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 1e6) * resolution)


def _narrow_to_target_bins(
    counts_df: DataFrame, positions: Iterable[Column], resolution: int
) -> DataFrame:
    """Keep only the values in the histogram bins that contain the target positions.

    Adds ``_below`` (the cumulative count before the bin) and ``_last`` (the group's last position).
    Can be reapplied to its own output at a higher resolution to narrow it further.
    """
    is_first_pass = "_band" not in counts_df.columns
    parent_keys = ["_group"] if is_first_pass else ["_group", "_below", "_last"]
    window = Window.partitionBy(*parent_keys)
    below = F.col("_below")
    size = F.col("_size")
    offset = F.sum(size).over(window.orderBy("_band")) - size
    bounds = (
        {"_below": offset, "_last": F.sum(size).over(window) - 1}
        if is_first_pass
        else {"_below": below + offset}
    )

    binned_df = counts_df.withColumn("_band", _log_bin(F.col("_value"), resolution))
    histogram_df = (
        binned_df.groupBy(*parent_keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(bounds)
    )
    is_target_bin = reduce(
        or_,
        ((F.ceil(pos) >= below) & (F.floor(pos) < below + size) for pos in positions),
    )
    return binned_df.drop("_below", "_last").join(
        histogram_df.filter(is_target_bin).drop("_size"), ["_group", "_band"]
    )


def _value_at(position: Column, between: str) -> Column:
    """Aggregate function: return the value at ``position``, using the cumulative count in ``_through``."""
    lower = F.min(F.when(F.col("_through") > F.floor(position), F.col("_value")))
    higher = F.min(F.when(F.col("_through") > F.ceil(position), F.col("_value")))
    linear = lower + (higher - lower) * F.min(position - F.floor(position))
    return {"linear": linear, "lower": lower, "higher": higher}[between]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    between: Literal["linear", "lower", "higher"] = "linear",
    count: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Return one row per group with at least one value, and one double column per entry in ``quantiles``.

    Quantile ``p`` is at position ``p * (n - 1)`` of the sorted values, ignoring nulls and NaNs; ``between``
    selects the interpolation method. ``weight`` names an optional frequency column, and ``count`` an
    optional output column for the group's total count. Keys may be null.

    Spark's built-in ``percentile`` holds all of a group's values in one task's memory. This instead uses a
    histogram to find the bins containing the target positions and sorts only their distinct values. Set
    ``continuous`` for values that rarely repeat, to first refine those bins with a histogram 65,536 times finer.
    """
    group_key = F.struct(*keys) if keys else F.struct(F.lit(0).alias("_all"))
    value = F.col(value_col).cast("double")
    counts_df = (
        df.filter(value.isNotNull() & ~F.isnan(value))
        .groupBy(*keys, value.alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .select(group_key.alias("_group"), "_value", "_count")
    )

    positions = {
        name: F.col("_last") * float(quantile) for name, quantile in quantiles.items()
    }
    pruned_df = _narrow_to_target_bins(counts_df, positions.values(), 1 << 9)
    pruned_df = (
        _narrow_to_target_bins(pruned_df, positions.values(), 1 << 25)
        if continuous
        else pruned_df
    ).repartition("_group")
    bin_window = Window.partitionBy("_group", "_band").orderBy("_value")
    cumulative_df = pruned_df.withColumn(
        "_through", F.col("_below") + F.sum("_count").over(bin_window)
    )

    agg_exprs = {
        name: _value_at(position, between) for name, position in positions.items()
    }
    if count:
        agg_exprs[count] = F.min("_last") + 1
    result_df = cumulative_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return result_df.select(*(f"_group.{key}" for key in keys), *agg_exprs)
