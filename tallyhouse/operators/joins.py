"""Joins that tolerate key skew on the left side."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, time_bucket
from tallyhouse.operators.ordered import with_running_aggregates


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a computed dimension that has few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    fact partitions across tasks, but only if both sides come directly from a shuffle, which a dimension just
    aggregated by the join key does not. The rebalance hint adds that shuffle.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def asof_join(
    left_df: DataFrame,
    right_dfs: Mapping[str, DataFrame],
    keys: Sequence[str],
    time_col: str,
    direction: Literal["before", "at_or_before", "at_or_after", "after"],
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """For each table in ``right_dfs``, add its nearest ``time_col`` in ``direction`` for the left row's key.

    All tables are unioned into one timeline and matches are forward- or back-filled, which avoids join fan-out.
    ``bucket_size`` should divide the time range into a few thousand buckets. Timestamps must not be null.
    """
    timeline = left_df.withColumn("_is_anchor", F.lit(True))
    for name, right_df in right_dfs.items():
        matches = right_df.select(
            *keys,
            time_col,
            F.col(time_col).alias(name),
            F.lit(False).alias("_is_anchor")
        )
        timeline = timeline.unionByName(matches.distinct(), allowMissingColumns=True)

    bucket = time_bucket(time_col, bucket_size)
    tiebreaker = (
        F.asc("_is_anchor") if direction.startswith("at_or") else F.desc("_is_anchor")
    )
    if direction.endswith("before"):
        agg_func, order = F.max, [F.asc(time_col), tiebreaker]
    else:
        agg_func, order, bucket = F.min, [F.desc(time_col), tiebreaker], -bucket
    filled = with_running_aggregates(
        timeline, keys, order, bucket, {name: (agg_func, name) for name in right_dfs}
    )
    return filled.filter("_is_anchor").drop("_is_anchor")
