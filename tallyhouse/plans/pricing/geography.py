"""Geographic price variation: validation against market ranges, and ZIP code target encoding."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.ids import percent_bucket
from tallyhouse.functions.logic import first_matching_label, safe_divide, share_where
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import create_literal_df
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import load_usable_lines
from tallyhouse.sources.scratch import stage

# Inclusive USD price ranges for selected services, taken from external sources.
MARKET_RANGES = {
    "turf cut": (35, 90),
    "home tidy visit": (100, 220),
    "drain rodding": (120, 300),
    "callout visit": (60, 110),
    "eaves clearing": (250, 400),
    "moat dredging": (500, 900),
}

# States with known high and low service prices.
HIGH_COST_STATES = ["WA", "CA", "NY", "MA"]
LOW_COST_STATES = ["TX", "FL", "GA", "OK"]

NUM_FOLDS = 5
PREFIX_LENGTHS = (1, 3, 5)

# Prior weight, in rows, given to a ZIP prefix's parent.
SMOOTHING = 20


def check_market_ranges(
    prices: DataFrame, price_col: str, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Check overall and per-state median prices against ``ranges``, and compare high-cost with low-cost states."""
    service_prices = stage(
        prices.filter(F.col("name_norm").isin(*ranges)).select(
            "name_norm", "state", price_col
        )
    )
    cost_tier = first_matching_label(
        {
            "dear": F.col("state").isin(HIGH_COST_STATES),
            "cheap": F.col("state").isin(LOW_COST_STATES),
        }
    )
    by_area = service_prices.withColumn(
        "area", F.explode(F.array(F.lit("all"), cost_tier, "state"))
    ).dropna(subset="area")
    medians = exact_quantiles(
        by_area, ["name_norm", "area"], price_col, {"median": 0.5}
    )
    counts = service_prices.groupBy("name_norm").agg(F.count("*").alias("lines"))

    bounds = [
        {"name_norm": name, "low": float(low), "high": float(high)}
        for name, (low, high) in ranges.items()
    ]
    area = F.col("area")
    in_range = F.col("median").between(F.col("low"), F.col("high"))
    is_state = ~area.isin("all", "dear", "cheap")
    overall_median, high_cost_median, low_cost_median = (
        F.max(F.when(area == name, F.col("median")))
        for name in ("all", "dear", "cheap")
    )
    return (
        create_literal_df(prices.sparkSession, bounds)
        .join(counts, "name_norm", "left")
        .join(medians, "name_norm", "left")
        .groupBy("name_norm")
        .agg(
            F.zeroifnull(F.max("lines")).alias("lines"),
            overall_median.alias("median_price"),
            F.bool_or(F.when(area == "all", in_range)).alias("in_range"),
            F.count_if(is_state).alias("states"),
            share_where(F.when(is_state, in_range)).alias("states_in_range"),
            safe_divide(high_cost_median, low_cost_median).alias("geo_ratio"),
        )
        .withColumn("order_holds", F.col("geo_ratio") > 1)
    )


def price_range_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    ranges: Mapping[str, tuple[float, float]] = MARKET_RANGES,
) -> DataFrame:
    """Validate median prices against external market ranges and the known cost ordering of states."""
    return check_market_ranges(
        load_usable_lines(Export.open(spark, source_dir, warehouse_dir), as_of),
        "unit_price",
        ranges,
    )


def target_encode_zip_codes(lines: DataFrame) -> DataFrame:
    """Compute the out-of-fold mean log price per ZIP code and fold, smoothed hierarchically over ZIP prefixes."""
    zip_stats = (
        lines.filter(F.isnotnull("zip"))
        .groupBy((percent_bucket("account_id") % NUM_FOLDS).alias("fold"), "zip")
        .agg(F.count("*").alias("lines"), F.sum(F.log("unit_price")).alias("target"))
        .withColumn("length", F.explode(F.lit([0, *PREFIX_LENGTHS])))
        .withColumn("prefix", F.left("zip", "length"))
    )
    prefix_window = Window.partitionBy("prefix")
    out_of_fold_stats = (
        zip_stats.groupBy("prefix", "fold")
        .agg(F.sum("lines").alias("n"), F.sum("target").alias("s"))
        .withColumns(
            {name: F.sum(name).over(prefix_window) - F.col(name) for name in ("n", "s")}
        )
    )
    counts, sums = (
        {
            length: F.max(F.when(F.col("length") == length, F.col(name)))
            for length in (0, *PREFIX_LENGTHS)
        }
        for name in ("n", "s")
    )
    encoding = safe_divide(sums[0], counts[0])
    for length in PREFIX_LENGTHS:
        encoding = (sums[length] + SMOOTHING * encoding) / (counts[length] + SMOOTHING)
    prefix_used = F.max(F.when(F.col("n") > 0, F.col("length")).otherwise(0))
    return (
        zip_stats.join(out_of_fold_stats, ["prefix", "fold"])
        .groupBy("fold", "zip", "lines")
        .agg(prefix_used.alias("prefix_used"), encoding.alias("encoding"))
    )


def price_geo_encoding(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Target-encode ZIP codes as a model feature, without leaking an account's own prices into its encoding."""
    lines = load_usable_lines(Export.open(spark, source_dir, warehouse_dir), as_of)
    return target_encode_zip_codes(
        stage(lines.select("account_id", "zip", "unit_price"))
    )
