"""Data quality audits for price suggestions: state coverage in addresses and price dispersion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.addresses import last_state_name
from tallyhouse.functions.logic import safe_divide, share_where
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.pricing.lines import load_usable_lines
from tallyhouse.plans.pricing.vocabulary import MINIMUM_LINES, MAX_SPREAD
from tallyhouse.sources.scratch import stage


def state_extraction_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report cumulative location coverage of line items under progressively looser address parsing rules."""
    has_state_code = F.isnotnull("state")
    has_state = has_state_code | last_state_name("client_address").isNotNull()
    parsing_rules = {
        "code_before_zip": F.col("state_tier") == 1,
        "any_state_code": has_state_code,
        "state_name": has_state,
        "zip_alone": has_state | F.isnotnull("zip"),
    }
    counts = load_usable_lines(
        Export.open(spark, source_dir, warehouse_dir), as_of
    ).agg(
        F.count("*").alias("all_lines"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in parsing_rules.items()
        )
    )
    return counts.select(
        stack_rows(
            {
                "tier": tier,
                "reading": name,
                "lines": F.col(name),
                "share": safe_divide(name, "all_lines"),
            }
            for tier, name in enumerate(parsing_rules, start=1)
        )
    )


def price_dispersion_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare price dispersion by item name and by name and state, to measure how much the state explains."""
    lines = load_usable_lines(
        Export.open(spark, source_dir, warehouse_dir), as_of
    ).filter(F.isnotnull("state"))
    levels = stack_rows(
        [
            {"level": "name", "area": "anywhere"},
            {"level": "name_state", "area": F.col("state")},
        ]
    )
    prices_by_level = stage(lines.select("name_norm", "state", "unit_price")).select(
        "*", levels
    )
    quartiles = {"low": 0.25, "middle": 0.5, "high": 0.75}
    group_stats = stage(
        exact_quantiles(
            prices_by_level,
            ["level", "name_norm", "area"],
            "unit_price",
            quartiles,
            count="lines",
        )
        .filter(F.col("lines") >= MINIMUM_LINES)
        .withColumn("rel_iqr", F.expr("(high - low) / middle"))
    )
    level_stats = group_stats.groupBy("level").agg(
        F.count("*").alias("price_groups"),
        F.sum("lines").alias("lines"),
        share_where(F.col("rel_iqr") > MAX_SPREAD).alias("vague_share"),
    )
    return level_stats.join(
        exact_quantiles(group_stats, ["level"], "rel_iqr", {"median_rel_iqr": 0.5}),
        "level",
    )
