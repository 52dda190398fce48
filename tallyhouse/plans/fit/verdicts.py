"""Industry classification verdicts for accounts, from models and human reviewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.revisions import RevisedTable
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

VERDICTS_TABLE = "fit_model_verdicts"
PRODUCTION_JUDGE = "model_a"
HUMAN_JUDGE = "human"
PROMPT_VERSION = 7

# Boolean evidence flags required in every verdict.
FLAGS = [
    "on_site_work",
    "labour_billing",
    "scheduling",
    "recurring_billing",
    "complex_multi_line_jobs",
    "contract_based_billing",
]

# Allowed industry labels.
INDUSTRIES = [
    "appliance_repair",
    "arborist_tree_care",
    "cleaning",
    "computers_it",
    "electrical",
    "flooring",
    "general_contracting",
    "handyman",
    "home_theater",
    "hvac",
    "junk_removal",
    "landscaping",
    "lawn_care_maintenance",
    "locksmith",
    "mechanical_service",
    "painting",
    "pest_control",
    "plumbing",
    "pool_spa_service",
    "renovations",
    "roofing",
    "security_alarm",
    "snow_removal",
    "other",
]

# Trades that visit the same clients on a regular route.
ROUTE_TRADES = ["cleaning", "landscaping", "lawn_care_maintenance", "pool_spa_service"]

_STORED_SCHEMA = f"""
    account_id string, judge string, prompt_version int, judged_at timestamp, expires_at timestamp, input_hash string,
    industry string, specialization string, reasoning string, {", ".join(f"{flag} boolean" for flag in FLAGS)}"""


def verdict_error_conditions() -> dict[str, Column]:
    """Return the conditions that make a verdict invalid, keyed by error name."""
    return {
        "unknown_industry": ~is_true(F.col("industry").isin(INDUSTRIES)),
        "missing_flag": F.exists(F.array(*FLAGS), lambda value: value.isNull()),
    }


def open_verdict_store(warehouse: Warehouse) -> RevisedTable:
    """Open the table of valid verdicts. Each classification run writes only the verdicts it changed."""
    return RevisedTable(warehouse, VERDICTS_TABLE, ["account_id"])


def read_stored_verdicts(warehouse: Warehouse) -> DataFrame:
    """Read the stored valid verdicts, one per account. The result is empty before the first classification run."""
    store = open_verdict_store(warehouse)
    return (
        store.read()
        if store.table.exists
        else warehouse.spark.createDataFrame([], _STORED_SCHEMA).limit(0)
    )


def read_all_verdicts(source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Union the raw and stored verdicts, attributing stored ones to the production judge regardless of model."""
    raw_verdicts = read_raw(warehouse.spark, source_dir, "fit_verdicts")
    return raw_verdicts.unionByName(
        read_stored_verdicts(warehouse).withColumn("judge", F.lit(PRODUCTION_JUDGE)),
        True,
    )


def get_latest_verdicts(
    verdicts: DataFrame, judge: str = PRODUCTION_JUDGE
) -> DataFrame:
    """Return the latest verdict from ``judge`` for each account, preferring stored verdicts on timestamp ties."""
    order_by = [
        F.desc(name) for name in ("judged_at", "input_hash") if name in verdicts.columns
    ]
    return first_per_key(
        verdicts.filter(F.col("judge") == judge), ["account_id"], order_by
    )


def get_account_industries(verdicts: DataFrame) -> DataFrame:
    """Return the lowercased industry from each account's latest production verdict, dropping nulls."""
    return (
        get_latest_verdicts(verdicts)
        .select("account_id", F.lower("industry").alias("industry"))
        .dropna()
    )
