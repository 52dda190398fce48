"""Measure the proposal's effect on trial conversion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_matching_label, is_true, safe_divide
from tallyhouse.operators.joins import asof_join
from tallyhouse.operators.picks import first_per_key
from tallyhouse.plans.experiments.events import (
    ASSIGNED,
    ATTRIBUTION_WINDOW,
    SHOWN,
    TRIAL_STARTED,
    select_account_events,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage_all
from tallyhouse.sources.warehouse import Warehouse

# Critical z-value for a two-sided test at the 5% level, and that value plus the z-value for 80% power.
SIGNIFICANT_Z = 1.96
DETECTABLE_Z = 2.8


def compute_account_outcomes(events: DataFrame) -> DataFrame:
    """Return the first assignment per experiment and account, with its outcomes within the attribution window."""
    assignments = select_account_events(
        events, ASSIGNED, experiment_id="experiment_id", cohort="cohort"
    )
    valid_assignments = assignments.filter(
        F.isnotnull("experiment_id") & F.col("cohort").isin("control", "treatment")
    )
    impressions = select_account_events(events, SHOWN)
    trials = select_account_events(
        events, TRIAL_STARTED, entry_path="entry_path"
    ).distinct()
    first_assignments, trials = stage_all(
        first_per_key(
            valid_assignments,
            ["experiment_id", "account_id"],
            ["event_time", "insert_id"],
        ),
        asof_join(
            trials,
            {"shown_at": impressions},
            ["account_id"],
            "event_time",
            "at_or_before",
        ),
    )
    attributed_trials = trials.filter(
        (F.col("entry_path") == "fit_proposal")
        | (F.col("shown_at") >= F.col("event_time") - ATTRIBUTION_WINDOW)
    )
    outcome_events = {
        "next_showing": impressions,
        "next_trial": trials,
        "next_prompted_trial": attributed_trials,
    }
    with_outcomes = asof_join(
        first_assignments, outcome_events, ["account_id"], "event_time", "at_or_after"
    )

    def is_within_window(timestamp_col: str) -> Column:
        return is_true(F.col(timestamp_col) <= F.col("event_time") + ATTRIBUTION_WINDOW)

    return with_outcomes.select(
        "experiment_id",
        "account_id",
        "cohort",
        F.col("event_time").alias("assigned_at"),
        is_within_window("next_showing").alias("exposed"),
        is_within_window("next_trial").alias("converted"),
        (
            is_within_window("next_prompted_trial") & (F.col("cohort") == "treatment")
        ).alias("attributed"),
    )


def compute_readout(outcomes: DataFrame) -> DataFrame:
    """Compare the arms with a two-proportion z-test. A win requires a significant lift of at least the MDE."""
    is_treated = F.col("cohort") == "treatment"
    is_converted = F.col("converted")
    arm_counts = outcomes.groupBy("experiment_id").agg(
        F.count_if(~is_treated).alias("control_n"),
        F.count_if(is_treated).alias("treatment_n"),
        F.count_if(~is_treated & is_converted).alias("control_converted"),
        F.count_if(is_treated & is_converted).alias("treatment_converted"),
        F.count_if("attributed").alias("attributed"),
    )

    def standard_error(rate: Column) -> Column:
        return F.sqrt(
            rate
            * (1 - rate)
            * (
                safe_divide(F.lit(1), "control_n")
                + safe_divide(F.lit(1), "treatment_n")
            )
        )

    control_rate = safe_divide("control_converted", "control_n")
    pooled_rate = F.expr(
        "(control_converted + treatment_converted) / (control_n + treatment_n)"
    )
    lift = safe_divide("treatment_converted", "treatment_n") - control_rate
    z = safe_divide(lift, standard_error(pooled_rate))
    mde = DETECTABLE_Z * standard_error(control_rate)
    decision = first_matching_label(
        {"win": (z > SIGNIFICANT_Z) & (lift >= mde), "loss": z < -SIGNIFICANT_Z},
        "no_effect",
    )
    return arm_counts.withColumns(
        {"lift": lift, "z": z, "mde": mde, "decision": decision}
    )


def experiment_readout(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each account's arm, exposure and conversion, and compute the results of every experiment."""
    outcomes = compute_account_outcomes(read_raw(spark, source_dir, "product_events"))
    return compute_readout(
        Warehouse(spark, warehouse_dir).table("experiment_outcomes").replace(outcomes)
    )
