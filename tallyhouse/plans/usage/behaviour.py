"""Standard product analytics reports: funnel, retention, lifecycle, paths and composition."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, MONTH_FIRST_DAY, start_of_day
from tallyhouse.functions.json_text import json_string
from tallyhouse.functions.logic import first_matching_label, safe_divide, share_of_group
from tallyhouse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    time_bucket,
    week_start,
    in_time_range,
)
from tallyhouse.operators.ordered import with_previous
from tallyhouse.operators.picks import latest
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import stack_rows, union_all
from tallyhouse.plans.usage.events import (
    CREATE_INVOICE,
    SEND_INVOICE,
    filter_app_events,
    deduplicate_events,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage

FUNNEL_STEPS = (CREATE_INVOICE, "Tap send invoice", SEND_INVOICE, "Payment received")
SESSION_GAP = 30 * MINUTE

# Start (inclusive) and end (exclusive) of the weekly reports. Both are Mondays.
FIRST_WEEK = date(2026, 3, 16)
END_WEEK = date(2026, 6, 29)
MONTH_START = start_of_day(MONTH_FIRST_DAY)


def step_funnel(
    spark: SparkSession, source_dir: str, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the user count, conversion rate and median time to convert for each step of an ordered funnel."""
    user_key = ["source_project", "user_id"]
    events = read_raw(spark, source_dir, "product_events").filter(
        F.isnotnull("user_id")
    )
    completions_by_step = []
    for step_no, step in enumerate(steps, start=1):
        step_events = events.filter(F.col("event_type") == step)
        previous_step_time = F.lit(None).cast("timestamp")
        if completions_by_step:
            step_events = step_events.join(completions_by_step[-1], user_key).filter(
                F.col("event_time") > F.col("reached_at")
            )
            previous_step_time = F.min("reached_at")
        completions = step_events.groupBy(*user_key).agg(
            F.min("event_time").alias("reached_at"),
            elapsed(previous_step_time, F.min("event_time"), SECOND).alias("seconds"),
        )
        completions_by_step.append(
            stage(completions.withColumn("step_no", F.lit(step_no)))
        )

    step_key = ["source_project", "step_no"]
    all_completions = union_all(completions_by_step)
    step_rows = stack_rows(
        {"step_no": step_no, "step": step}
        for step_no, step in enumerate(steps, start=1)
    )
    conversion_rate = safe_divide(
        "users",
        F.lag("users").over(Window.partitionBy("source_project").orderBy("step_no")),
    )
    projects = completions_by_step[0].select("source_project").distinct()
    return (
        projects.select("source_project", step_rows)
        .join(
            all_completions.groupBy(*step_key).agg(F.count("*").alias("users")),
            step_key,
            "left",
        )
        .join(
            exact_quantiles(
                all_completions,
                step_key,
                "seconds",
                {"median_seconds": 0.5},
                continuous=True,
            ),
            step_key,
            "left",
        )
        .fillna({"users": 0})
        .select(
            *step_key,
            "step",
            "users",
            conversion_rate.alias("from_previous"),
            "median_seconds",
        )
    )


def _get_active_weeks(
    spark: SparkSession, source_dir: str, event_type: str, start: date, end: date
) -> DataFrame:
    """Collect the ``weeks`` (as Monday dates) in which each user had an event of ``event_type``."""
    return (
        read_raw(spark, source_dir, "product_events")
        .filter(
            (F.col("event_type") == event_type)
            & in_time_range("event_time", start_of_day(start), start_of_day(end))
        )
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.collect_set(week_start("event_time")).alias("weeks"))
    )


def _explode_weeks(start: Column, end: date) -> Column:
    return F.explode(
        F.sequence(start, F.date_sub(F.lit(end), 1), F.expr("INTERVAL 7 DAYS"))
    )


def weekly_retention(
    spark: SparkSession,
    source_dir: str,
    event_type: str = SEND_INVOICE,
    first_week: date = FIRST_WEEK,
    end_week: date = END_WEEK,
) -> DataFrame:
    """Compute weekly retention for ``event_type``, grouping users into cohorts by their first active week."""
    user_weeks = _get_active_weeks(spark, source_dir, event_type, first_week, end_week)
    retained_counts = (
        user_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("retained"))
    )
    return (
        retained_counts.groupBy("cohort_week")
        .agg(F.max("retained").alias("cohort_size"))
        .withColumn("week", _explode_weeks(F.col("cohort_week"), end_week))
        .join(retained_counts, ["cohort_week", "week"], "left")
        .fillna({"retained": 0})
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
            "cohort_size",
            "retained",
            safe_divide("retained", "cohort_size").alias("retention"),
        )
    )


def user_lifecycle(
    spark: SparkSession,
    source_dir: str,
    event_type: str = CREATE_INVOICE,
    first_week: date = FIRST_WEEK,
    end_week: date = END_WEEK,
) -> DataFrame:
    """Count new, current, resurrected and newly dormant users for each week."""
    week = F.col("week")
    next_week = F.date_add("week", 7)
    status = first_matching_label(
        {
            "new": week == F.array_min("weeks"),
            "current": F.array_contains("weeks", F.date_sub(week, 7)),
        },
        "resurrected",
    )
    next_week_status = F.when(~F.array_contains("weeks", next_week), "dormant")
    statuses = ("new", "current", "resurrected", "dormant")
    counts = (
        _get_active_weeks(spark, source_dir, event_type, first_week, end_week)
        .withColumn("week", F.explode("weeks"))
        .select(
            stack_rows(
                [
                    {"week_start": week, "kind": status},
                    {"week_start": next_week, "kind": next_week_status},
                ]
            )
        )
        .groupBy("week_start")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_users")
                for name in statuses
            )
        )
    )
    week_spine = spark.range(1, numPartitions=1).select(
        _explode_weeks(F.lit(first_week), end_week).alias("week_start")
    )
    return week_spine.join(counts, "week_start", "left").fillna(0)


def event_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transitions between each user's consecutive app events. Sessions end after 30 minutes of inactivity."""
    events = filter_app_events(read_raw(spark, source_dir, "product_events"))
    # With descending time order, "previous" holds the chronologically next event.
    transitions = with_previous(
        deduplicate_events(events, "user_id", "event_time", "event_type"),
        keys=["user_id"],
        order=[F.desc("event_time"), F.desc("insert_id")],
        slice_by=-time_bucket("event_time", HOUR),
        columns=["event_time", "event_type"],
    ).withColumnRenamed("previous", "next")
    is_same_session = F.col("next.event_time") <= F.col("event_time") + SESSION_GAP
    to_type = F.when(is_same_session, F.col("next.event_type")).otherwise("(end)")
    return (
        transitions.groupBy(
            F.col("event_type").alias("from_type"), to_type.alias("to_type")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("share", share_of_group("transitions", "from_type"))
    )


def user_composition(
    spark: SparkSession,
    source_dir: str,
    start: datetime = MONTH_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Segment each product's users by their latest country, app version and plan."""
    properties = ["country", "app_version", "plan"]
    return (
        read_raw(spark, source_dir, "product_events")
        .filter(in_time_range("event_time", start, end) & F.isnotnull("user_id"))
        .withColumn("plan", json_string("user_properties", "plan"))
        .groupBy("user_id", "source_project")
        .agg(
            *(
                latest(name, "event_time", "insert_id").alias(name)
                for name in properties
            )
        )
        .unpivot("source_project", properties, "property", "property_value")
        .fillna({"property_value": "(none)"})
        .groupBy("source_project", "property", "property_value")
        .agg(F.count("*").alias("users"))
        .withColumn("share", share_of_group("users", "source_project", "property"))
    )
