"""Daily SCD Type 2 subscription history, with a new version whenever plan, status or auto-renewal changes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF, MONTH_FIRST_DAY, start_of_day
from tallyhouse.functions.billing import duration_days
from tallyhouse.functions.logic import is_distinct_from, first_matching_label
from tallyhouse.operators.history import SCD2History, is_valid_on
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.subscriptions import states
from tallyhouse.plans.subscriptions.catalogue import is_listed, extract_sales
from tallyhouse.plans.subscriptions.events import billing_events
from tallyhouse.plans.subscriptions.mart import (
    resolve_subscribers,
    build_subscriber_directory,
)
from tallyhouse.plans.subscriptions.states import SUBSCRIPTION_KEY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

FIRST_DAY = MONTH_FIRST_DAY
LAST_DAY = AS_OF.date()
MID_MONTH = FIRST_DAY.replace(day=15)

SUBSCRIPTION_HISTORY = SCD2History(
    "mart_subscription_periods",
    keys=SUBSCRIPTION_KEY,
    tracked=["product_type", "status", "is_active", "is_trial", "auto_renew"],
)
_VERSION_COLUMNS = [
    "platform_user_id",
    "product_type",
    "tier_priority",
    "status",
    "is_active",
    "is_trial",
    "auto_renew",
    "expires_at",
]


def _first_run_after(time_col: str, first_day: date) -> Column:
    return F.greatest(F.date_add(F.to_date(time_col), 1), F.lit(first_day))


def _last_day_unchanged(window: WindowSpec, last_day: date) -> Column:
    return F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(last_day))


def _trial_days_by_day(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return each product's catalogue trial length as of each day."""
    product_window = Window.partitionBy("app_name", "product_id").orderBy("day")
    return (
        extract_sales(events)
        .groupBy(
            "app_name",
            "product_id",
            "trial_duration",
            F.isnotnull("regular_price").alias("priced"),
        )
        .agg(F.min("event_time").alias("first_sale"))
        .groupBy(
            "app_name",
            "product_id",
            _first_run_after("first_sale", first_day).alias("day"),
        )
        .agg(
            F.max("trial_duration").alias("trial_duration"),
            F.max("priced").alias("priced"),
        )
        .withColumns(
            {
                "trial_days": duration_days(
                    F.max("trial_duration").over(product_window)
                ),
                "priced": F.max("priced").over(product_window),
                "until": _last_day_unchanged(product_window, last_day),
            }
        )
        .filter(is_listed(F.col("priced")))
        .select(
            "app_name",
            "product_id",
            F.explode(F.sequence("day", "until")).alias("day"),
            "trial_days",
        )
    )


def _resolve_known_users(
    subscriptions: DataFrame, directory: DataFrame, *extra_cols: str
) -> DataFrame:
    resolved = resolve_subscribers(subscriptions, directory).filter(
        F.isnotnull("platform_user_id")
    )
    return resolved.select(*SUBSCRIPTION_KEY, *_VERSION_COLUMNS, *extra_cols)


def backfill_periods(
    events: DataFrame, directory: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Backfill the history that daily midnight runs from ``first_day`` through ``last_day`` would have produced.

    Events are aggregated once, not once per day. A subscription is then evaluated only when its state could have
    changed: after new events, when its period expires, and daily while its trial may still be running.
    """
    events = states.filter_lifecycle_events(events, start_of_day(last_day))
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("day")
    daily_facts = states.combine_facts(
        states.extract_event_facts(events),
        _first_run_after("last_event_at", first_day).alias("day"),
    )
    running_aggs = {
        name: agg_func(name).over(subscription_window)
        for name, agg_func in states.FACT_AGGREGATIONS.items()
    }
    intervals = states.with_derived_attributes(
        daily_facts.withColumns(
            running_aggs | {"until": _last_day_unchanged(subscription_window, last_day)}
        )
    )

    is_open_trial = F.col("is_trial") & F.isnull("expired_at") & F.isnull("refunded_at")
    lapse_day = _first_run_after(states.expiry(F.lit(0)), first_day)
    start_and_lapse_days = F.when(
        lapse_day.between(F.date_add("day", 1), F.col("until")),
        F.array("day", lapse_day),
    )
    observation_days = F.when(is_open_trial, F.sequence("day", "until")).otherwise(
        start_and_lapse_days.otherwise(F.array("day"))
    )
    trials = _trial_days_by_day(events, first_day, last_day)
    subscription_days = join_dimension(
        intervals.withColumn("day", F.explode(observation_days)),
        trials,
        ["app_name", "product_id", "day"],
    )
    observations = states.with_status(
        subscription_days.withColumn("expires_at", states.expiry(F.col("trial_days"))),
        F.col("day").cast("timestamp"),
    )
    return SUBSCRIPTION_HISTORY.from_observations(
        _resolve_known_users(observations, directory, "day"), "day"
    )


def subscription_periods(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Update the SCD Type 2 history of resolved subscriptions through ``last_day``.

    An empty history is backfilled from ``first_day`` in one pass; an existing one is updated for each missing day.
    """
    events = billing_events(spark, source_dir)
    directory = stage(
        build_subscriber_directory(
            Identities.of(Export.open(spark, source_dir, warehouse_dir))
        )
    )
    table = SUBSCRIPTION_HISTORY.table(Warehouse(spark, warehouse_dir))
    previous_day = last_day - timedelta(days=1)
    if "day" not in table.state and first_day <= previous_day:
        backfill_state = {
            "first_day": first_day.isoformat(),
            "day": previous_day.isoformat(),
        }
        table.replace(
            backfill_periods(events, directory, first_day, previous_day), backfill_state
        )

    watermark = min(
        date.fromisoformat(table.state.get("day", previous_day.isoformat())),
        previous_day,
    )
    for offset in range((last_day - watermark).days):
        day = watermark + timedelta(days=offset + 1)
        snapshot = _resolve_known_users(
            states.get_states_as_of(events, start_of_day(day)), directory
        )
        SUBSCRIPTION_HISTORY.apply(table, snapshot, day)
    return table.read().select(
        *SUBSCRIPTION_KEY, "valid_from", "valid_to", "is_current", *_VERSION_COLUMNS
    )


def get_plan_changes(periods: DataFrame) -> DataFrame:
    """Return the versions where a subscription started or changed plan. Each has at most one version per day."""
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("valid_from")
    with_previous_plan = periods.withColumns(
        {
            "from_plan": F.lag("product_type").over(subscription_window),
            "from_tier": F.lag("tier_priority").over(subscription_window),
        }
    )
    is_upgrade = F.col("tier_priority") > F.col("from_tier")
    return with_previous_plan.filter(
        is_distinct_from("product_type", "from_plan")
    ).select(
        *SUBSCRIPTION_KEY,
        F.col("valid_from").alias("changed_on"),
        "platform_user_id",
        "from_plan",
        F.col("product_type").alias("to_plan"),
        "status",
        first_matching_label(
            {"first": F.isnull("from_plan"), "upgrade": is_upgrade}, "downgrade"
        ).alias("direction"),
    )


def subscription_plan_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List each subscription's initial plan, upgrades and downgrades, with their dates."""
    directory = build_subscriber_directory(
        Identities.of(Export.open(spark, source_dir, warehouse_dir))
    )
    return get_plan_changes(
        backfill_periods(
            billing_events(spark, source_dir), directory, first_day, last_day
        )
    )


def subscribers_on_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = MID_MONTH,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the subscriptions active on ``day``, with their user, plan and validity interval.

    Uses the stored history if it covers ``day``. Otherwise the history is computed from ``first_day`` through
    ``last_day``, with the range extended to include ``day``.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    history = SUBSCRIPTION_HISTORY.table(export.warehouse)
    if (
        "first_day" in history.state
        and history.state["first_day"] <= day.isoformat() <= history.state["day"]
    ):
        periods = history.read()
    else:
        directory = build_subscriber_directory(Identities.of(export))
        periods = backfill_periods(
            billing_events(spark, source_dir),
            directory,
            min(first_day, day),
            max(last_day, day),
        )
    return periods.filter(is_valid_on(day) & F.col("is_active")).select(
        "platform_user_id",
        *SUBSCRIPTION_KEY,
        "product_type",
        "status",
        "auto_renew",
        "valid_from",
        "valid_to",
    )
