"""Predict which active subscriptions will lapse or downgrade, using a model trained on previous months."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.billing import duration_days, product_type, tier_priority
from tallyhouse.functions.logic import (
    first_matching_label,
    safe_divide,
    share_where,
    sum_where,
)
from tallyhouse.functions.times import DAY, elapsed, month_start, month_starts
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picks import first_per_key
from tallyhouse.operators.scorecard import Scorecard, evaluate_probabilities
from tallyhouse.plans.documents.export import Export
from tallyhouse.plans.identity.dimensions import Identities
from tallyhouse.plans.subscriptions import states
from tallyhouse.plans.subscriptions.catalogue import is_listed, extract_sales
from tallyhouse.plans.subscriptions.events import (
    PAYMENT_FAILED,
    PRODUCT_CHANGED,
    billing_events,
    has_event_name,
)
from tallyhouse.plans.subscriptions.mart import (
    get_billing_lineage,
    resolve_subscribers,
    build_subscriber_directory,
)
from tallyhouse.plans.subscriptions.states import SUBSCRIPTION_KEY
from tallyhouse.sources.models import saved_model
from tallyhouse.sources.paths import StoragePath
from tallyhouse.sources.raw import read_raw, fingerprint_source
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

CHURN_RISK_TABLE = "mart_account_churn_risk"
TRAINING_MONTHS = 5
RISK_TIER_THRESHOLDS = {"high": 0.6, "medium": 0.3, "low": 0.0}
MAX_REASONS = 3
_SCORECARD_FILE = "scorecard.json"


class Cutoffs:
    """Consecutive month-start cutoff dates: the training months, one test month, and the month of ``as_of``."""

    def __init__(self, as_of: datetime, training_months: int):
        self.current = month_start(F.lit(as_of))
        self.test = F.add_months(self.current, -1)
        self._first = F.add_months(self.test, -training_months)

    def each_after(self, df: DataFrame, time_col: str) -> DataFrame:
        """Explode each row into one row per ``cutoff`` later than its ``time_col``."""
        first_cutoff = F.greatest(F.add_months(month_start(time_col), 1), self._first)
        return df.withColumn(
            "cutoff", F.explode(month_starts(first_cutoff, self.current))
        )


def _get_states_at_cutoffs(events: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return subscription states as of each cutoff. Events are pre-aggregated by month to avoid a scan per cutoff."""
    events = states.filter_lifecycle_events(events, None)
    month = month_start("event_time").alias("month")
    monthly_facts = states.combine_facts(
        states.extract_event_facts(events), month_start("last_event_at")
    )
    facts = states.combine_facts(
        cutoffs.each_after(monthly_facts, "last_event_at"), F.col("cutoff")
    )

    product_keys = ["app_name", "product_id"]
    offers = extract_sales(events).select(
        *product_keys,
        month,
        "trial_duration",
        F.isnotnull("regular_price").alias("is_regular"),
    )
    trials = (
        cutoffs.each_after(offers.distinct(), "month")
        .groupBy(*product_keys, "cutoff")
        .agg(
            F.when(
                is_listed(F.bool_or("is_regular")),
                duration_days(F.max("trial_duration")),
            ).alias("trial_days")
        )
    )
    enriched = join_dimension(
        states.with_derived_attributes(facts), trials, [*product_keys, "cutoff"]
    )
    with_expiry = enriched.withColumn("expires_at", states.expiry(F.col("trial_days")))
    return states.with_status(with_expiry, F.col("cutoff").cast("timestamp"))


def _build_warning_features(events: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return each subscription's latest failed payment and latest renewal plan change before each cutoff."""
    plan_change = F.struct(
        "event_time", tier_priority(product_type("product_id")).alias("tier_priority")
    )
    return (
        cutoffs.each_after(
            events.filter(
                has_event_name(PAYMENT_FAILED, PRODUCT_CHANGED)
                & states.has_subscription_key()
            ),
            "event_time",
        )
        .groupBy(*SUBSCRIPTION_KEY, "cutoff")
        .agg(
            F.max(F.when(has_event_name(PAYMENT_FAILED), F.col("event_time"))).alias(
                "failed_at"
            ),
            F.max(
                F.when(
                    has_event_name(PRODUCT_CHANGED) & F.isnotnull("product_id"),
                    plan_change,
                )
            ).alias("chosen"),
        )
    )


def _build_invoicing_features(
    invoice_versions: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Compute idle days and new invoice counts (last 30 days and the 90 before that) per account and cutoff."""
    creation_dates = invoice_versions.groupBy("account_id", "invoice_id").agg(
        F.to_date(F.min("modified_time")).alias("day")
    )
    age_days = F.datediff("cutoff", "day")
    return (
        cutoffs.each_after(creation_dates.groupBy("account_id", "day").count(), "day")
        .groupBy("account_id", "cutoff")
        .agg(
            sum_where(age_days <= 30, "count").alias("recent_invoices"),
            sum_where(age_days.between(31, 120), "count").alias("earlier_invoices"),
            F.min(age_days).alias("idle_days"),
        )
    )


def _bucketize(
    value: ColumnOrName,
    upper_bounds: Mapping[str, float],
    overflow_label: str,
    null_label: str = "unknown",
) -> Column:
    buckets = {name: as_column(value) <= bound for name, bound in upper_bounds.items()}
    return first_matching_label({null_label: F.isnull(value)} | buckets, overflow_label)


def signals() -> dict[str, Column]:
    """Return the model's feature expressions by name. All are low-cardinality categoricals, with no free text."""
    cutoff = F.col("cutoff").cast("timestamp")
    next_cutoff = F.add_months("cutoff", 1).cast("timestamp")
    is_pending = F.expr("chosen.event_time >= last_paid_at")
    tier_delta = F.expr("chosen.tier_priority - tier_priority")
    invoice_rate_ratio = safe_divide(
        3 * F.col("recent_invoices") + 1, F.col("earlier_invoices") + 1
    )
    return {
        "tenure": _bucketize(
            elapsed("started_at", cutoff, DAY),
            {"a month": 31, "a quarter": 92, "half a year": 183, "a year": 366},
            "longer",
        ),
        "plan": F.col("product_type"),
        "billing_period": F.when(F.col("is_trial"), "trial").otherwise(
            _bucketize(
                "sub_length_days",
                {"weekly": 7, "monthly": 31, "quarterly": 93},
                "longer",
            )
        ),
        "renewal_date": first_matching_label(
            {"this month": F.col("expires_at") < next_cutoff}, "later"
        ),
        "auto_renewal": first_matching_label(
            {"on again": F.col("auto_renew"), "off": ~F.col("auto_renew")}, "untouched"
        ),
        "plan_change": first_matching_label(
            {
                "down": is_pending & (tier_delta < 0),
                "up": is_pending & (tier_delta > 0),
            },
            "none",
        ),
        "failed_payment": _bucketize(
            elapsed("failed_at", cutoff, DAY), {"lately": 31}, "earlier", "never"
        ),
        "invoice_trend": _bucketize(
            invoice_rate_ratio,
            {"collapsing": 0.35, "falling": 0.75, "steady": 1.5},
            "rising",
            "no invoices",
        ),
        "last_invoice": _bucketize(
            "idle_days",
            {"this fortnight": 14, "this month": 30, "last month": 60},
            "long ago",
            "never",
        ),
    }


def build_churn_examples(
    events: DataFrame,
    invoice_versions: DataFrame,
    directory: DataFrame,
    cutoffs: Cutoffs,
) -> DataFrame:
    """Build one example per cutoff and active subscription, with point-in-time features.

    The ``lost`` label is true if it is inactive or downgraded at the next cutoff, and null at the final cutoff.
    """
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("cutoff")
    is_churned = ~F.lead("is_active").over(subscription_window) | (
        F.lead("tier_priority").over(subscription_window) < F.col("tier_priority")
    )
    active = (
        resolve_subscribers(_get_states_at_cutoffs(events, cutoffs), directory)
        .withColumn("lost", is_churned)
        .filter("is_active")
    )
    enriched = active.join(
        _build_warning_features(events, cutoffs), [*SUBSCRIPTION_KEY, "cutoff"], "left"
    )
    enriched = join_dimension(
        enriched,
        _build_invoicing_features(invoice_versions, cutoffs),
        ["account_id", "cutoff"],
    )
    features = [feature.alias(name) for name, feature in signals().items()]
    return enriched.select("cutoff", *SUBSCRIPTION_KEY, "account_id", "lost", *features)


def _with_risk(examples: DataFrame, scorecard: Scorecard | None) -> DataFrame:
    risk = scorecard.probability() if scorecard else F.lit(None).cast("double")
    reasons = (
        scorecard.reasons(MAX_REASONS) if scorecard else F.array().cast("array<string>")
    )
    tier = first_matching_label(
        {
            name: F.col("risk") >= threshold
            for name, threshold in RISK_TIER_THRESHOLDS.items()
        }
    )
    return (
        examples.withColumn("risk", risk)
        .withColumns({"tier": tier, "reasons": reasons})
        .drop(*signals())
    )


def _report_test_metrics(
    predictions: DataFrame, version: int, warehouse: Warehouse
) -> None:
    tiers = (
        predictions.filter(F.isnotnull("tier"))
        .groupBy("tier")
        .agg(F.count("*"), share_where(F.col("lost")))
        .collect()
    )
    tier_metrics = {
        tier: {"examples": count, "share_lost": churn_rate}
        for tier, count, churn_rate in tiers
    }
    metrics = {
        "model_version": version,
        **evaluate_probabilities(predictions, "risk", "lost"),
        "tiers": tier_metrics,
    }
    warehouse.report("churn_risk_scoring", metrics)


def churn_risk_scoring(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Score each active subscription's risk of lapsing or downgrading within the month, with the top reasons.

    Last month is held out as a test set, scored and reported on; the model is trained only on the preceding
    ``training_months``. Each account's highest current risk is stored for outreach. Risks are null if there is no
    usable training data.
    """
    export = Export.open(spark, source_dir, warehouse_dir)
    cutoffs = Cutoffs(as_of, training_months)
    lineage = get_billing_lineage(spark, source_dir, as_of) | {
        "invoice_versions": fingerprint_source(spark, source_dir, "invoice_versions"),
        "snapshot_id": export.snapshot_id,
        "training_months": training_months,
    }
    events = billing_events(spark, source_dir)
    invoice_versions = read_raw(spark, source_dir, "invoice_versions")
    examples = stage(
        build_churn_examples(
            events,
            invoice_versions,
            build_subscriber_directory(Identities.of(export)),
            cutoffs,
        )
    )

    def train(model_dir: StoragePath) -> dict:
        if scorecard := Scorecard.fit(
            examples.filter(F.col("cutoff") < cutoffs.test), list(signals()), "lost"
        ):
            (model_dir / _SCORECARD_FILE).write_json(asdict(scorecard))
        return {"is_trained": scorecard is not None}

    artifact = saved_model(export.warehouse, "churn", lineage, train)
    model = (
        Scorecard(**(artifact.folder / _SCORECARD_FILE).read_json())
        if artifact.facts["is_trained"]
        else None
    )
    scored = stage(_with_risk(examples.filter(F.col("cutoff") >= cutoffs.test), model))
    _report_test_metrics(
        scored.filter(F.col("cutoff") == cutoffs.test),
        artifact.version,
        export.warehouse,
    )

    current = scored.filter(
        (F.col("cutoff") == cutoffs.current) & F.isnotnull("account_id")
    )
    highest_risk = first_per_key(
        current.drop("lost"), ["account_id"], [F.desc("risk"), *SUBSCRIPTION_KEY]
    )
    export.warehouse.table(CHURN_RISK_TABLE).replace(
        highest_risk.withColumn("model_version", F.lit(artifact.version))
    )
    return scored
