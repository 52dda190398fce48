"""Compute each product's most frequent prices over any date range from compact daily summaries.

Each summary is a mergeable frequent-items sketch (Misra and Gries, 1982), so its size does not depend on how many
distinct prices currencies and discounts produce. The catalogue's list price still uses the exact mode.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import MONTH_FIRST_DAY, MONTH_LAST_DAY, from_micros, utc
from tallyhouse.functions.logic import is_distinct_from, first_matching_label
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.times import DAY, in_time_range
from tallyhouse.operators.merge import (
    get_high_watermark,
    get_affected_partitions,
    iter_pending_batches,
)
from tallyhouse.operators.picks import top_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.summaries import AggregateTable
from tallyhouse.plans.subscriptions.catalogue import extract_sales
from tallyhouse.plans.subscriptions.events import parse_billing_events
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

# Counts are exact up to this many distinct prices. Beyond that, the error is under 0.2 percent of all events.
TRACKED_PRICES = 1000
TOP_PRICES = 5
CUTOFFS = (utc("2026-06-15T12:00"),)

_PRODUCT_KEY = ["app_name", "product_id", "kind"]
_MERGE_AGGREGATIONS = {
    "events": F.sum,
    "digest": F.sum,
    "sketch": lambda name: F.expr(f"approx_top_k_combine({name}, {TRACKED_PRICES})"),
}


def _extract_priced_sales(billing_events: DataFrame) -> DataFrame:
    price_kind = first_matching_label(
        {"regular": F.isnotnull("regular_price"), "intro": F.isnotnull("intro_price")}
    )
    columns = {
        "kind": price_kind,
        "day": F.to_date("event_time"),
        "month": F.trunc("event_time", "month"),
    }
    return (
        extract_sales(parse_billing_events(billing_events))
        .withColumns(columns)
        .filter(F.isnotnull("kind"))
    )


def _control_totals() -> list[Column]:
    """Return an additive row count and checksum for detecting inserted, updated or deleted sales."""
    return [
        F.count("*").alias("events"),
        F.sum(F.hash(*_PRODUCT_KEY, "user_price")).alias("digest"),
    ]


def _summarise_sales(sales: DataFrame) -> DataFrame:
    sketch = F.expr(
        f"approx_top_k_accumulate(bigint(user_price * 100), {TRACKED_PRICES})"
    )
    return sales.groupBy("month", "day", *_PRODUCT_KEY).agg(
        *_control_totals(), sketch.alias("sketch")
    )


def _with_arrival_time(billing_events: DataFrame) -> DataFrame:
    """Add an ``arrival`` column, defaulting null ``server_time`` to the epoch so those events sort first."""
    return billing_events.withColumn(
        "arrival", F.greatest("server_time", F.lit(from_micros(0)))
    )


class PriceSketchStore:
    """Stores sales counts and price sketches (in cents) by day, product and price kind."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "sku_price_summaries", partition_by="month", cluster_by=["day"]
        )
        self._summaries = AggregateTable(
            self.table, ["month", "day", *_PRODUCT_KEY], _MERGE_AGGREGATIONS
        )

    def add(
        self, billing_events: DataFrame, batch_id: str, state: dict | None = None
    ) -> None:
        """Merge in raw billing events unless ``batch_id`` was already applied. Events are not deduplicated."""
        applied_batch_ids = self.table.state.get("deliveries", [])
        if batch_id in applied_batch_ids:
            return
        self._summaries.fold(
            _summarise_sales(_extract_priced_sales(billing_events)),
            (state or {}) | {"deliveries": [*applied_batch_ids, batch_id]},
        )

    def reconcile(
        self, billing_events: DataFrame, state: dict | None = None
    ) -> DataFrame:
        """Rebuild the days that differ from the full history in ``billing_events``, and commit ``state`` with them.

        Sketches do not support removal, so an updated or deleted sale forces a rebuild of its whole day. Other days are
        only counted and hashed map-side. Returns each rebuilt ``day`` with its ``old_events`` and ``events`` counts.
        """
        sales = _extract_priced_sales(billing_events)
        join_keys = ["month", "day"]
        stored_totals = (
            self.table.create_if_absent(_summarise_sales(sales).schema)
            .read()
            .groupBy(*join_keys)
        )
        stored_totals = stored_totals.agg(
            F.sum("events").alias("old_events"), F.sum("digest").alias("old_digest")
        )
        comparison = stored_totals.join(
            sales.groupBy(*join_keys).agg(*_control_totals()), join_keys, "full"
        )
        changed_days = stage(
            comparison.filter(
                is_distinct_from("old_events", "events")
                | is_distinct_from("old_digest", "digest")
            )
        )
        if affected_months := get_affected_partitions(changed_days, self.table):
            rebuilt = _summarise_sales(sales.join(changed_days, join_keys, "left_semi"))
            unchanged = self.table.read(affected_months).join(
                changed_days, join_keys, "left_anti"
            )
            self.table.write(
                rebuilt.unionByName(unchanged), replacing=affected_months, state=state
            )
        return changed_days.select("day", "old_events", "events").fillna(0)

    def top(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        limit: int = TOP_PRICES,
    ) -> DataFrame:
        """Return the most frequent prices per product and price kind in the inclusive date range.

        ``uses`` is the estimated count for a price; ``events`` is the total for its product and kind.
        """
        partition_filter = in_time_range(
            "month", first_day and first_day.replace(day=1), last_day and last_day + DAY
        )
        daily_summaries = self.table.read().filter(
            partition_filter
            & in_time_range("day", first_day, last_day and last_day + DAY)
        )
        estimated_counts = F.inline(
            F.expr(f"approx_top_k_estimate(sketch, {TRACKED_PRICES})")
        ).alias("cents", "uses")
        prices = self._summaries.merged(daily_summaries, *_PRODUCT_KEY).select(
            *_PRODUCT_KEY, "events", estimated_counts
        )
        price = (
            (F.col("cents").cast("decimal(20,0)") / 100)
            .cast(AMOUNT_TYPE)
            .alias("price")
        )
        ranked = top_per_key(
            prices, _PRODUCT_KEY, [F.desc("uses"), "cents"], limit, "price_rank"
        )
        return ranked.select(*_PRODUCT_KEY, "price_rank", price, "uses", "events")


def sku_top_prices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
    first_day: date = MONTH_FIRST_DAY,
    last_day: date = MONTH_LAST_DAY,
) -> DataFrame:
    """Merge new billing events into daily price summaries and return each product's five most frequent prices.

    Results cover two periods: ``all`` days, and ``recent`` days from ``first_day`` through ``last_day``. Events are
    split into batches by arrival time at each cutoff, with a final batch for the remainder. Events without an arrival
    time go in the first batch. Later runs process only events that arrived after the watermark;
    ``price_summaries_reconcile`` picks up any that were missed.
    """
    store = PriceSketchStore(Warehouse(spark, warehouse_dir))
    billing_events = _with_arrival_time(read_raw(spark, source_dir, "billing_events"))
    if watermark := store.table.state.get("watermark"):
        billing_events = billing_events.filter(F.col("server_time") > utc(watermark))
    for batch, state in iter_pending_batches(
        billing_events, "arrival", cutoffs, store.table
    ):
        store.add(batch, f"through {state['watermark']}", state)
    if not store.table.exists:
        store.add(billing_events.limit(0), "nothing")
    prices_by_period = {"all": store.top(), "recent": store.top(first_day, last_day)}
    return union_all(
        prices.select(F.lit(period).alias("period"), "*")
        for period, prices in prices_by_period.items()
    )


def price_summaries_reconcile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild daily price summaries affected by backdated, updated or deleted sales, and return the rebuilt days.

    The summaries then cover all events, so ``sku_top_prices`` resumes from the new watermark without double counting.
    """
    billing_events = _with_arrival_time(read_raw(spark, source_dir, "billing_events"))
    watermark = get_high_watermark(billing_events, "arrival") or from_micros(0)
    return PriceSketchStore(Warehouse(spark, warehouse_dir)).reconcile(
        billing_events, {"watermark": watermark.isoformat()}
    )
