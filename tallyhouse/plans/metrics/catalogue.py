"""Declarative account metrics. A metric's definition alone determines whether its stored values are stale."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import in_time_range

# Matches quoted text, a word or number, or any other non-whitespace character.
_SQL_TOKEN = re.compile(
    r"""(?P<quoted>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|\w+|\S"""
)


def _normalise_sql_tokens(sql: str | None) -> list[str]:
    """Tokenise SQL, ignoring whitespace and case outside quotes."""
    return [
        token["quoted"] or token[0].lower() for token in _SQL_TOKEN.finditer(sql or "")
    ]


@dataclass(frozen=True)
class MetricInputs:
    """A metric's source ``table`` and the ``dated_by`` column used to filter it to the lookback window.

    If ``per`` is set, rows are pre-aggregated with ``figures`` by account and non-null value of that column.
    """

    table: str
    dated_by: str
    per: str | None = None
    figures: tuple[str, ...] = ()

    def rows(
        self, tables: Mapping[str, DataFrame], window: str | None, as_of: datetime
    ) -> DataFrame:
        df = tables[self.table]
        if window:
            df = df.filter(
                in_time_range(
                    self.dated_by, F.lit(as_of) - F.expr(f"INTERVAL {window}"), as_of
                )
            )
        if self.per:
            df = (
                df.filter(F.isnotnull(self.per))
                .groupBy("account_id", self.per)
                .agg(*map(F.expr, self.figures))
            )
        return df


@dataclass(frozen=True)
class Metric:
    """A per-account metric defined by a SQL aggregate, ``formula``. Accounts with no rows get its empty-input result.

    The lookback ``window``, e.g. ``30 days``, ends at ``as_of`` (exclusive). If unset, all rows count, even undated ones.
    """

    name: str
    type: str
    formula: str
    inputs: MetricInputs
    window: str | None = None

    @property
    def stamp(self) -> str:
        """A hash of every field that affects the metric's values, ignoring whitespace and case outside quotes."""
        inputs = self.inputs
        parts = (
            self.type,
            self.formula,
            self.window,
            inputs.table,
            inputs.dated_by,
            inputs.per,
            *inputs.figures,
        )
        return hashlib.sha256(
            json.dumps([_normalise_sql_tokens(part) for part in parts]).encode()
        ).hexdigest()[:16]

    def aggregate(self) -> Column:
        return F.expr(self.formula).cast(self.type).alias(self.name)


INVOICES = MetricInputs("invoices", "invoice_date")
ESTIMATES = MetricInputs("estimates", "estimate_date")
CLIENTS = MetricInputs(
    "invoices",
    "invoice_date",
    per="client_id",
    figures=(
        "count(*) AS invoices",
        "(unix_micros(max(invoice_date)) - unix_micros(min(invoice_date))) / 86400e6 AS days_spanned",
    ),
)

# Force exactly zero for equal amounts, since merging partial variances introduces floating-point error.
_AMOUNT_CV_SQL = """
    CASE WHEN avg(total_amount) > 0
    THEN if(min(total_amount) = max(total_amount), 0, stddev_pop(total_amount)) / avg(total_amount) END"""

CATALOGUE = (
    Metric("invoice_count_30d", "bigint", "count(*)", INVOICES, "30 days"),
    Metric("avg_invoice_amount", "double", "avg(total_amount)", INVOICES, "30 days"),
    Metric("invoice_amount_cv", "double", _AMOUNT_CV_SQL, INVOICES, "30 days"),
    Metric("avg_line_items", "double", "avg(line_item_count)", INVOICES, "30 days"),
    Metric(
        "repeat_customer_ratio",
        "double",
        "avg(int(invoices >= 2))",
        CLIENTS,
        "12 months",
    ),
    Metric(
        "avg_days_between_repeats",
        "double",
        "avg(try_divide(days_spanned, invoices - 1))",
        CLIENTS,
        "12 months",
    ),
    Metric("estimate_count", "bigint", "nullifzero(count(*))", ESTIMATES, "12 months"),
    Metric(
        "estimate_to_invoice_rate",
        "double",
        "avg(int(converted))",
        ESTIMATES,
        "12 months",
    ),
)


def compute_metrics(
    accounts: DataFrame,
    metrics: Sequence[Metric],
    tables: Mapping[str, DataFrame],
    as_of: datetime,
) -> DataFrame:
    """Add a column per metric to ``accounts``. Metrics with the same inputs and window share one aggregation."""
    aggregate_groups = defaultdict(list)
    for metric in metrics:
        aggregate_groups[metric.inputs, metric.window].append(metric.aggregate())
    result = accounts
    for (inputs, window), aggregates in aggregate_groups.items():
        input_rows = inputs.rows(tables, window, as_of)
        metrics_struct = F.struct(*aggregates).alias("_values")
        empty_defaults = input_rows.limit(0).agg(metrics_struct).scalar()
        joined = result.join(
            input_rows.groupBy("account_id").agg(metrics_struct), "account_id", "left"
        )
        filled = joined.withColumn("_values", F.coalesce("_values", empty_defaults))
        result = filled.select(*result.columns, "_values.*")
    return result.select(*accounts.columns, *(metric.name for metric in metrics))
