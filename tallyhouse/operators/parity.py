"""Parity checks between two builds of the same table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallyhouse.functions.logic import is_distinct_from
from tallyhouse.operators.reshape import stack_rows


class TableComparison:
    """Column-by-column comparison of two builds, each of which must be unique by ``key``.

    Floating-point values may differ by up to ``tolerance * max(1, |a|, |b|)``; all other types must
    match exactly. Comparisons are null-safe: a null matches only another null.
    """

    def __init__(
        self,
        a: DataFrame,
        b: DataFrame,
        key: str,
        columns: Sequence[str],
        tolerance: float = 1e-6,
    ):
        self._key = key
        self._pairs = a.select(key, F.struct(*columns).alias("a")).join(
            b.select(key, F.struct(*columns).alias("b")), key, "full"
        )
        self._mismatches = {
            name: (
                self._apart(name, tolerance)
                if isinstance(a.schema[name].dataType, DoubleType | FloatType)
                else is_distinct_from(f"a.{name}", f"b.{name}")
            )
            for name in columns
        }

    @staticmethod
    def _apart(name: str, tolerance: float) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        return F.coalesce(
            F.abs(a - b) > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)),
            is_distinct_from(a, b),
        )

    def differences(self) -> DataFrame:
        """Return one row, with both values, per key and ``metric`` that differs or exists in only one build."""
        found_in = (
            F.when(F.isnull("b"), "only_a")
            .when(F.isnull("a"), "only_b")
            .otherwise("both")
        )
        unpivot_expr = stack_rows(
            {
                "metric": name,
                "value_a": F.col(f"a.{name}").cast("string"),
                "value_b": F.col(f"b.{name}").cast("string"),
                "mismatch": mismatch,
            }
            for name, mismatch in self._mismatches.items()
        )
        unpivoted_df = self._pairs.select(
            self._key, found_in.alias("found_in"), unpivot_expr
        )
        return unpivoted_df.filter(
            F.col("mismatch") | (F.col("found_in") != "both")
        ).drop("mismatch")

    def verdict(self) -> DataFrame:
        """Return one row per ``metric`` with key overlap, null and mismatch counts, and a ``passed`` flag."""
        in_both = F.isnotnull("a") & F.isnotnull("b")
        metric_stats = [
            F.struct(
                F.lit(name).alias("metric"),
                F.count_if(F.isnull("b")).alias("only_a"),
                F.count_if(F.isnull("a")).alias("only_b"),
                F.count_if(in_both).alias("in_both"),
                F.count_if(in_both & F.isnull(f"a.{name}")).alias("nulls_a"),
                F.count_if(in_both & F.isnull(f"b.{name}")).alias("nulls_b"),
                F.count_if(in_both & mismatch).alias("mismatches"),
            )
            for name, mismatch in self._mismatches.items()
        ]
        counts_df = self._pairs.agg(F.array(*metric_stats).alias("metrics")).select(
            F.inline("metrics")
        )
        return counts_df.withColumn(
            "passed", F.expr("only_a + only_b + mismatches = 0")
        )
