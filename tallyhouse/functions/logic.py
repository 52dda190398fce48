"""Null-safe conditions, lookups and ratios."""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false, so ``~is_true("is_deleted")`` keeps rows where the flag is null."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def decode(code: ColumnOrName, labels: Mapping, default: object = None) -> Column:
    """Look up a code in a small literal map, falling back to ``default``."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in labels.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(code)), F.lit(default))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_where(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum ``value`` over rows matching the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def share_of_group(count: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated rows, as each group runs in one task."""
    return safe_divide(count, F.sum(count).over(Window.partitionBy(*group_cols)))


def null_to_empty_array(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive top-level column, such as parsed JSON, from being recomputed for each reference.

    Catalyst inlines a projected expression into every filter on it, but cannot inline through a generator.
    """
    return F.explode(F.array(expr))
