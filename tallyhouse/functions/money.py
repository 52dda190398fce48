"""Exact monetary arithmetic. Amounts use decimal types, and currencies are never converted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate: return the exact sum of non-null amounts matching the optional condition, or 0 if there are none."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)


def array_sum(amounts: ColumnOrName, data_type: str = TOTAL_TYPE) -> Column:
    """Return the exact sum of an array's non-null elements, or 0 for a null or empty array."""
    zero = F.lit(0).cast(data_type)
    total_amount = F.aggregate(
        amounts, zero, lambda acc, x: (acc + F.coalesce(x, zero)).cast(data_type)
    )
    return F.coalesce(total_amount, zero)


def from_minor_units(cents: ColumnOrName) -> Column:
    """Convert cents (a number or numeric string) to major units; null if invalid or out of range for ``AMOUNT_TYPE``."""
    return (as_column(cents).try_cast("decimal(20,0)") / 100).try_cast(AMOUNT_TYPE)
