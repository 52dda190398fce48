"""Parse event parameters, durations and plan tiers reported by the app stores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.logic import decode, first_matching_label

# Days per duration unit. A month is always treated as 31 days.
UNIT_DAYS = {"d": 1, "w": 7, "m": 31, "y": 365}

# Billing period keywords found in some product ids, mapped to their length in days.
PERIOD_DAYS = {"1weekly": 7, "1monthly": 31, "quarterly": 93, "1yearly": 365}

# Plan names found in product ids, mapped to their priority. Higher values take precedence.
TIER_PRIORITY = {
    "fsm_business": 6,
    "fsm_team": 5,
    "fsm_solo": 4,
    "invoicing": 3,
    "premium": 2,
    "plus": 1,
}


def get_parameter(
    key: str, value_field: str = "string_value", params_col: str = "event_params"
) -> Column:
    """Return the value of the first entry matching ``key`` in an array of key-value pairs."""
    return F.expr(
        f"get({params_col}, int(array_position({params_col}.key, '{key}')) - 1).value.{value_field}"
    )


def duration_days(duration: ColumnOrName) -> Column:
    """Convert ``1w``, ``P3M`` or ``y`` to days using the first number (default 1) and first unit; null if no unit."""
    count = F.coalesce(F.regexp_substr(duration, F.lit("[0-9]+")), F.lit("1")).try_cast(
        "int"
    )
    unit = F.lower(F.regexp_substr(duration, F.lit(f"(?i)[{''.join(UNIT_DAYS)}]")))
    return F.try_multiply(count, decode(unit, UNIT_DAYS))


def parse_billing_period_days(product_id: ColumnOrName) -> Column:
    """Return the billing period in days, or null if the product id has no period keyword."""
    return first_matching_label(
        {
            days: as_column(product_id).contains(keyword)
            for keyword, days in PERIOD_DAYS.items()
        }
    )


def product_type(product_id: ColumnOrName) -> Column:
    """Return the highest-priority plan in the product id, matched case-insensitively."""
    lowercase_id = F.lower(product_id)
    return first_matching_label(
        {plan: lowercase_id.contains(plan) for plan in TIER_PRIORITY}, "unknown"
    )


def tier_priority(plan: ColumnOrName) -> Column:
    """Return the plan's priority, or 0 for an unknown plan."""
    return decode(plan, TIER_PRIORITY, 0)
