"""Typed accessors for Extended JSON fields. Missing fields, nulls and type mismatches return null.

Document schemas declare each field as a variant and each list as an array of variants, so that
a malformed value does not affect other fields or elements.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

_NUMBER_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
_NUMBER_WRAPPERS = "$numberDecimal", "$numberInt", "$numberLong", "$numberDouble"


def get_nested_field(field: ColumnOrName, path: str) -> Column:
    """Return the nested field at a path such as ``a.b`` as a variant."""
    return F.try_variant_get(field, f"$.{path}", "variant")


def is_present(field: ColumnOrName) -> Column:
    """Return whether the field is neither SQL null nor JSON null."""
    return F.isnotnull(field) & ~F.is_variant_null(field)


def _get_if_type(field: ColumnOrName, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(field) == data_type,
        F.try_variant_get(field, "$", data_type),
    )


def string(field: ColumnOrName) -> Column:
    """Extract a JSON string. Other types, such as numbers and objects, return null."""
    return _get_if_type(field, "STRING")


def flag(field: ColumnOrName) -> Column:
    """Extract a JSON boolean. Other values, such as 1 or "true", return null."""
    return _get_if_type(field, "BOOLEAN")


def parse_number(field: ColumnOrName, data_type: str = "double") -> Column:
    """Any finite number that the type can hold, bare or wrapped as in ``{"$numberDecimal": "1.50"}``."""
    # Look up wrappers by key: serializing an object to JSON creates a new writer for every string in it.
    wrapped_values = (
        F.try_variant_get(field, f'$["{wrapper}"]', "string")
        for wrapper in _NUMBER_WRAPPERS
    )
    value = F.regexp_extract(
        F.coalesce(*wrapped_values, F.to_json(field)), _NUMBER_PATTERN, 0
    ).try_cast(data_type)
    return F.get(
        F.filter(
            F.array(value), lambda x: x.between(-sys.float_info.max, sys.float_info.max)
        ),
        0,
    )


def instant(field: ColumnOrName) -> Column:
    """Parse ``{"$date": {"$numberLong": "<epoch milliseconds>"}}`` as a timestamp; null if outside Spark's range."""
    millis = F.try_variant_get(field, '$["$date"]["$numberLong"]', "string").try_cast(
        "bigint"
    )
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))
