"""Strict JSON parsing for string columns. Malformed JSON never yields partial values."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.extended_json import string
from tallyhouse.functions.logic import prevent_inlining, is_true

# Spark's parsers ignore trailing content after the first value. To detect it, wrap the input in an array ending
# with this unguessable sentinel: the input is exactly one JSON value if the sentinel is the second element.
_END_SENTINEL = f"end_{uuid4().hex}"


def parse_variant(text: ColumnOrName) -> Column:
    """Parse a string as a variant; null unless the entire string is a single JSON value."""

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            F.try_variant_get(values, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(values, "$[0]", "variant"),
        )

    return F.transform(
        F.array(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
        ),
        unwrap_if_valid,
    )[0]


def parse_partial_object(text: ColumnOrName, schema: str) -> Column:
    """Validate a JSON object's syntax and parse only the fields in ``schema``.

    Much cheaper than ``parse_variant`` for long strings. The result must be selected as a top-level
    column, then read with ``get_parsed_fields``.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    strict_options = {
        "columnNameOfCorruptRecord": "error",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return prevent_inlining(
        F.from_json(
            wrapped_json,
            f"values array<struct<{schema}, {_END_SENTINEL} boolean>>, error string",
            strict_options,
        )
    )


def get_parsed_fields(parsed_col: str) -> Column:
    """Return the struct parsed by ``parse_partial_object``; null unless the input was exactly one JSON object."""
    is_valid = is_true(F.get(f"{parsed_col}.values", 1)[_END_SENTINEL]) & F.isnull(
        f"{parsed_col}.error"
    )
    return F.when(is_valid, F.get(f"{parsed_col}.values", 0))


def get_text_at_path(variant: ColumnOrName, path: str) -> Column:
    """Extract the value at a variant path such as ``a.b[0]`` as a string."""
    return F.try_variant_get(variant, f"$.{path}", "string")


def get_array_at_path(variant: ColumnOrName, path: str) -> Column:
    """Extract the array at a variant path, defaulting to an empty array."""
    return F.coalesce(
        F.try_variant_get(variant, f"$.{path}", "array<variant>"), F.array()
    )


def _get_property(text: ColumnOrName, name: str, data_type: str) -> Column:
    # Skip parsing strings that contain neither the name nor an escape sequence, as they cannot have the property.
    may_have_property = as_column(text).contains(name) | as_column(text).contains("\\")
    return F.when(
        may_have_property,
        F.try_variant_get(parse_variant(text), f'$["{name}"]', data_type),
    )


def json_property(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level JSON property as a string. The name may contain spaces, dots and brackets."""
    return _get_property(text, name, "string")


def json_string(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level property if it is a JSON string; otherwise return null."""
    return F.transform(F.array(_get_property(text, name, "variant")), string)[0]


def json_number(text: ColumnOrName, name: str) -> Column:
    """Extract a top-level property if it is a JSON number. Other values, including quoted numbers, return null."""
    return F.to_json(_get_property(text, name, "variant")).try_cast("double")
