"""Normalize error messages into templates for fingerprinting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# Applied in order: strip quoted and parenthesized text, tokens with digits and punctuation, then collapse whitespace.
_NORMALIZATION_RULES = (
    (r"""'[^']*+'|"[^"]*+"|\([^)]*+\)""", " "),
    (r"(?<!\S)[^\s\d]*+\d\S*", ""),
    (r"[^A-Za-z\s]", ""),
    (r"\s+", " "),
)


def message_template(message: ColumnOrName) -> Column:
    """Strip the message's variable parts and lowercase it. A null message returns an empty string."""
    template = F.coalesce(message, F.lit(""))
    for pattern, replacement in _NORMALIZATION_RULES:
        template = F.regexp_replace(template, pattern, replacement)
    return F.lower(F.trim(template))
