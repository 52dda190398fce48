"""Free-text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Return whether the text contains non-whitespace characters; null for null input."""
    return trimmed(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def normalised(text: ColumnOrName) -> Column:
    """Normalize a name or address for comparison: trim, lowercase and convert blanks to null."""
    return empty_to_null(F.lower(trimmed(text)))


def digits_or_null(text: ColumnOrName) -> Column:
    """Return the text if it consists only of ASCII digits, otherwise null."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+\z"))


def words(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the text, padded with one space at each end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.substring(padded, start, 3))
    )
