"""Lenient URL parsing. Unlike ``parse_url``, these functions accept malformed input such as ``{{placeholders}}``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName


def without_query(url: ColumnOrName) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of the named query parameter without URL-decoding it; null if absent."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return F.get(
        F.regexp_extract_all(query, F.lit(f"(?:^|&){re.escape(name)}=([^&]*)"), 1), 0
    )
