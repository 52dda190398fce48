"""Extract the state and ZIP code from free-text US addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# Postal abbreviations of the fifty states and the District of Columbia.
STATE_CODES = (
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()
STATE_PATTERN = "|".join(STATE_CODES)

# Full names of the fifty states and the District of Columbia.
STATE_NAME_PATTERN = (
    "Alabama|Alaska|Arizona|Arkansas|California|Colorado|Connecticut|Delaware|District of Columbia|Florida|Georgia|"
    "Hawaii|Idaho|Illinois|Indiana|Iowa|Kansas|Kentucky|Louisiana|Maine|Maryland|Massachusetts|Michigan|Minnesota|"
    "Mississippi|Missouri|Montana|Nebraska|Nevada|New Hampshire|New Jersey|New Mexico|New York|North Carolina|"
    "North Dakota|Ohio|Oklahoma|Oregon|Pennsylvania|Rhode Island|South Carolina|South Dakota|Tennessee|Texas|Utah|"
    "Vermont|Virginia|Washington|West Virginia|Wisconsin|Wyoming"
)


def _extract_last_token(address: ColumnOrName, pattern: str) -> Column:
    token_pattern = f"(?<![A-Z0-9]){pattern}(?![A-Z0-9])"
    return F.try_element_at(
        F.regexp_extract_all(F.upper(address), F.lit(token_pattern), 1), F.lit(-1)
    )


def state_before_zip(address: ColumnOrName) -> Column:
    """Extract the last state code followed by a ZIP code. False positives are rare."""
    return _extract_last_token(
        address, rf"({STATE_PATTERN})[\p{{IsWhite_Space}},]+[0-9]{{5}}"
    )


def last_state_code(address: ColumnOrName) -> Column:
    """Extract the last token matching a state code. False positives include "Ct" (court) and "in"."""
    return _extract_last_token(address, f"({STATE_PATTERN})")


def last_state_name(address: ColumnOrName) -> Column:
    """Extract the last full state name, uppercased. Matches street names too often to use for training."""
    return _extract_last_token(address, f"({STATE_NAME_PATTERN.upper()})")


def zip_code(address: ColumnOrName) -> Column:
    """Extract the last five-digit number; earlier matches are usually house numbers."""
    return _extract_last_token(address, "([0-9]{5})")
