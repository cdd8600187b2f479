"""Parse and format dates and numbers in CSV exports and user-entered requests.

Parsers return null for invalid input and never raise. They are independent of the
session's locale, time zone and date parser policy.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as written in DD-MON-YY.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# The 100-year window used to resolve two-digit years.
FIRST_SHORT_YEAR, LAST_SHORT_YEAR = 1950, 2049

SHORT_DAY_PATTERN = "[0-9]{2}-[A-Za-z]{3}-[0-9]{2}"
DAY_PATTERN = SHORT_DAY_PATTERN + "([0-9]{2})?"
YEAR_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + "([.][0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII characters can't be case-mapped to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def unquote(field: Column) -> Column:
    """Strip leading and trailing spaces and double quotes from a CSV field."""
    return F.btrim(field, F.lit(' "'))


def named_month(date_text: Column) -> Column:
    """Extract the month number (1-12) from ``DD-MON-...``, ignoring case. Return 0 for an unknown month."""
    month_name = ascii_upper(F.substring(date_text, 4, 3))
    return F.array_position(F.lit(list(MONTH_NAMES)), month_name).cast("int")


def parse_day(text: Column, pattern: str = SHORT_DAY_PATTERN) -> Column:
    """Parse a valid ``DD-MON-YY`` date. Pass ``DAY_PATTERN`` to also accept ``DD-MON-YYYY``."""
    day = F.substring(text, 1, 2).try_cast("int")
    raw_year = F.substring(text, 8, 4).try_cast("int")
    expanded_year = F.pmod(raw_year - FIRST_SHORT_YEAR, 100) + FIRST_SHORT_YEAR
    year = F.when(F.length(text) == len("DD-MON-YY"), expanded_year).when(
        raw_year > 0, raw_year
    )
    zero = F.lit(0)
    timestamp = F.try_make_timestamp_ntz(year, named_month(text), day, zero, zero, zero)
    return F.when(matches(text, pattern), timestamp.cast("date"))


def parse_year_month(text: Column) -> Column:
    """Return the string unchanged if it is ``YYYY-MM`` with a month from 01 to 12, otherwise null."""
    return F.when(matches(text, YEAR_MONTH_PATTERN), text)


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits, which always fit in a bigint."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double in the :func:`parse_integer` format with an optional fractional part."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def has_short_year(day: Column | str) -> Column:
    """Check whether the date round-trips through ``DD-MON-YY`` without changing century."""
    return F.year(day).between(FIRST_SHORT_YEAR, LAST_SHORT_YEAR)


def format_day(day: Column | str) -> Column:
    """Format a date as ``DD-MON-YY``, such as ``07-MAR-22``."""
    dash = F.lit("-")
    month = F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))
    year = F.pmod(F.year(day), 100)
    return F.concat(
        _two_digits(F.dayofmonth(day)), dash, month, dash, _two_digits(year)
    )


def format_hundredths(value: Column) -> Column:
    """Format a number with up to 2 decimal places and no exponent or trailing zeros: 700, 41.5, 0.25."""
    return F.regexp_replace(value.cast("decimal(38,2)").cast("string"), "[.]00$|0$", "")


def _two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
