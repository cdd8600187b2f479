"""Date part extraction and date arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Day-of-week numbers, Monday to Sunday, for each supported numbering convention.
WEEKDAY_NUMBERINGS = {
    "iso": (1, 2, 3, 4, 5, 6, 7),
    "sun1": (2, 3, 4, 5, 6, 7, 1),
    "mon0": (0, 1, 2, 3, 4, 5, 6),
}

# Yearly harmonics start on this date and have a fixed 365-day period, so leap days shift their phase.
CYCLE_ORIGIN = date(2020, 1, 1)
CYCLE_DAYS = 365


def weekday(day: Column | str, numbering: str = "iso") -> Column:
    """Return the day of week using ``iso`` (Monday 1), ``sun1`` (Sunday 1) or ``mon0`` (Monday 0) numbering."""
    if numbering == "iso":
        return F.weekday(day) + 1
    if numbering == "sun1":
        return F.dayofweek(day)
    if numbering == "mon0":
        return F.weekday(day)
    raise ValueError(
        f"weekday numbering {numbering!r} is none of {list(WEEKDAY_NUMBERINGS)}"
    )


def year_month(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``. Formatting is slow, so apply it after aggregating."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Return a consecutive month index for month arithmetic and window ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index)


def days_since(day: Column | str, origin: date = CYCLE_ORIGIN) -> Column:
    """Return the days since ``origin``, negative for earlier dates. The count does not reset each year."""
    return F.datediff(day, F.lit(origin))
