"""Calendar features and time-based train/test splits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.dates import weekday
from demandtide.functions.numeric import angle

CALENDAR_FEATURES = ("weekday", "quarter", "month", "year")

# Dates on or after this cutoff are held out from training, unless a job overrides it.
DEFAULT_CUTOFF = date(2024, 1, 1)


def add_calendar_features(
    rows: DataFrame, date_col: str = "order_date", numbering: str = "sun1"
) -> DataFrame:
    """Add ``weekday`` in the given numbering, ``quarter``, ``month`` and ``year``."""
    date_parts = (
        weekday(date_col, numbering),
        F.quarter(date_col),
        F.month(date_col),
        F.year(date_col),
    )
    return rows.withColumns(dict(zip(CALENDAR_FEATURES, date_parts)))


def cyclical_encode(
    rows: DataFrame, name: str, position: Column, period: float
) -> DataFrame:
    """Add ``<name>_sin`` and ``<name>_cos``, so that the end of a cycle is adjacent to its start."""
    radians = angle(position, period)
    return rows.withColumns(
        {f"{name}_sin": F.sin(radians), f"{name}_cos": F.cos(radians)}
    )


def time_split(
    rows: DataFrame, cutoff: date = DEFAULT_CUTOFF, date_col: str = "order_date"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows on or after it. Rows with a null date are dropped."""
    return rows.filter(F.col(date_col) < cutoff), rows.filter(F.col(date_col) >= cutoff)


def split_label(cutoff: date = DEFAULT_CUTOFF, date_col: str = "order_date") -> Column:
    """Label each row ``train`` or ``test``, consistent with :func:`time_split`."""
    return F.when(F.col(date_col) < cutoff, "train").when(
        F.col(date_col) >= cutoff, "test"
    )
