"""Validation of queued requests for one day's batch of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.functions.text import DAY_PATTERN, matches, named_month, parse_day


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, add a ``status`` and parse ``sale_date`` into ``order_date`` where it is valid.

    The status is the first of ``missing_date``, ``bad_format``, ``invalid_month``, ``invalid_day``
    and ``invalid_count`` that applies, or ``ok``. Counts may be zero but not null or negative.
    """
    date_text = F.trim("sale_date")
    status = (
        F.when(date_text.isNull() | (date_text == ""), "missing_date")
        .when(~matches(date_text, DAY_PATTERN), "bad_format")
        .when(named_month(date_text) == 0, "invalid_month")
        .when(F.isnull("order_date"), "invalid_day")
        .when(F.expr("n_orders >= 0 and lines_per_order >= 0 and quantity >= 0"), "ok")
        .otherwise("invalid_count")
    )
    parsed = requests.distinct().withColumn(
        "order_date", parse_day(date_text, DAY_PATTERN)
    )
    return parsed.withColumn("status", status)


def flag_known_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Add the ``year`` of each row's ``order_date`` and ``is_known_year``, true if it appears in ``years``."""
    known_years = years.select("year", F.lit(True).alias("is_known_year")).distinct()
    # The number of distinct years is bounded, so they are always safe to broadcast.
    flagged = df.withColumn("year", F.year("order_date")).join(
        F.broadcast(known_years), "year", "left"
    )
    return flagged.fillna({"is_known_year": False})
