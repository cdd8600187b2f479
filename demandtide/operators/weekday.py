"""The month-by-weekday report of mean daily sales, in long and wide format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.functions.dates import WEEKDAY_NAMES, weekday, year_month
from demandtide.functions.numeric import WIDE_INTEGER, rounded_quotient

REPORT_SCHEMA = ", ".join(
    ["year_month string", *(f"{day} double" for day in WEEKDAY_NAMES)]
)

# Cast first: quantity * n_orders can overflow a bigint even when both operands fit.
_WEIGHTED_QUANTITY = f"cast(quantity as {WIDE_INTEGER}) * n_orders"


def compute_weekday_means(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the daily totals per month and ISO weekday, both weighted by ``n_orders`` and unweighted."""
    month = F.trunc("order_date", "month").alias("year_month")
    return (
        daily.groupBy(*by, month, weekday("order_date").alias("weekday"))
        .agg(
            F.count("*").alias("n_days"),
            rounded_quotient(f"sum({_WEIGHTED_QUANTITY})", "sum(n_orders)").alias(
                "weighted_avg"
            ),
            rounded_quotient("sum(quantity)", "count(*)").alias("plain_avg"),
            F.sum("n_orders").alias("n_orders"),
        )
        .withColumn("year_month", year_month("year_month"))
        .select(
            *by,
            "year_month",
            "weekday",
            "n_days",
            "n_orders",
            "weighted_avg",
            "plain_avg",
        )
    )


def weekday_report(
    daily: DataFrame, by: Sequence[str] = (), weighted: bool = True
) -> DataFrame:
    """Return one row per month, with each weekday's mean daily total in columns ``mon`` to ``sun``.

    If ``weighted``, each day is weighted by ``n_orders``. Weekdays with no data are null.
    Conditional aggregation averages and pivots in a single shuffle.
    """
    value, weight = (_WEIGHTED_QUANTITY, "n_orders") if weighted else ("quantity", "1")
    sums = [
        F.expr(f"sum({expr}) filter (where weekday = {iso_weekday}) as {day}_{suffix}")
        for iso_weekday, day in enumerate(WEEKDAY_NAMES, 1)
        for suffix, expr in (("total", "value"), ("weight", weight))
    ]
    means = [
        rounded_quotient(f"{day}_total", f"{day}_weight").alias(day)
        for day in WEEKDAY_NAMES
    ]
    return (
        daily.withColumns({"weekday": weekday("order_date"), "value": F.expr(value)})
        .groupBy(*by, F.trunc("order_date", "month").alias("month"))
        .agg(*sums)
        .select(*by, year_month("month").alias("year_month"), *means)
    )


def unpivot_weekdays(report: DataFrame) -> DataFrame:
    """Unpivot each report row into seven rows of ISO ``weekday`` and ``avg_quantity``, preserving nulls."""
    id_cols = [name for name in report.columns if name not in WEEKDAY_NAMES]
    stack_args = ", ".join(
        f"{iso_weekday}, {name}" for iso_weekday, name in enumerate(WEEKDAY_NAMES, 1)
    )
    return report.selectExpr(
        *id_cols, f"stack(7, {stack_args}) as (weekday, avg_quantity)"
    )


def compute_value_range(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each report's minimum (``lo``) and maximum (``hi``) value, for scaling a chart axis."""
    lo, hi = _min_max_exprs()
    return report.groupBy(*by).agg(lo.alias("lo"), hi.alias("hi"))


def with_value_range(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``lo`` and ``hi`` to every row; see :func:`compute_value_range`.

    A report has one row per month, so window partitions are small.
    """
    lo, hi = _min_max_exprs()
    report_window = Window.partitionBy(*by)
    return report.withColumns(
        {"lo": lo.over(report_window), "hi": hi.over(report_window)}
    )


def get_distinct_months(df: DataFrame) -> DataFrame:
    """Return the distinct months of ``order_date``, as month start dates in ``month``."""
    return df.select(F.trunc("order_date", "month").alias("month")).distinct()


def filter_to_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Keep the rows whose ``order_date`` falls in ``months``, as returned by :func:`get_distinct_months`.

    With one row per month, ``months`` is small enough to broadcast.
    """
    return df.join(
        F.broadcast(months),
        F.trunc("order_date", "month") == F.col("month"),
        "left_semi",
    )


def _min_max_exprs() -> tuple[Column, Column]:
    return F.min(F.least(*WEEKDAY_NAMES)), F.max(F.greatest(*WEEKDAY_NAMES))
