"""Seasonality estimation and forecasting for many time series at once.

Most product series are sparse, so these functions read only the days with sales and treat
missing days as zeros without materializing rows for them.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.functions import seasons
from demandtide.functions.dates import CYCLE_DAYS, CYCLE_ORIGIN, days_since
from demandtide.functions.numeric import angle
from demandtide.kernels.fitting import (
    fit_harmonic_coefficients,
    fit_seasonal_factors,
    forecast_holt_winters,
)
from demandtide.runtime import checkpointed, repartition_per_core

HARMONIC_TERMS = ("base_level", "trend", "year_sin", "year_cos", "week_sin", "week_cos")

# Holt-Winters smoothing parameters for the level, the trend and the weekday effects.
SMOOTHING_RATES = (0.1, 0.01, 0.05)
MIN_SMOOTHING_DAYS = 14


def summarize_weekday_pattern(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each series' peak and low ISO weekday, and its correlation with the expected weekly pattern.

    Ties resolve to the earlier weekday, and the correlation is null if all weekday totals are equal.
    """
    weekday_sums = ", ".join(
        f"sum(if(weekday = {day}, quantity, 0))" for day in range(7)
    )
    stddev_product = "stddev_pop(total) * stddev_pop(expected)"
    return (
        sales.withColumn("weekday", F.weekday("order_date"))
        .groupBy(*by)
        .agg(F.expr(f"array({weekday_sums})").alias("week"))
        .selectExpr(
            *by,
            "int(array_position(week, array_max(week))) as peak_weekday",
            "int(array_position(week, array_min(week))) as low_weekday",
            "posexplode(week) as (weekday, total)",
        )
        .withColumn("expected", seasons.weekday_scale(F.col("weekday")))
        .groupBy(*by, "peak_weekday", "low_weekday")
        .agg(
            F.expr(f"try_divide(covar_pop(total, expected), {stddev_product})").alias(
                "correlation"
            )
        )
    )


def fit_harmonics(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit ``HARMONIC_TERMS`` by least squares and report ``r2`` for each series that spans at least a year."""
    day = days_since("order_date")
    year_angle = seasons.year_angle(day)
    week_angle = angle(F.weekday("order_date"), 7)
    terms = [
        F.lit(1.0),
        day / CYCLE_DAYS,
        F.sin(year_angle),
        F.cos(year_angle),
        F.sin(week_angle),
        F.cos(week_angle),
    ]
    origin_weekday = CYCLE_ORIGIN.weekday()

    @F.arrow_udf("array<double>")
    def solve_least_squares(
        first_day: pa.Array, n_days: pa.Array, moments: pa.Array
    ) -> pa.Array:
        return fit_harmonic_coefficients(
            first_day, n_days, moments, CYCLE_DAYS, origin_weekday
        )

    series_stats = (
        daily.groupBy(*by)
        .agg(
            F.min(day).alias("first_day"),
            (F.max(day) - F.min(day) + 1).cast("bigint").alias("n_days"),
            F.array(*(F.sum(term * daily.quantity) for term in terms)).alias("moments"),
            F.count("*").alias("n_sold"),
            F.avg("quantity").alias("sold_mean"),
            F.var_pop("quantity").alias("sold_variance"),
        )
        .filter(F.col("n_days") >= CYCLE_DAYS)
    )
    # The sum of squares within the days with sales, plus that between them and the implicit zero days.
    total_sum_of_squares = (
        "n_sold * (sold_variance + pow(sold_mean, 2) * (n_days - n_sold) / n_days)"
    )
    coefficients = (
        f"fit[{index}] as {name}" for index, name in enumerate(HARMONIC_TERMS)
    )
    fitted = repartition_per_core(series_stats, *by).withColumn(
        "fit", solve_least_squares("first_day", "n_days", "moments")
    )
    return fitted.selectExpr(
        *by,
        "n_days",
        *coefficients,
        f"try_divide(fit[6], {total_sum_of_squares}) as r2",
    )


def smooth_week_ahead(
    daily: DataFrame,
    by: Sequence[str],
    smoothing_rates: tuple[float, float, float] = SMOOTHING_RATES,
) -> DataFrame:
    """Forecast the seven days after the latest date across all series with additive Holt-Winters.

    The first week initializes the level and weekday effects; series shorter than two weeks are
    dropped. Each series is collected into one row with at most one entry per calendar day.
    """

    @F.arrow_udf("array<double>")
    def forecast(days_before_end: pa.Array, values: pa.Array) -> pa.Array:
        return forecast_holt_winters(days_before_end, values, smoothing_rates)

    series_history = checkpointed(
        daily.groupBy(*by).agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.collect_list(F.struct("order_date", "quantity")).alias("days"),
        )
    )
    end_date = F.lit(series_history.agg(F.max("last_day")).first()[0]).cast("date")
    days_before_end = F.transform(
        "days.order_date", lambda day: F.datediff(end_date, day)
    )
    horizon = F.col("pos") + 1
    return (
        series_history.filter(
            F.datediff(end_date, "first_day") + 1 >= MIN_SMOOTHING_DAYS
        )
        .select(
            *by,
            F.posexplode(forecast(days_before_end, "days.quantity")).alias(
                "pos", "forecast"
            ),
        )
        .select(
            *by,
            horizon.alias("horizon"),
            F.date_add(end_date, horizon).alias("forecast_date"),
            "forecast",
        )
    )


def fit_factors(
    daily: DataFrame, series_col: str, group_col: str, n_iterations: int = 10
) -> DataFrame:
    """Fit month and weekday factors, normalized to a mean of 1, shared by all series in each group.

    Positive daily totals are modelled as series level * month factor * weekday factor, between each
    series' first and last sale, so that launches and discontinuations aren't mistaken for seasonality.
    Series with the same active date range are equivalent to a single series. They are pre-aggregated, so
    a group's task size is bounded by the number of date ranges rather than the number of series.
    """

    def fit_group(key: tuple, span_totals: pa.Table, day_totals: pa.Table) -> pa.Table:
        return fit_seasonal_factors(key, span_totals, day_totals, n_iterations)

    total_quantity = F.sum("quantity").alias("quantity")
    day = F.unix_date("order_date")
    day_totals = daily.groupBy(F.col(group_col).alias("group"), day.alias("day")).agg(
        total_quantity
    )
    span_totals = (
        daily.groupBy(group_col, series_col)
        .agg(
            F.min(day).alias("first_day"), F.max(day).alias("last_day"), total_quantity
        )
        .groupBy(F.col(group_col).alias("group"), "first_day", "last_day")
        .agg(total_quantity)
    )
    schema = f"group {dict(daily.dtypes)[group_col]}, kind string, position int, factor double"
    factors = (
        span_totals.groupBy("group")
        .cogroup(day_totals.groupBy("group"))
        .applyInArrow(fit_group, schema)
    )
    return factors.withColumnRenamed("group", group_col)


def compute_monthly_profiles(
    sales: DataFrame, by: Sequence[str], min_lines: int
) -> DataFrame:
    """Compute each series' ``profile``, the share of its positive sales in each of the twelve calendar months.

    Series with fewer than ``min_lines`` positive lines are dropped as too sparse to show a pattern.
    """
    shares = ", ".join(
        f"sum(if(month = {month}, quantity, 0)) / sum(quantity)"
        for month in range(1, 13)
    )
    return (
        sales.filter("quantity > 0")
        .withColumn("month", F.month("order_date"))
        .groupBy(*by)
        .agg(F.count("*").alias("n_lines"), F.expr(f"array({shares})").alias("profile"))
        .filter(F.col("n_lines") >= min_lines)
        .drop("n_lines")
    )
