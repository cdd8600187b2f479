"""Daily demand plan: the number of orders, lines and units to generate per day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions import seasons
from demandtide.functions.dates import CYCLE_DAYS, days_since
from demandtide.functions.draws import RandomSampler
from demandtide.operators.series import fill_gaps
from demandtide.operators.spread import explode_date_range

CURVES = ("standard", "two_harmonic")
QUANTITY_NOISE = 0.5


@dataclass(frozen=True)
class DemandShape:
    """Parameters of a demand plan. The defaults describe the standard shop."""

    base_level: float = 200.0
    yearly_amplitude: float = 30.0
    weekday_amplitude: float = seasons.WEEKDAY_AMPLITUDE
    noise: float = 0.85
    lines_base: float = 37.0
    lines_amplitude: float = 1.0
    quantity_base: float = 20.0
    quantity_amplitude: float = 2.0


def build_date_spine(spark: SparkSession, years: range) -> DataFrame:
    """Return one row per ``order_date`` in consecutive ``years``, with a continuous 0-based ``day_index``."""
    return build_date_spine_per_key(spark.range(0, 1, numPartitions=1), years).drop(
        "id"
    )


def build_date_spine_per_key(keys_df: DataFrame, years: range) -> DataFrame:
    """Build a date spine for each row of ``keys_df``. See :func:`build_date_spine`."""
    bounds = (date(years[0], 1, 1), date(years[-1], 12, 31)) if years else (None, None)
    return explode_date_range(
        keys_df, keys_df.columns, *(F.lit(day).cast("date") for day in bounds)
    )


def add_seasonal_factors(
    spine_df: DataFrame, shape: DemandShape = DemandShape()
) -> DataFrame:
    """Add each day's ``month_scale``, ``annual_wave`` and ``weekday_scale``."""
    return spine_df.withColumns(
        {
            "month_scale": seasons.month_scale(F.month("order_date")),
            "annual_wave": F.sin(seasons.year_angle(spine_df.day_index))
            * shape.yearly_amplitude,
            "weekday_scale": seasons.weekday_scale(
                F.weekday("order_date"), shape.weekday_amplitude
            ),
        }
    )


def demand(
    shape: DemandShape = DemandShape(),
    curve: str = "standard",
    sampler: RandomSampler | None = None,
) -> Column:
    """Return the expected daily order count, clipped at zero, with noise added if ``sampler`` is given.

    Requires the columns from :func:`add_seasonal_factors`.
    """
    if curve not in CURVES:
        raise ValueError(f"demand curve {curve!r} is none of {CURVES}")
    base = (
        shape.base_level
        if curve == "standard"
        else seasons.two_harmonic_level(F.col("day_index"))
    )
    level = F.col("annual_wave") + base
    if sampler is not None:
        level = level + sampler.normal("demand") * shape.noise
    return F.greatest(level * F.col("month_scale"), F.lit(0.0))


def build_order_plan(
    spine_df: DataFrame,
    seed: int,
    shape: DemandShape = DemandShape(),
    curve: str = "standard",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the seasonal factors, ``demand``, ``n_orders``, ``lines_per_order`` and ``line_quantity``.

    Yearly seasonality determines the order count, while the weekday scales the order size. Noise is
    sampled independently for each date and ``by`` group.
    """
    sampler = RandomSampler(seed, *by, "order_date")
    year_angle = seasons.year_angle(spine_df.day_index)
    lines = F.sin(year_angle) * shape.lines_amplitude + shape.lines_base
    units = F.cos(year_angle) * shape.quantity_amplitude + shape.quantity_base

    def scale_by_weekday(level: Column) -> Column:
        return F.round(level * F.col("weekday_scale")).cast("bigint")

    count_cols = {
        "n_orders": F.round("demand").cast("bigint"),
        "lines_per_order": scale_by_weekday(lines + sampler.normal("lines")),
        "line_quantity": scale_by_weekday(
            units + sampler.normal("quantity") * QUANTITY_NOISE
        ),
    }
    factors_df = add_seasonal_factors(spine_df, shape)
    return factors_df.withColumn("demand", demand(shape, curve, sampler)).withColumns(
        count_cols
    )


def fit_demand_shape(orders_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the standard curve's ``base_level``, ``yearly_amplitude`` and ``noise`` by least squares.

    Uses each group's daily order counts from its first to its last order. Groups spanning under a year are dropped.
    """
    dated_df = orders_df.filter("order_date is not null")
    daily_df = fill_gaps(
        dated_df.groupBy(*by, "order_date").agg(F.count("*").alias("quantity")), by
    ).select(
        *by,
        (F.col("quantity") / seasons.month_scale(F.month("order_date"))).alias("level"),
        F.sin(seasons.year_angle(days_since("order_date"))).alias("wave"),
    )
    residual_sum_squares = (
        "greatest(1 - regr_r2(level, wave), 0) * regr_syy(level, wave)"
    )
    return (
        daily_df.groupBy(*by)
        .agg(
            F.count("*").alias("n_days"),
            F.regr_intercept("level", "wave").alias("base_level"),
            F.regr_slope("level", "wave").alias("yearly_amplitude"),
            F.expr(f"sqrt(try_divide({residual_sum_squares}, count(*) - 2))").alias(
                "noise"
            ),
        )
        .filter(F.col("n_days") >= CYCLE_DAYS)
    )
