"""Jobs that evaluate logged forecasts and compute a baseline to benchmark them against."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.operators import baselines, metrics
from demandtide.operators.features import DEFAULT_CUTOFF
from demandtide.operators.sales import aggregate_product_daily_sales
from demandtide.sources.inputs import Inputs

FORECAST_KEY = ("series_id", "model_name")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and both R-squared variants for each logged forecast."""
    return metrics.accuracy(_scores(spark, data_dir), FORECAST_KEY)


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by month and weekday, across all logged series."""
    return metrics.compute_error_breakdown(_scores(spark, data_dir), ["model_name"])


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "nightly",
    second: str = "notebook",
) -> DataFrame:
    """Identify the more accurate of two models for each series, using only the days that both scored."""
    return metrics.compare_models(
        _scores(spark, data_dir), ["series_id"], first, second
    )


def worst_forecast_days(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return the ``n`` days with the largest forecast error for each series and model."""
    return metrics.get_largest_error_days(_scores(spark, data_dir), FORECAST_KEY, n)


def seasonal_mean_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each product's daily sales from ``cutoff`` onwards using its historical month-and-weekday mean.

    Without matching history, falls back to the product's weekday mean, then to its overall mean.
    """
    daily = aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    fallback_levels = {
        "month_weekday": ("weekday", "month"),
        "weekday": ("weekday",),
        "product": (),
    }
    return baselines.predict_seasonal_mean(
        daily, ["product_id"], F.col("order_date") < cutoff, fallback_levels
    )


def seasonal_mean_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the month-and-weekday mean for each product, predicting each year from the preceding years."""
    daily = aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    return baselines.backtest_seasonal_mean(daily, ["product_id"])


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(Inputs(spark, data_dir).read("forecast_log"))
