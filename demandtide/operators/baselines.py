"""Seasonal-mean baseline forecasts for benchmarking trained models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.runtime import repartition_by_key

# Maps each level's name to its grouping columns, ordered from most to least specific.
DEFAULT_FALLBACK_LEVELS: Mapping[str, Sequence[str]] = {
    "month_weekday": ("weekday", "month"),
    "all": (),
}


def predict_seasonal_mean(
    daily_df: DataFrame,
    by: Sequence[str],
    is_training: Column,
    fallback_levels: Mapping[str, Sequence[str]] = DEFAULT_FALLBACK_LEVELS,
) -> DataFrame:
    """Predict each non-training day as the training mean of the first fallback level that has data.

    Adds ``prediction`` and ``basis``, the name of the level used or ``none``; both are null on training days.
    """
    train_quantity = F.when(is_training, F.col("quantity"))
    means = {
        name: F.avg(train_quantity).over(Window.partitionBy(*by, *cols))
        for name, cols in fallback_levels.items()
    }
    level_names = [F.when(mean.isNotNull(), name) for name, mean in means.items()]
    return _repartition_and_sort(daily_df, by).select(
        *daily_df.columns,
        F.when(~is_training, F.coalesce(*means.values())).alias("prediction"),
        F.when(~is_training, F.coalesce(*level_names, F.lit("none"))).alias("basis"),
    )


def backtest_seasonal_mean(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute error metrics for each ``year`` of a series except the first, predicting from all prior years.

    Each day is predicted as the historical mean for its month and weekday, falling back to the overall
    historical mean. Expanding windows cover all years at once, without replicating the series per year.
    """

    def prior_years_window(*cols: str) -> Window:
        return (
            Window.partitionBy(*by, *cols)
            .orderBy("year")
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    mean = F.avg("quantity")
    return (
        _repartition_and_sort(daily_df, by)
        .withColumn("seasonal", mean.over(prior_years_window("weekday", "month")))
        .withColumns(
            {
                "overall": mean.over(prior_years_window()),
                "n_train": F.count("*").over(prior_years_window()),
            }
        )
        .filter("n_train > 0")
        .withColumn("error", F.expr("coalesce(seasonal, overall) - quantity"))
        .groupBy(*by, "year", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.expr("avg(abs(error)) as mae"),
            F.expr("sqrt(avg(error * error)) as rmse"),
            F.avg("error").alias("bias"),
        )
    )


def _repartition_and_sort(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by series, add date parts and sort, so that all per-series windows share one shuffle and sort."""
    date_parts = {
        "weekday": F.weekday("order_date"),
        "month": F.month("order_date"),
        "year": F.year("order_date"),
    }
    partitioned_df = repartition_by_key(daily_df, *by) if by else daily_df
    return partitioned_df.withColumns(date_parts).sortWithinPartitions(*by, *date_parts)
