"""Week-ahead forecasts from each series' recent sales, using one global gradient-boosted model.

Each forecast has a Sunday as its ``origin`` and uses the series' history through that date. Rolling means over
recent weeks define a ``level`` and a ``scale``. The model predicts a day's deviation from the level, divided by the
scale, from calendar features and ratios of those means. The ratios are binned, and rows with identical features are
aggregated before training, which does not change the squared-error optimum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.kernels.recent_sales import FEATURES, cell_sums, forecastable_days
from demandtide.models.settings import TreeSettings
from demandtide.models.trees import TreeRegressor
from demandtide.runtime import checkpointed, repartition_by_key

WEEK_AHEAD_SETTINGS = TreeSettings(
    num_round=8, max_depth=4, eta=0.5, min_child_weight=100
)

# Tasks emit features as tinyint; they are upcast to these types for training.
_FEATURE_TYPES = dict.fromkeys(FEATURES, "double") | {
    "weekday": "int",
    "month": "int",
    "size": "bigint",
}
_FEATURE_SCHEMA = ", ".join(f"{name} tinyint" for name in FEATURES)
_DAY_SCHEMA = "order_date date, origin date, actual bigint, recent_mean double, level double, scale double"


@dataclass(frozen=True)
class WeekAheadModel:
    """Global model for the series identified by ``key``. Falls back to each series' level if ``trees`` is None."""

    key: str
    trees: TreeRegressor | None

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        key: str,
        end_date: date,
        settings: TreeSettings = WEEK_AHEAD_SETTINGS,
    ) -> WeekAheadModel:
        """Fit on every forecastable day through ``end_date``. Later data is ignored."""
        schema = f"{_FEATURE_SCHEMA}, excess double, weight double"
        train_df = checkpointed(
            _apply_per_series(daily_df, key, cell_sums, schema, date.min, end_date)
            .withColumns(
                {
                    name: F.col(name).cast(dtype)
                    for name, dtype in _FEATURE_TYPES.items()
                }
            )
            .groupBy(*FEATURES)
            .agg(F.expr("sum(excess) as excess"), F.expr("sum(weight) as weight"))
            .selectExpr(*FEATURES, "excess / weight as lift", "weight")
        )
        return cls(
            key,
            (
                None
                if train_df.isEmpty()
                else TreeRegressor.fit(train_df, "lift", settings, weight="weight")
            ),
        )

    def backtest(
        self, daily_df: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Forecast each day in the range as of its ``origin``, with ``actual``, ``recent_mean`` and ``prediction``."""
        schema = (
            f"key {dict(daily_df.dtypes)[self.key]}, {_DAY_SCHEMA}, {_FEATURE_SCHEMA}"
        )
        features_df = _apply_per_series(
            daily_df, self.key, forecastable_days, schema, start_date, end_date
        )
        scored_df = (
            self.trees.score(features_df)
            if self.trees
            else features_df.withColumn("prediction", F.lit(0.0))
        )
        prediction = "level + scale * prediction as prediction"
        return scored_df.selectExpr(
            f"key as `{self.key}`",
            "order_date",
            "origin",
            "actual",
            "recent_mean",
            prediction,
        )

    def forecast(self, daily_df: DataFrame, origin: date) -> DataFrame:
        """Forecast the seven days after ``origin``, which must be a Sunday. Missing days up to it count as zero."""
        if origin != sunday_on_or_before(origin):
            raise ValueError(f"{origin} is not a Sunday")
        return self.backtest(
            daily_df, origin + timedelta(1), origin + timedelta(7)
        ).drop("actual")

    def write(self, folder: str) -> dict[str, Any]:
        return {"key": self.key, "trees": self.trees and self.trees.write(folder)}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, details: dict[str, Any]
    ) -> WeekAheadModel:
        return cls(
            details["key"],
            details["trees"] and TreeRegressor.read(spark, folder, details["trees"]),
        )


def sunday_on_or_before(day: date) -> date:
    """Return the latest Sunday on or before ``day``."""
    return day - timedelta(day.isoweekday() % 7)


def _apply_per_series(
    daily_df: DataFrame,
    key: str,
    kernel: Callable,
    schema: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Apply ``kernel`` over the date range, passing it each series' sales through ``end_date``.

    Each series is collected into one row, whose size is bounded by the number of dates. Days without sales
    are only materialized inside the task, one chunk at a time.
    """
    epoch_day = F.unix_date("order_date")
    quantity = F.expr("coalesce(bigint(quantity), 0L) as quantity")
    series_df = (
        repartition_by_key(daily_df.filter(F.col("order_date") <= end_date), key)
        .groupBy(F.col(key).alias("key"))
        .agg(
            F.min(epoch_day).alias("start"),
            F.collect_list(F.struct(epoch_day.alias("day"), quantity)).alias("sales"),
        )
        # Sort so that each task's floating-point sums are deterministic across runs.
        .sortWithinPartitions("key")
    )
    epoch_day_bounds = (
        (bound - date(1970, 1, 1)).days for bound in (start_date, end_date)
    )
    return series_df.mapInArrow(partial(kernel, *epoch_day_bounds), schema)
