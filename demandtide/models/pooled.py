"""A boosted-tree model pooled across many series, so that sparse series share their group's seasonality.

A series is described by its ``level`` (mean daily sales), its ``scale`` (mean absolute sales) and
the month and weekday effects of its group. The trees predict a day's normalized deviation,
``(quantity - level) / scale``. Days with identical features are aggregated before training, so the
training table grows with the number of groups and years, not with the number of series.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.models.settings import TreeSettings
from demandtide.models.trees import TreeRegressor
from demandtide.operators.features import CALENDAR_FEATURES, add_calendar_features
from demandtide.operators.joins import partitioned_join, join_dimension
from demandtide.operators.spread import explode_date_range
from demandtide.runtime import checkpointed

# The effects capture most of the seasonality, so a few rounds at a high learning rate fit as well as many at a low one.
POOLED_SETTINGS = TreeSettings(num_round=6, max_depth=4, eta=0.7)

_FEATURES = (*CALENDAR_FEATURES, "size", "month_effect", "weekday_effect")


@dataclass(frozen=True)
class PooledModel:
    """A shared tree model and the features (``traits``) of each trained series, identified by ``key``.

    If the training data has no sales, there are no trees and each series is forecast at its level.
    """

    key: str
    traits: DataFrame
    trees: TreeRegressor | None

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        key_col: str,
        group_col: str,
        end_date: date,
        settings: TreeSettings = POOLED_SETTINGS,
    ) -> PooledModel:
        """Train on each series from its first observation through ``end_date``, treating missing days as zero.

        ``group_col`` may be null, and must be the same for all rows with the same ``key_col`` value.
        """
        levels_df = checkpointed(
            _compute_series_levels(daily_df, key_col, group_col, end_date)
        )
        cells_df = checkpointed(
            _aggregate_calendar_cells(daily_df, levels_df, key_col, end_date)
        )
        effects_df = checkpointed(
            cells_df.groupBy("group").agg(_effects("month", 12), _effects("weekday", 7))
        )
        train_df = _with_effects(cells_df.join(effects_df, "group"))
        train_df = train_df.selectExpr(*_FEATURES, "excess / scale as lift", "scale")
        trees = (
            None
            if cells_df.isEmpty()
            else TreeRegressor.fit(train_df, "lift", settings, weight="scale")
        )
        return cls(
            key_col,
            join_dimension(levels_df, effects_df, "group", "left").drop(
                "group", "first_day"
            ),
            trees,
        )

    def forecast(self, start_date: date, end_date: date) -> DataFrame:
        """Return the ``prediction`` for every trained series and ``order_date`` in the date range."""
        dates_df = explode_date_range(
            self.traits, [self.key], F.lit(start_date), F.lit(end_date)
        )
        if self.trees is None:
            return dates_df.selectExpr(self.key, "order_date", "level as prediction")
        scored_df = self.trees.score(_with_effects(add_calendar_features(dates_df)))
        return scored_df.selectExpr(
            self.key, "order_date", "level + scale * prediction as prediction"
        )

    def write(self, path: str) -> dict[str, Any]:
        self.traits.write.parquet(f"{path}/traits")
        return {"key": self.key, "trees": self.trees and self.trees.write(path)}

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> PooledModel:
        trees = metadata["trees"] and TreeRegressor.read(spark, path, metadata["trees"])
        return cls(metadata["key"], spark.read.parquet(f"{path}/traits"), trees)


def _compute_series_levels(
    daily_df: DataFrame, key_col: str, group_col: str, end_date: date
) -> DataFrame:
    start_date = F.min("order_date")
    n_days = F.datediff(F.lit(end_date), start_date) + 1
    return (
        # Hash the group so that a null group also gets a non-null join key.
        daily_df.groupBy(key_col, F.xxhash64(group_col).alias("group"))
        .agg(
            start_date.alias("first_day"),
            (F.sum("quantity") / n_days).alias("level"),
            (F.sum(F.abs("quantity")) / n_days).alias("scale"),
        )
        .withColumn("size", F.floor(F.log2("scale")))
    )


def _aggregate_calendar_cells(
    daily_df: DataFrame, levels_df: DataFrame, key_col: str, end_date: date
) -> DataFrame:
    """Sum ``excess`` (units sold minus series levels) and ``scale`` by group, size and calendar cell."""
    sales_df = partitioned_join(
        daily_df.select(key_col, "order_date", "quantity"),
        levels_df.select(key_col, "group", "size"),
        [key_col],
    )
    # Pre-aggregate series with the same start date before exploding the date range.
    cohorts_df = levels_df.groupBy("group", "size", "first_day").agg(
        F.sum("level").alias("level"), F.sum("scale").alias("scale")
    )
    baseline_df = explode_date_range(
        cohorts_df, ["group", "size", "first_day"], F.col("first_day"), F.lit(end_date)
    )
    return (
        add_calendar_features(
            sales_df.unionByName(baseline_df, allowMissingColumns=True)
        )
        .groupBy("group", "size", *CALENDAR_FEATURES)
        .agg(
            F.expr("coalesce(sum(quantity), 0) - sum(level) as excess"),
            F.sum("scale").alias("scale"),
        )
        .filter("scale > 0")
    )


def _effects(date_part: str, n_values: int) -> Column:
    ratio_exprs = (
        f"sum(excess) filter (where {date_part} = {value}) / sum(scale) filter (where {date_part} = {value})"
        for value in range(1, n_values + 1)
    )
    return F.expr(f"array({', '.join(ratio_exprs)})").alias(f"{date_part}_effects")


def _with_effects(df: DataFrame) -> DataFrame:
    date_parts = ("month", "weekday")
    return df.withColumns(
        {f"{part}_effect": F.expr(f"{part}_effects[{part} - 1]") for part in date_parts}
    )
