"""Out-of-sample model evaluation: backtesting, holdout scoring and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.functions.draws import RandomSampler
from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import TreeSettings
from demandtide.models.trees import TreeClassifier
from demandtide.operators.baselines import predict_seasonal_mean
from demandtide.operators.metrics import accuracy
from demandtide.operators.spread import add_row_numbers
from demandtide.runtime import checkpointed, map_concurrently


def backtest_by_year(daily_df: DataFrame, config: Recipe) -> DataFrame:
    """Backtest ``config`` on each ``year`` of a single series except the first, training on all prior years.

    ``baseline_rmse`` is the error of the month-and-weekday mean over the same training days. Each
    test year is passed to the trainer as a separate series, so all models are fitted in parallel.
    """
    # The date range bounds the number of years, and therefore how often each row is replicated.
    years = sorted(
        row[0] for row in daily_df.select(F.year("order_date")).distinct().collect()
    )
    trials_df = daily_df.withColumn(
        "trial", F.explode(F.lit(years[1:]).cast("array<int>"))
    )
    trials_df = trials_df.filter("year(order_date) <= trial")
    is_training = F.expr("year(order_date) < trial")
    model = CalendarModel.fit(trials_df.filter(is_training), config, ["trial"])
    metrics_df = accuracy(model.score_cases(trials_df.filter(~is_training)), ["trial"])
    baseline_df = (
        predict_seasonal_mean(trials_df, ["trial"], is_training)
        .groupBy("trial")
        .agg(
            F.count_if(is_training).alias("n_train"),
            F.expr("sqrt(avg(pow(prediction - quantity, 2)))").alias("baseline_rmse"),
        )
    )
    return metrics_df.join(baseline_df, "trial").selectExpr(
        "trial as year", "n_train", "n as n_test", "baseline_rmse", "mae", "rmse", "r2"
    )


def compute_holdout_rmse(
    train_df: DataFrame, holdout_df: DataFrame, configs: Sequence[Recipe]
) -> list[float | None]:
    """Return each config's holdout RMSE on a single series. Entries are None if either DataFrame is empty."""
    trial = F.expr(f"explode(sequence(0, {len(configs) - 1}))")
    configs_by_trial = {(index,): config for index, config in enumerate(configs)}
    model = CalendarModel.fit(
        train_df.withColumn("trial", trial), configs_by_trial, ["trial"]
    )
    scored_df = model.score_cases(holdout_df.withColumn("trial", trial))
    rmse_by_trial = dict(
        accuracy(scored_df, ["trial"]).select("trial", "rmse").collect()
    )
    return [rmse_by_trial.get(index) for index in range(len(configs))]


def assign_folds(labelled_df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` stratified by ``target``. Within each class, fold sizes differ by at most one row.

    Rows are sorted by class, in seeded random order within each class, and assigned to folds round-robin.
    """
    randomized_df = labelled_df.withColumn(
        "_lot", RandomSampler(seed, "case_id").bits("fold")
    )
    numbered_df, _ = add_row_numbers(
        randomized_df, ["target", "_lot", "case_id"], "_place"
    )
    return numbered_df.selectExpr(
        *labelled_df.columns, f"int(_place % {n_folds}) + 1 as fold"
    )


def cross_validate(
    df: DataFrame, settings: TreeSettings, n_folds: int, seed: int
) -> DataFrame:
    """Cross-validate a classifier, returning each labelled row with its ``fold`` and out-of-fold ``prediction``."""
    folds_df = checkpointed(
        assign_folds(df.filter("target is not null"), n_folds, seed)
    )
    if folds_df.isEmpty():
        return folds_df.withColumn("prediction", F.col("target"))

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        model = TreeClassifier.fit(
            folds_df.filter(~is_held_out).drop("fold"), settings, seed=seed
        )
        return model.score(folds_df.filter(is_held_out))

    return reduce(
        DataFrame.union,
        map_concurrently(df.sparkSession, predict_fold, range(1, n_folds + 1)),
    )
