"""Jobs that evaluate and tune the daily forecast models."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import ENCODINGS, CalendarModel, Recipe
from demandtide.models.settings import (
    FORECAST_SETTINGS,
    REGRESSION_TRAINER,
    TreeSettings,
    load_tree_settings,
)
from demandtide.models.trees import CURVE_SCHEMA, TreeRegressor
from demandtide.models.validation import backtest_by_year, compute_holdout_rmse
from demandtide.operators.features import (
    CALENDAR_FEATURES,
    DEFAULT_CUTOFF,
    add_calendar_features,
    time_split,
)
from demandtide.operators.sales import daily_totals, aggregate_store_daily_sales
from demandtide.runtime import checkpointed, run_concurrently, create_small_df
from demandtide.sources.inputs import SCHEMAS, Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse

DEFAULT_VALIDATION_START = date(2023, 1, 1)

# Ordered from simplest to most complex, so ties go to the simpler candidate.
CANDIDATES = tuple(
    Recipe(TreeSettings(num_round, max_depth, eta), encoding=encoding)
    for max_depth in (3, 6)
    for num_round, eta in ((10, 0.3), (50, 0.1))
    for encoding in ENCODINGS
)

SEARCH_SCHEMA = (
    "max_depth int, num_round int, encoding string, eta double, "
    "validation_rmse double, chosen boolean, test_rmse double"
)


def forecast_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    validation_start: date = DEFAULT_VALIDATION_START,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = FORECAST_SETTINGS,
    patience: int = 50,
    model_name: str = "early_stopped_forecast",
) -> DataFrame:
    """Train with early stopping on the validation split, save the best model, and return per-round errors.

    The test split, from ``cutoff`` onward, is only scored: it affects neither training nor early stopping.
    """
    daily = _daily(spark, data_dir)
    train_val, _ = time_split(daily, cutoff)
    train, validation = time_split(train_val, validation_start)
    config = Recipe(settings, patience=patience)
    model = CalendarModel.fit(train, config, validation=validation, keep_history=True)
    ModelStore(Warehouse(spark, output_dir)).save(model_name, model)

    day = F.col("order_date")
    split = (
        F.when(day >= cutoff, "test")
        .when(day >= validation_start, "validation")
        .otherwise("train")
    )
    rmse_by_split = (
        F.expr(
            f"sqrt(avg(error * error) filter (where side = '{name}')) as {name}_rmse"
        )
        for name in ("train", "validation", "test")
    )
    return (
        model.score_each_round(daily.withColumn("side", split))
        .withColumn("error", F.expr("prediction - quantity"))
        .groupBy("round_no")
        .agg(
            *rmse_by_split,
            F.expr("avg(abs(error)) filter (where side = 'test') as test_mae"),
            F.bool_or("is_best").alias("is_best"),
        )
    )


def store_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    validation_start: date = DEFAULT_VALIDATION_START,
    cutoff: date = DEFAULT_CUTOFF,
    set_name: str = "forecast_quick",
    patience: int = 5,
    model_name: str = "store_regressor",
) -> DataFrame:
    """Train and save one early-stopped regressor on all stores' daily sales, and return its learning curve.

    Stores are target-encoded by their mean daily training quantity. The loss is the settings set's ``eval_metric``.
    The curve covers every round until training stopped; ``is_best`` marks the saved round.
    """
    inputs = Inputs(spark, data_dir)
    model_store = ModelStore(Warehouse(spark, output_dir))
    daily = aggregate_store_daily_sales(*inputs.sales(), inputs.read("sales_agents"))
    training_quantity = F.when(
        F.col("order_date") < validation_start, F.col("quantity")
    )
    store_mean = F.avg(training_quantity).over(Window.partitionBy("store_id"))
    features, settings = run_concurrently(
        spark,
        lambda: checkpointed(
            add_calendar_features(daily)
            .withColumn("level", store_mean)
            .drop("store_id")
        ),
        lambda: load_tree_settings(
            inputs.read("model_settings"), set_name, trainer=REGRESSION_TRAINER
        ),
    )
    train_val, test = time_split(features, cutoff)
    train, validation = time_split(train_val, validation_start)
    if train.isEmpty():
        return create_small_df(spark, [], CURVE_SCHEMA)
    # Collapse days with identical features into one weighted row, unless the settings count or sample individual days.
    group_by_day = settings.subsample < 1 or settings.min_child_weight > 1
    grouped = train.groupBy(
        "level",
        *CALENDAR_FEATURES,
        F.when(F.lit(group_by_day), F.col("order_date")).alias("day"),
    )
    weighted = grouped.agg(
        F.avg("quantity").alias("quantity"), F.count("*").alias("n_days")
    )
    model = TreeRegressor.fit(
        weighted,
        "quantity",
        settings,
        "day",
        "n_days",
        validation,
        patience,
        keep_history=True,
    )
    splits = {"train": train, "validation": validation, "test": test}
    curve, _ = run_concurrently(
        spark,
        lambda: model.learning_curve(splits, settings.eval_metric, every=1),
        lambda: model_store.save(model_name, model.cut_after(model.best_round)),
    )
    return curve


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, settings: TreeSettings = FORECAST_SETTINGS
) -> DataFrame:
    """Run a yearly expanding-window backtest of the forecast against the seasonal mean baseline."""
    return backtest_by_year(_daily(spark, data_dir), Recipe(settings))


def forecast_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    validation_start: date = DEFAULT_VALIDATION_START,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Select the best of ``CANDIDATES`` by validation RMSE, then retrain it and evaluate it once on the test split.

    The best config is written to ``chosen_settings`` using the settings table's schema: its tree
    settings as the ``forecast`` set, and its encoding as the ``forecast_features`` set.
    """
    train_val, test = time_split(_daily(spark, data_dir), cutoff)
    val_rmse = dict(
        zip(
            CANDIDATES,
            compute_holdout_rmse(*time_split(train_val, validation_start), CANDIDATES),
        )
    )
    best_config = min(
        CANDIDATES,
        key=lambda config: math.inf if val_rmse[config] is None else val_rmse[config],
    )
    tuned_params = ("num_round", "max_depth", "eta")
    settings_rows = [
        ("forecast", name, str(getattr(best_config.settings, name)))
        for name in tuned_params
    ]
    settings_rows.append(("forecast_features", "encoding", best_config.encoding))
    table = Warehouse(spark, output_dir).table("chosen_settings")
    (test_rmse,), _ = run_concurrently(
        spark,
        lambda: compute_holdout_rmse(train_val, test, [best_config]),
        lambda: table.replace(
            create_small_df(spark, settings_rows, SCHEMAS["model_settings"])
        ),
    )

    def build_result_row(config: Recipe) -> tuple:
        settings = config.settings
        is_best = config == best_config
        param_values = (
            settings.max_depth,
            settings.num_round,
            config.encoding,
            settings.eta,
        )
        return (
            *param_values,
            val_rmse[config],
            is_best,
            test_rmse if is_best else None,
        )

    return create_small_df(
        spark, [build_result_row(config) for config in CANDIDATES], SEARCH_SCHEMA
    )


def forecast_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = FORECAST_SETTINGS,
) -> DataFrame:
    """Rank the four calendar features by gain, the reduction in training error from their splits."""
    train, _ = time_split(daily_totals(*Inputs(spark, data_dir).sales()), cutoff)
    return CalendarModel.fit(train, Recipe(settings)).importance()


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(daily_totals(*Inputs(spark, data_dir).sales()).drop("n_lines"))
