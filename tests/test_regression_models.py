"""Tests for the calendar model, checked against row-level reference boosting, and the general tree regressor."""

import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandtide.models import trees
from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import (
    CALENDAR_TRAINER,
    CLASSIFICATION_TRAINER,
    FIXED_SETTINGS,
    KNOWN_SETTINGS,
    REGRESSION_TRAINER,
    TreeSettings,
    find_invalid_settings,
)
from demandtide.models.trees import TreeClassifier, TreeRegressor, best_round
from demandtide.operators.features import CALENDAR_FEATURES, add_calendar_features
from demandtide.operators.metrics import accuracy
from demandtide.runtime import map_concurrently
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from tests.support import assert_same_rows, frame, to_sorted_tuples

SETTINGS = TreeSettings(num_round=12, max_depth=3, eta=0.3)


@pytest.fixture(scope="module")
def days(spark):
    rng = random.Random(1)
    dates = [
        date(2020, 1, 1) + timedelta(offset)
        for offset in range(1200)
        if rng.random() < 0.8
    ]
    rows = [
        (
            day,
            9 * day.weekday() + day.month**2 + 20 * (day.year % 4) + rng.randrange(40),
        )
        for day in dates
    ]
    return spark.createDataFrame(rows, "order_date date, quantity long").checkpoint()


def fit_reference_boosting(features, target, settings):
    """Fit standard regularised boosting on unaggregated rows; return the fitted values and gain per feature."""
    fitted = np.full(
        len(target),
        target.mean() if settings.base_score is None else settings.base_score,
    )
    gains = np.zeros(features.shape[1])

    def grow_tree(row_indices, residual, remaining_depth):
        def score_node(node_indices):
            return residual[node_indices].sum() ** 2 / (
                len(node_indices) + settings.l2_penalty
            )

        splits = [
            (
                score_node(left) + score_node(right) - score_node(row_indices),
                feature_index,
                left,
                right,
            )
            for feature_index, values in enumerate(features[row_indices].T)
            for threshold in np.unique(values)[:-1]
            for left, right in [
                (row_indices[values <= threshold], row_indices[values > threshold])
            ]
            if remaining_depth
            and min(len(left), len(right)) >= settings.min_child_weight
        ]
        gain, feature_index, *children = max(
            splits, key=lambda split: split[0], default=(0, 0)
        )
        if gain <= settings.gamma:
            fitted[row_indices] += (
                settings.eta
                * residual[row_indices].sum()
                / (len(row_indices) + settings.l2_penalty)
            )
            return
        gains[feature_index] += gain
        for child_indices in children:
            grow_tree(child_indices, residual, remaining_depth - 1)

    for _ in range(settings.num_round):
        grow_tree(np.arange(len(target)), target - fitted, settings.max_depth)
    return fitted, gains


@pytest.mark.parametrize(
    ("numbering", "changes"),
    [
        ("sun1", {"base_score": 0.5}),
        ("mon0", {"max_depth": 6, "l2_penalty": 0.0}),
        ("iso", {"gamma": 5000.0, "min_child_weight": 60.0, "l2_penalty": 10.0}),
    ],
)
def test_boosting_on_calendar_aggregates_matches_row_level_boosting(
    days, numbering, changes
):
    settings = replace(SETTINGS, **changes)
    model = CalendarModel.fit(days, Recipe(settings, numbering))
    scored_pdf = frame(add_calendar_features(model.score(days), numbering=numbering))
    fitted, gains = fit_reference_boosting(
        scored_pdf[list(CALENDAR_FEATURES)].to_numpy(),
        scored_pdf.quantity.to_numpy(),
        settings,
    )
    assert scored_pdf.prediction.to_numpy() == pytest.approx(fitted)
    importance = {row.feature: row.importance for row in model.importance().collect()}
    assert importance["weekday"] == pytest.approx(gains[0] / gains.sum(), rel=1e-3)


def test_grouped_fit_matches_fitting_each_series_separately(days):
    multi_series_df = days.withColumn("shop", F.lit(2**60 + 1)).union(
        days.selectExpr("order_date", "-quantity", "null")
    )
    grouped_model = CalendarModel.fit(multi_series_df, Recipe(SETTINGS), ["shop"])
    expected_df = CalendarModel.fit(days, Recipe(SETTINGS)).score(days)
    assert_same_rows(
        grouped_model.score(multi_series_df).filter("shop is not null").drop("shop"),
        expected_df,
    )
    negated_df = (
        grouped_model.score(multi_series_df)
        .filter("shop is null")
        .selectExpr("order_date", "-quantity", "-prediction")
    )
    assert_same_rows(negated_df, expected_df)
    assert (
        grouped_model.score(days.withColumn("shop", F.lit(5)))
        .filter("prediction is not null")
        .isEmpty()
    )


def test_unseen_years_are_scored_like_the_nearest_training_year(spark, days):
    model = CalendarModel.fit(days, Recipe(SETTINGS))
    march_mondays = [
        date(1990, 3, 5),
        date(2020, 3, 2),
        date(2023, 3, 6),
        date(2040, 3, 5),
        None,
    ]
    scored_df = model.score(
        spark.createDataFrame([(day,) for day in march_mondays], "order_date date")
    )
    past_pred, first_year_pred, last_year_pred, future_pred, null_date_pred = (
        row.prediction for row in scored_df.collect()
    )
    assert (
        past_pred == first_year_pred != last_year_pred == future_pred
        and null_date_pred is None
    )


def test_constant_series_has_no_splits_and_best_round_is_one(days):
    constant_df = days.withColumn("quantity", F.lit(7))
    model = CalendarModel.fit(
        constant_df,
        Recipe(SETTINGS, patience=3),
        validation=constant_df,
        keep_history=True,
    )
    assert model.best_rounds().first().round_no == 1 and model.fits.count() == 4
    assert to_sorted_tuples(model.importance()) == [
        ("month", 0, 1),
        ("quarter", 0, 2),
        ("weekday", 0, 3),
        ("year", 0, 4),
    ]


@pytest.mark.parametrize(
    ("losses", "patience", "expected"),
    [
        ([3, 2, 1], 1, 3),
        ([2, 2, 2, 1], 2, 1),
        ([2, 2, 2, 1], 3, 4),
        ([5, 1, 4, 3, 2, 0], 3, 2),
        ([1], 5, 1),
    ],
)
def test_early_stopping_picks_the_first_lowest_loss_within_patience(
    losses, patience, expected
):
    assert best_round(losses, patience) == expected


def test_regressor_uses_remaining_columns_as_features_and_reloads_identically(
    spark, days, output_dir
):
    train_df = add_calendar_features(days).withColumn(
        "month", F.expr("if(day(order_date) = 1, null, month)")
    )
    model = TreeRegressor.fit(
        train_df,
        "quantity",
        replace(SETTINGS, num_round=7, eta=0.6),
        case_id="order_date",
    )
    assert list(model.preparation.means) == list(CALENDAR_FEATURES)
    train_metrics = accuracy(
        model.score(train_df).withColumnRenamed("quantity", "actual")
    ).first()
    assert train_metrics.r2 > 0.85

    curve_pdf = frame(model.learning_curve({"train": train_df}, "mae", every=3))
    assert list(curve_pdf.round_no) == [1, 3, 6, 7] and curve_pdf.loss.iloc[
        -1
    ] == pytest.approx(train_metrics.mae)
    store = ModelStore(Warehouse(spark, output_dir))
    store.save("general", model)
    assert to_sorted_tuples(
        store.load("general", TreeRegressor).score(train_df)
    ) == to_sorted_tuples(model.score(train_df))


def test_regressor_stops_early_when_validation_loss_increases(days):
    train_df = add_calendar_features(days).drop("order_date")
    inverted_df = train_df.withColumn("quantity", 260 - F.col("quantity"))
    model = TreeRegressor.fit(
        train_df,
        "quantity",
        replace(SETTINGS, num_round=5),
        validation=inverted_df,
        patience=2,
    )
    assert model.trees.getNumTrees == 1


def test_regressor_stops_after_patience_rounds_and_can_be_truncated_at_any_round(days):
    train_df = add_calendar_features(days).drop("order_date")
    inverted_df = train_df.withColumn("quantity", 260 - F.col("quantity"))
    long_run_settings = replace(SETTINGS, num_round=10**6)
    model = TreeRegressor.fit(
        train_df,
        "quantity",
        long_run_settings,
        validation=inverted_df,
        patience=2,
        keep_history=True,
    )
    assert (model.best_round, model.trees.getNumTrees) == (1, 3)
    two_round_model = TreeRegressor.fit(
        train_df, "quantity", replace(SETTINGS, num_round=2)
    )
    assert_same_rows(
        model.cut_after(2).score(train_df), two_round_model.score(train_df)
    )


@pytest.mark.parametrize("metric", ["rmse", "mae"])
def test_early_stopping_trains_each_round_once_and_matches_truncated_full_fit(
    days, monkeypatch, metric
):
    train_df = add_calendar_features(days).drop("order_date")
    settings = TreeSettings(14, 1, 0.5, eval_metric=metric)
    full_model = TreeRegressor.fit(train_df, "quantity", settings)
    # Use the round-five predictions as validation labels, so any later round has a higher loss.
    validation_df = (
        full_model.cut_after(5)
        .score(train_df)
        .withColumn("quantity", F.col("prediction"))
        .drop("prediction")
    )

    rounds_per_fit = []
    original_fit = trees.GBTRegressor._fit
    monkeypatch.setattr(
        trees.GBTRegressor,
        "_fit",
        lambda gbt, df: rounds_per_fit.append(gbt.getMaxIter())
        or original_fit(gbt, df),
    )
    monkeypatch.setattr(trees, "BLOCK_ROUNDS", 3)
    early_stopped_model = TreeRegressor.fit(
        train_df,
        "quantity",
        settings,
        validation=validation_df,
        patience=4,
        keep_history=True,
    )
    assert (
        early_stopped_model.best_round,
        early_stopped_model.trees.getNumTrees,
        sum(rounds_per_fit),
    ) == (5, 9, 9)
    assert_same_rows(
        early_stopped_model.score(train_df), full_model.cut_after(9).score(train_df)
    )


def test_calendar_model_early_stopping_uses_configured_eval_metric(spark):
    # Predictions rise towards 100 (10, 19, 27.1, 34.4, 41.0, ...). The validation median is 20 and the mean is 40.
    train_df, validation_df = (
        spark.createDataFrame(
            [
                (date(year, 1, 1 + 7 * week), quantity)
                for week, quantity in enumerate(quantities)
            ],
            "order_date date, quantity long",
        )
        for year, quantities in ((2018, [100]), (2024, [20, 20, 80]))
    )
    for metric, expected_round in (("mae", 2), ("rmse", 5)):
        config = Recipe(
            TreeSettings(100, 1, 0.1, base_score=0, eval_metric=metric, l2_penalty=0)
        )
        assert (
            CalendarModel.fit(train_df, config, validation=validation_df)
            .best_rounds()
            .first()
            .round_no
            == expected_round
        )


# For each known setting, a value that differs from every trainer's default.
ALTERNATE_SETTINGS = dict.fromkeys(FIXED_SETTINGS, "7") | {
    "num_round": "1",
    "max_depth": "1",
    "eta": "0.9",
    "base_score": "9",
    "subsample": "0.1",
    "min_child_weight": "400",
    "gamma": "1000000",
    "lambda": "50",
}


@pytest.mark.parametrize(
    "trainer",
    [CALENDAR_TRAINER, REGRESSION_TRAINER, CLASSIFICATION_TRAINER],
    ids=lambda trainer: trainer.name,
)
def test_every_setting_changes_predictions_or_is_reported_invalid(days, trainer):
    def fit_and_score(settings):
        train_df = add_calendar_features(days)
        if trainer is CALENDAR_TRAINER:
            return to_sorted_tuples(
                CalendarModel.fit(train_df, Recipe(settings)).score(train_df)
            )
        if trainer is REGRESSION_TRAINER:
            return to_sorted_tuples(
                TreeRegressor.fit(
                    train_df, "quantity", settings, case_id="order_date"
                ).score(train_df)
            )
        train_df = train_df.withColumn("quantity", F.col("quantity") > 130)
        return to_sorted_tuples(
            TreeClassifier.fit(
                train_df, settings, "quantity", "order_date"
            ).probabilities(train_df)
        )

    assert {*ALTERNATE_SETTINGS, "eval_metric"} == set(KNOWN_SETTINGS)
    baseline_settings = TreeSettings(num_round=2, max_depth=2)
    invalid_settings = find_invalid_settings(ALTERNATE_SETTINGS.items(), trainer)
    variants = [
        baseline_settings.updated([setting], trainer=trainer)
        for setting in ALTERNATE_SETTINGS.items()
        if setting[0] not in invalid_settings
    ]
    baseline_scores, *variant_scores = map_concurrently(
        days.sparkSession, fit_and_score, [baseline_settings, *variants]
    )
    assert len(variant_scores) >= 6 and baseline_scores not in variant_scores
