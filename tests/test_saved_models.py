"""Tests for scoring with saved models, forecasting without history, and training one model per settings set."""

from datetime import date

import pytest

from demandtide.models.calendar_trees import CalendarModel
from demandtide.models.trees import TreeClassifier
from demandtide.plans import classification, forecasts, tuning
from demandtide.plans.settings_sets import to_model_name, settings_sets_training
from demandtide.sources.warehouse import Warehouse
from tests.support import (
    daily_totals,
    frame,
    rmse,
    predict_seasonal_mean,
    build_sales_tables,
    to_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (forecasts.sales_forecast, CalendarModel),
        (classification.case_classifier, TreeClassifier),
        (classification.case_class_probabilities, TreeClassifier),
    ],
)
def test_rerun_scores_with_saved_model_without_retraining(
    spark, odd_dir, output_dir, monkeypatch, job, model
):
    with pytest.raises(LookupError):
        job(spark, odd_dir, output_dir, retrain=False)
    expected = to_sorted_tuples(job(spark, odd_dir, output_dir))
    monkeypatch.delattr(model, "fit")
    assert to_sorted_tuples(job(spark, odd_dir, output_dir, retrain=False)) == expected


def test_request_scoring_reuses_saved_model_when_sales_change(
    spark, tmp_path, output_dir
):
    raw_dates = {
        1: "02-JAN-2023",
        2: " 01-jan-24",
        3: "04-JAN-99",
        4: "03-JAN-23",
        5: "30-FEB-23",
        6: None,
    }
    requests = [
        (request_id, text, None, 0, -1) for request_id, text in raw_dates.items()
    ] * 2
    sales = build_sales_tables((7, date(2023, 1, 2), 10), (7, date(2023, 1, 3), 50))
    data_dir = write_tables(tmp_path / "a", day_requests=requests, **sales)
    initial_scores = to_sorted_tuples(
        forecasts.saved_model_scoring(spark, data_dir, output_dir)
    )
    assert [prediction and round(prediction) for *_, prediction in initial_scores] == [
        10,
        10,
        10,
        50,
        None,
        None,
    ]

    rerun_df = forecasts.saved_model_scoring(
        spark, write_tables(tmp_path / "b", day_requests=requests), output_dir
    )
    assert (
        to_sorted_tuples(rerun_df)
        == to_sorted_tuples(spark.table("request_scores"))
        == initial_scores
    )


def test_forecast_falls_back_to_base_score_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, **build_sales_tables((7, date(2024, 1, 1), 30)))
    assert to_sorted_tuples(forecasts.sales_forecast(spark, data_dir)) == [
        (date(2024, 1, 1), 30, 0.5)
    ]
    ranking = to_sorted_tuples(tuning.forecast_feature_importance(spark, data_dir))
    assert ranking == [
        ("month", 0, 1),
        ("quarter", 0, 2),
        ("weekday", 0, 3),
        ("year", 0, 4),
    ]
    assert tuning.forecast_learning_curve(spark, data_dir).isEmpty()


def test_each_valid_settings_set_stops_early_on_its_metric_and_saves_best_round(
    spark, sample_dir, output_dir
):
    curves = frame(settings_sets_training(spark, sample_dir, output_dir))
    warehouse = Warehouse(spark, output_dir)
    max_rounds = {"forecast": 1000, "forecast_quick": 20, "stumps": 40}
    max_rounds |= {"classifier": 10, "deep": 15, "padded": 25, "loaded_twice": 30}
    assert set(curves.set_name) == set(max_rounds)
    daily_sales = daily_totals(sample_dir)
    train = daily_sales[daily_sales.year < 2023]
    validation = daily_sales[daily_sales.year == 2023]
    validation_df = spark.createDataFrame(
        list(zip(validation.order_date.dt.date, validation.quantity)),
        "order_date date, y long",
    )

    for name, curve in curves.set_index("round_no").sort_index().groupby("set_name"):
        best_round = curve[f"validation_{curve.eval_metric[1]}"].idxmin()
        assert list(curve.index) == list(
            range(1, min(best_round + 50, max_rounds[name]) + 1)
        )
        assert list(curve.index[curve.is_best]) == [best_round]
        scored = frame(
            forecasts.score_days(warehouse, to_model_name(name), validation_df)
        )
        errors = (scored.prediction - scored.y).abs().mean(), rmse(
            scored.prediction, scored.y
        )
        assert (
            curve.validation_mae[best_round],
            curve.validation_rmse[best_round],
        ) == pytest.approx(errors)
    baseline_mae = (
        (predict_seasonal_mean(train, validation) - validation.quantity).abs().mean()
    )
    assert (
        curves[curves.set_name == "forecast"].validation_mae.min() <= 1.1 * baseline_mae
    )

    skipped = dict.fromkeys(
        ["typed_badly", "too_steep", "shouted", "edited", "annotated"], True
    )
    problems_df = warehouse.table("settings_problems").read()
    assert dict(problems_df.select("set_name", "skipped").collect()) == skipped | {
        "deep": False
    }


def test_settings_sets_allow_any_name_but_require_known_metric_and_validation_data(
    spark, tmp_path
):
    settings = [
        ("../é", "num_round", "2"),
        ("../é", "eval_metric", " mae "),
        ("auc", "eval_metric", "auc"),
    ]
    data_dir = write_tables(
        tmp_path,
        model_settings=settings,
        **build_sales_tables((7, date(2022, 1, 3), 10), (7, date(2023, 1, 2), 13)),
    )
    rounds = to_sorted_tuples(settings_sets_training(spark, data_dir))
    assert rounds == [("../é", 1, "mae", 3, 3, True), ("../é", 2, "mae", 3, 3, False)]
    assert settings_sets_training(spark, data_dir, cutoff=date(2023, 1, 2)).isEmpty()


def test_validation_metrics_are_computed_from_scored_rows(spark, tmp_path, monkeypatch):
    score_each_round = CalendarModel.score_each_round

    def score_with_offset(model, df):
        assert not {"validation_mae", "validation_rmse"} & set(model.fits.columns)
        scored_df = score_each_round(model, df)
        return scored_df.withColumn("prediction", scored_df.prediction - 1)

    monkeypatch.setattr(CalendarModel, "score_each_round", score_with_offset)
    sales = build_sales_tables(
        (7, date(2022, 1, 3), 10), (7, date(2023, 1, 2), 10), (7, date(2023, 1, 9), 16)
    )
    data_dir = write_tables(
        tmp_path, model_settings=[("one", "num_round", "1")], **sales
    )
    assert to_sorted_tuples(
        settings_sets_training(spark, data_dir).select(
            "validation_mae", "validation_rmse"
        )
    ) == [(4, 5)]
