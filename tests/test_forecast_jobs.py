"""Tests for the forecasting jobs: holdout accuracy against a seasonal mean baseline, outputs and data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandtide.catalog import get_sql_statements
from demandtide.models.calendar_trees import CalendarModel
from demandtide.models.settings import load_tree_settings
from demandtide.models.trees import TreeRegressor
from demandtide.plans import charts, forecasts, settings_sets, tuning
from demandtide.sources import csv_files
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from demandtide.streaming.forecasts import stream_sales_scoring
from tests.support import (
    assert_same_rows,
    daily_totals,
    frame,
    fill_missing_days,
    query,
    rmse,
    predict_seasonal_mean,
    build_sales_tables,
    to_sorted_tuples,
    add_calendar_columns,
    write_tables,
)

CUTOFF = "2024-01-01"


def split(daily, cutoff=CUTOFF):
    return daily[daily.order_date < cutoff], daily[daily.order_date >= cutoff]


def baseline_rmse(train, test, *group_cols):
    return rmse(predict_seasonal_mean(train, test, *group_cols), test.quantity)


def assert_same_features_same_prediction(scored, date_col, *group_cols):
    feature_groups = add_calendar_columns(scored, date_col).groupby(
        [*group_cols, "year", "month", "weekday"]
    )
    assert (feature_groups.prediction.nunique() == 1).all()


@pytest.mark.parametrize("job", [forecasts.sales_forecast, stream_sales_scoring])
def test_sales_forecast_rmse_is_within_tolerance_of_baseline(spark, sample_dir, job):
    train, test = split(daily_totals(sample_dir))
    scored = frame(job(spark, sample_dir)).sort_values("case_id")
    assert list(scored.case_id) == list(test.order_date) and list(
        scored.actual
    ) == list(test.quantity)
    assert rmse(scored.prediction, scored.actual) <= 1.1 * baseline_rmse(train, test)
    assert_same_features_same_prediction(scored, "case_id")


def test_sales_forecast_creates_tables_views_model_and_export(
    spark, odd_dir, output_dir
):
    forecasts.sales_forecast(spark, odd_dir, output_dir, cutoff=date(2022, 1, 1))
    result_df = forecasts.sales_forecast(spark, odd_dir, output_dir)
    scored = frame(result_df)
    warehouse = Warehouse(spark, output_dir)
    train, test = split(daily_totals(odd_dir))

    assert (spark.table("sales_train").count(), spark.table("sales_test").count()) == (
        len(train),
        len(test),
    )
    assert_same_rows(spark.sql("select * from sales_predictions"), result_df)
    assert to_sorted_tuples(
        csv_files.read_predictions(spark, f"{output_dir}/exports/predictions.csv")
    ) == to_sorted_tuples(result_df)
    assert (
        ModelStore(warehouse)
        .load("sales_forecast", CalendarModel)
        .best_rounds()
        .first()
        .round_no
        == 30
    )

    summary = warehouse.table("training_summary").read().first()
    assert summary[:3] == pytest.approx(
        (len(train), train.quantity.mean(), train.quantity.std())
    )
    accuracy = warehouse.table("forecast_accuracy").read().first()
    assert accuracy.rmse == pytest.approx(rmse(scored.prediction, scored.actual))
    assert accuracy.regr_r2 == pytest.approx(scored.prediction.corr(scored.actual) ** 2)


def test_chart_overlays_predictions_on_test_dates_only(spark, sample_dir):
    totals = daily_totals(sample_dir)
    chart = frame(charts.daily_forecast_chart(spark, sample_dir)).sort_values(
        "order_date"
    )
    assert list(chart.order_date) == list(totals.order_date) and list(
        chart.quantity
    ) == list(totals.quantity)
    train, test = split(chart)
    assert train.prediction.isna().all() and (set(train.split), set(test.split)) == (
        {"train"},
        {"test"},
    )
    assert rmse(test.prediction, test.quantity) <= 1.1 * baseline_rmse(*split(totals))


def test_chart_excludes_dates_outside_two_digit_year_range(spark, tmp_path, output_dir):
    dates = [date(1924, 3, 4), date(2023, 3, 6), date(2024, 3, 4), date(2051, 3, 6)]
    data_dir = write_tables(
        tmp_path / "input", **build_sales_tables(*((7, day, 5) for day in dates))
    )
    chart_df = charts.daily_forecast_chart(spark, data_dir, output_dir)
    assert to_sorted_tuples(chart_df.select("order_date", "split")) == [
        (dates[1], "train"),
        (dates[2], "test"),
    ]
    excluded_df = spark.read.parquet(f"{output_dir}/chart_days/part=set_aside")
    assert to_sorted_tuples(excluded_df.select("order_date")) == [
        (dates[0],),
        (dates[3],),
    ]


def test_outlet_forecast_rmse_is_within_tolerance_of_baseline(
    spark, sample_dir, output_dir
):
    daily = add_calendar_columns(
        frame(forecasts.outlet_csv_forecast(spark, sample_dir, output_dir))
    )
    train, test = split(daily)
    test = test[test.outlet_id.isin(train.outlet_id)]
    assert daily.prediction.notna().sum() == len(test) and test.prediction.notna().all()
    assert rmse(test.prediction, test.quantity) <= 1.1 * baseline_rmse(
        train, test, "outlet_id"
    )
    assert_same_features_same_prediction(test, "order_date", "outlet_id")

    report = frame(
        Warehouse(spark, output_dir).table("outlet_models").read()
    ).set_index("outlet_id")
    assert (
        set(report.index) == set(train.outlet_id)
        and report.round_no.between(1, 1000).all()
    )
    for outlet_id, outlet_rows in test.groupby("outlet_id"):
        if outlet_rows.quantity.nunique() > 1:
            r2 = 1 - rmse(
                outlet_rows.prediction, outlet_rows.quantity
            ) ** 2 / outlet_rows.quantity.var(ddof=0)
            assert report.r2[outlet_id] == pytest.approx(r2)


def test_outlet_forecast_covers_only_outlets_with_training_data(spark, odd_dir):
    result_df = forecasts.outlet_csv_forecast(spark, odd_dir)
    merged = query(odd_dir, get_sql_statements()["daily_csv_merge"])
    assert_same_rows(
        result_df.drop("prediction"),
        merged.select(["outlet_id", "order_date", "quantity"]),
    )
    daily = frame(result_df)
    expects_prediction = (daily.order_date >= CUTOFF) & (daily.outlet_id != 3)
    assert list(np.isfinite(daily.prediction)) == list(expects_prediction)


def test_product_forecast_is_accurate_per_product_and_in_total(spark, sample_dir):
    train, test = split(daily_totals(sample_dir, "product_id"))
    series = {
        key: fill_missing_days(daily, "2023-12-31")
        for key, daily in train.groupby("product_id")
    }
    scored = frame(forecasts.product_forecast(spark, sample_dir))
    assert (
        len(scored)
        == len(scored.groupby(["product_id", "case_id"]))
        == 366 * len(series)
    )
    assert (
        scored.actual.sum()
        == test[test.product_id.isin(series) & (test.year == 2024)].quantity.sum()
    )

    product_mean = scored.product_id.map(
        {key: values.mean() for key, values in series.items()}
    )
    assert rmse(scored.prediction, scored.actual) <= 1.05 * rmse(
        product_mean, scored.actual
    )

    train_totals = (
        pd.concat(series.values())
        .groupby(level=0)
        .sum()
        .rename_axis("order_date")
        .reset_index()
    )
    test_totals = (
        scored.groupby("case_id")[["actual", "prediction"]].sum().reset_index()
    )
    baseline = predict_seasonal_mean(
        add_calendar_columns(train_totals), add_calendar_columns(test_totals, "case_id")
    )
    assert rmse(test_totals.prediction, test_totals.actual) <= 1.15 * rmse(
        baseline, test_totals.actual
    )


def test_product_forecast_covers_unsold_returned_and_uncatalogued_products(
    spark, odd_dir
):
    train, _ = split(daily_totals(odd_dir, "product_id"))
    scored = frame(forecasts.product_forecast(spark, odd_dir))
    assert scored.groupby("product_id").size().to_dict() == dict.fromkeys(
        train.product_id, 366
    )
    assert np.isfinite(scored.prediction).all()


def test_store_forecast_fits_last_year_and_saved_model_reproduces_it(
    spark, sample_dir, output_dir
):
    daily = daily_totals(sample_dir, "store_id")
    forecast = frame(forecasts.store_next_year_forecast(spark, sample_dir, output_dir))
    assert len(forecast) == 365 * daily.store_id.nunique() and set(
        forecast.forecast_date.dt.year
    ) == {2025}
    assert_same_features_same_prediction(forecast, "forecast_date", "store_id")

    keys = ["store_id", "month", "weekday"]
    prior_years, last_year = split(daily)
    last_year = last_year.join(
        prior_years.groupby(keys).quantity.mean().rename("mean"), on=keys
    ).dropna()
    last_year = last_year.join(
        add_calendar_columns(forecast, "forecast_date")
        .groupby(keys)
        .prediction.first(),
        on=keys,
    )
    assert rmse(last_year.prediction, last_year.quantity) <= 1.1 * rmse(
        last_year["mean"], last_year.quantity
    )

    warehouse = Warehouse(spark, output_dir)
    rescored = frame(
        forecasts.forecast_stores(warehouse, "store_forecast", range(2025, 2026))
    )
    assert sorted(rescored.itertuples(index=False)) == sorted(
        forecast.itertuples(index=False)
    )


def test_prediction_interval_coverage_is_about_80_percent(spark, sample_dir):
    train, test = split(daily_totals(sample_dir, "store_id"))
    intervals = frame(forecasts.forecast_intervals(spark, sample_dir))
    assert len(intervals) == len(test)
    assert intervals.prediction.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    assert (
        0.6
        <= intervals.actual.between(intervals.lower_bound, intervals.upper_bound).mean()
        <= 0.92
    )
    assert rmse(intervals.prediction, intervals.actual) <= 1.1 * baseline_rmse(
        train, test, "store_id"
    )


def test_prediction_interval_requires_only_one_training_day_per_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (1, date(2023, 5, 1), 1, 0),
            (2, date(2024, 5, 1), 1, 0),
            (3, date(2024, 5, 1), 2, 0),
        ],
        order_lines=[(7, order_id, 4, None) for order_id in (1, 2, 3)],
        sales_agents=[(1, 10), (2, 20)],
    )
    assert to_sorted_tuples(forecasts.forecast_intervals(spark, data_dir)) == [
        (10, date(2024, 5, 1), 4, 4.0, 4.0, 4.0)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "small_dir"])
def test_learning_curve_stops_early_on_validation_rmse_and_saves_best_model(
    spark, request, tables, output_dir
):
    data_dir = request.getfixturevalue(tables)
    curve = frame(tuning.forecast_learning_curve(spark, data_dir, output_dir))
    curve = curve.set_index("round_no").sort_index()
    best_round = curve.validation_rmse.idxmin()
    assert list(curve.index) == list(range(1, min(best_round + 50, 1000) + 1))
    assert list(curve.index[curve.is_best]) == [best_round]
    assert (curve.train_rmse.diff().dropna() <= 1e-9).all()

    train_val, test = split(daily_totals(data_dir))
    assert curve.validation_rmse[best_round] <= 1.1 * baseline_rmse(
        *split(train_val, "2023-01-01")
    )
    model = ModelStore(Warehouse(spark, output_dir)).load(
        "early_stopped_forecast", CalendarModel
    )
    test_df = spark.createDataFrame(
        list(zip(test.order_date.dt.date, test.quantity)), "order_date date, y long"
    )
    scored = frame(model.score(test_df))
    assert curve.test_rmse[best_round] == pytest.approx(
        rmse(scored.prediction, scored.y)
    )
    assert curve.test_mae[best_round] == pytest.approx(
        (scored.prediction - scored.y).abs().mean()
    )


def test_store_learning_curve_stops_early_and_saves_best_model(
    spark, sample_dir, output_dir
):
    points = frame(tuning.store_learning_curve(spark, sample_dir, output_dir))
    curve = points.pivot(index="round_no", columns="frame", values="loss")
    model = ModelStore(Warehouse(spark, output_dir)).load(
        "store_regressor", TreeRegressor
    )
    best_round = curve.validation.idxmin()
    assert (
        {best_round}
        == set(points.round_no[points.is_best])
        == {model.trees.getNumTrees}
    )
    assert list(curve.index) == list(range(1, min(best_round + 5, 20) + 1))
    train, validation = split(
        split(daily_totals(sample_dir, "store_id"))[0], "2023-01-01"
    )
    baseline = predict_seasonal_mean(train, validation, "store_id")
    assert curve.validation.min() <= 1.1 * (baseline - validation.quantity).abs().mean()


def test_backtest_rmse_is_within_tolerance_of_baseline_every_year(spark, sample_dir):
    daily = daily_totals(sample_dir)
    results = tuning.forecast_backtest(spark, sample_dir).collect()
    assert sorted(row.year for row in results) == [2021, 2022, 2023, 2024]
    for row in results:
        train = daily[daily.year < row.year]
        test = daily[daily.year == row.year]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.baseline_rmse == pytest.approx(baseline_rmse(train, test))
        assert row.r2 == pytest.approx(1 - row.rmse**2 / test.quantity.var(ddof=0))
        assert row.mae <= row.rmse and 0.25 <= row.rmse / row.baseline_rmse <= 1.15


def test_settings_search_tests_and_saves_only_best_candidate(
    spark, sample_dir, output_dir
):
    results = frame(tuning.forecast_settings_search(spark, sample_dir, output_dir))
    assert len(results.groupby(["max_depth", "num_round", "encoding"])) == 8
    assert list(results.index[results.chosen]) == [results.validation_rmse.idxmin()]
    assert list(results.test_rmse.notna()) == list(results.chosen)
    best = results[results.chosen].iloc[0]
    assert best.test_rmse <= 1.15 * baseline_rmse(*split(daily_totals(sample_dir)))

    settings_df = Warehouse(spark, output_dir).table("chosen_settings").read()
    settings = load_tree_settings(settings_df, "forecast", strict=True)
    assert (settings.num_round, settings.max_depth, settings.eta) == (
        best.num_round,
        best.max_depth,
        best.eta,
    )


def test_weekday_has_highest_feature_importance(spark, sample_dir):
    ranking = frame(tuning.forecast_feature_importance(spark, sample_dir)).sort_values(
        "position"
    )
    assert (
        list(ranking.position) == [1, 2, 3, 4] and ranking.feature.iloc[0] == "weekday"
    )
    assert set(ranking.feature) == {"weekday", "quarter", "month", "year"}
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )


@pytest.fixture(scope="module")
def altered_future_dir(small_dir, tmp_path_factory):
    """Write a copy of the smallest dataset with quantities multiplied by 10 on and after the cutoff."""
    lines_sql = f"""select product_id, order_id, quantity * if(order_date >= '{CUTOFF}', 10, 1), line_ts
                from order_lines left join shop_orders using (order_id)"""
    unchanged_tables = ("shop_orders", "products", "sales_agents", "model_settings")
    tables = {
        name: to_sorted_tuples(query(small_dir, f"from {name}"))
        for name in unchanged_tables
    }
    return write_tables(
        tmp_path_factory.mktemp("future"),
        order_lines=to_sorted_tuples(query(small_dir, lines_sql)),
        **tables,
    )


@pytest.mark.parametrize(
    ("job", "future_columns"),
    [
        (forecasts.sales_forecast, ["actual"]),
        (forecasts.product_forecast, ["actual"]),
        (forecasts.forecast_intervals, ["actual"]),
        (tuning.forecast_learning_curve, ["test_rmse", "test_mae"]),
        (tuning.forecast_settings_search, ["test_rmse"]),
    ],
)
def test_holdout_data_does_not_leak_into_training(
    spark, small_dir, altered_future_dir, job, future_columns
):
    original_df, altered_df = (
        job(spark, path).drop(*future_columns)
        for path in (small_dir, altered_future_dir)
    )
    assert_same_rows(original_df, altered_df)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.sales_forecast,
        forecasts.outlet_csv_forecast,
        forecasts.product_forecast,
        forecasts.store_next_year_forecast,
        forecasts.forecast_intervals,
        forecasts.forecast_reconciliation,
        forecasts.saved_model_scoring,
        settings_sets.settings_sets_training,
        tuning.forecast_learning_curve,
        tuning.forecast_backtest,
        tuning.store_learning_curve,
        charts.daily_forecast_chart,
        stream_sales_scoring,
    ],
)
def test_empty_input_returns_no_forecast(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
