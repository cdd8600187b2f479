"""Tests that week-ahead forecasts cover the expected dates, beat the recent mean and do not leak future data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandtide.kernels import recent_sales
from demandtide.models.week_ahead import WeekAheadModel
from demandtide.operators.sales import aggregate_product_daily_sales
from demandtide.plans.forecasts import product_coming_week, product_week_ahead_forecast
from demandtide.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    daily_totals,
    get_executed_plan,
    frame,
    fill_missing_days,
    rmse,
    build_sales_tables,
    to_sorted_tuples,
    write_tables,
)

SUNDAY = date(2023, 12, 31)


def compute_expected_days(data_dir):
    totals = daily_totals(data_dir, "product_id")
    parts = []
    for product, daily_sales in totals.groupby("product_id"):
        series = fill_missing_days(daily_sales, totals.order_date.max())
        origins = series.index - pd.to_timedelta(series.index.weekday + 1, "D")
        recent_mean = series.rolling(28).sum().reindex(origins).to_numpy() / 28
        columns = {
            "case_id": series.index,
            "origin": origins,
            "actual": series.to_numpy(),
            "recent_mean": recent_mean,
        }
        parts.append(pd.DataFrame({"product_id": product, **columns}))
    return pd.concat(parts).dropna().query("case_id >= '2024-01-01'")


def assert_has_expected_days(result, data_dir):
    expected = compute_expected_days(data_dir)
    actual = result.sort_values(["product_id", "case_id"])
    assert all(np.array_equal(actual[column], expected[column]) for column in expected)
    assert len(actual) and np.isfinite(actual.prediction).all()


@pytest.fixture(scope="module")
def backtest(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("week_ahead"))
    return (
        product_week_ahead_forecast(spark, sample_dir, output_dir).checkpoint(),
        output_dir,
    )


def test_forecast_beats_recent_mean_baseline(backtest, sample_dir):
    result = frame(backtest[0])
    assert_has_expected_days(result, sample_dir)
    assert rmse(result.prediction, result.actual) < rmse(
        result.recent_mean, result.actual
    )
    totals = result.groupby("case_id")[["actual", "recent_mean", "prediction"]].sum()
    assert rmse(totals.prediction, totals.actual) <= 0.95 * rmse(
        totals.recent_mean, totals.actual
    )


def test_edge_case_tables_produce_finite_forecast_for_every_expected_day(
    spark, odd_dir
):
    assert_has_expected_days(
        frame(product_week_ahead_forecast(spark, odd_dir)), odd_dir
    )


def test_saved_model_forecasts_week_from_sales_through_origin_sunday(
    spark, backtest, sample_dir, monkeypatch
):
    monkeypatch.delattr(WeekAheadModel, "fit")
    forecast_df = product_coming_week(
        spark, sample_dir, backtest[1], sunday="2024-06-02"
    )
    assert_same_rows(
        forecast_df, backtest[0].where("origin = '2024-06-02'").drop("actual")
    )
    forecast_dates = {
        row.forecast_date
        for row in product_coming_week(spark, sample_dir, backtest[1]).collect()
    }
    assert forecast_dates == {
        date(2024, 12, 30) + timedelta(offset) for offset in range(7)
    }
    with pytest.raises(ValueError, match="not a Sunday"):
        product_coming_week(spark, sample_dir, backtest[1], sunday="2024-06-03")


def test_future_sales_do_not_leak_into_training_or_forecast(
    spark, backtest, sample_dir
):
    daily_df = aggregate_product_daily_sales(*Inputs(spark, sample_dir).sales())
    modified_df = daily_df.withColumn(
        "quantity",
        F.when(F.col("order_date") > SUNDAY, 999).otherwise(F.col("quantity")),
    )
    forecast_df = WeekAheadModel.fit(modified_df, "product_id", SUNDAY).forecast(
        modified_df, SUNDAY
    )
    assert_same_rows(
        forecast_df, backtest[0].where(F.col("origin") == SUNDAY).drop("actual")
    )


def test_forecast_requires_28_days_and_falls_back_to_recent_mean_without_training_data(
    spark, tmp_path
):
    monday = SUNDAY + timedelta(1)
    tables = build_sales_tables(
        (1, SUNDAY - timedelta(27), 56), (2, SUNDAY - timedelta(26), 5), (3, monday, 1)
    )
    result = product_week_ahead_forecast(spark, write_tables(tmp_path, **tables))
    assert to_sorted_tuples(result) == [(1, monday, SUNDAY, 0, 2, 2)]


@pytest.mark.parametrize("job", [product_week_ahead_forecast, product_coming_week])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_weeks_without_sales_are_not_exploded_into_rows(spark):
    totals = [(None, date(1900, 1, 1), 5), (None, SUNDAY, 56)]
    daily_df = spark.createDataFrame(
        totals, "shop string, order_date date, quantity int"
    )
    forecast_df = WeekAheadModel("shop", None).forecast(daily_df, SUNDAY)
    assert [(row.shop, row.recent_mean) for row in forecast_df.collect()] == [
        (None, 2)
    ] * 7
    assert "Generate" not in get_executed_plan(forecast_df)


def test_slicing_limits_batch_size_without_changing_results(monkeypatch):
    sales = [
        [{"day": day, "quantity": day % 11 - 2} for day in range(start, 500, 9)]
        for start in range(-40, 500, 23)
    ]
    series = pa.record_batch(
        {
            "key": range(len(sales)),
            "start": [history[0]["day"] for history in sales],
            "sales": sales,
        }
    )

    def run_kernels():
        kernels = recent_sales.forecastable_days, recent_sales.cell_sums
        return [pa.Table.from_batches(kernel(0, 500, [series])) for kernel in kernels]

    expected = run_kernels()
    monkeypatch.setattr(recent_sales, "SLICE_WEEKS", 1)
    monkeypatch.setattr(recent_sales, "SLICES_PER_SUM", 2)
    days, sums = run_kernels()
    assert max(map(len, days.to_batches())) == 501 < len(days)
    assert [to_sorted_tuples(days), to_sorted_tuples(sums)] == [
        to_sorted_tuples(table) for table in expected
    ]
