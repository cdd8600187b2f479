"""Regression tests for the physical plan properties that let the jobs scale."""

import re

import pytest

from demandtide.catalog import get_jobs
from demandtide.operators import quality, sales
from demandtide.plans import product_series, reports
from demandtide.sources.inputs import Inputs
from tests.support import LARGE_DATA_CONF, sql_conf

# Maximum number of shuffles for each job that builds a single lazy plan. A join counts as two.
SHUFFLE_BUDGETS = {
    "cyclical_features": 3,
    "series_head": 4,
    "product_series_filled": 4,
    "daily_spikes": 4,
    "series_autocorrelation": 4,
    "seasonal_decomposition": 4,
    "weekday_pattern_check": 3,
    "seasonal_mean_forecast": 4,
    "seasonal_mean_backtest": 4,
    "product_weekday_pivot": 4,
    "year_over_year_sales": 4,
    "sales_calendar_rollup": 7,
    "pivot_csv_weekday_series": 2,
    "approx_frequent_products": 1,
    "forecast_metrics": 1,
    "forecast_error_breakdown": 2,
    "worst_forecast_days": 2,
    "model_comparison": 2,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with sql_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": 1000}
    ):
        yield explain


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_job_is_jvm_only_distributed_and_within_shuffle_budget(
    spark, small_dir, plan_of, name
):
    plan = plan_of(get_jobs()[name](spark, small_dir))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert plan.count("Exchange ") <= SHUFFLE_BUDGETS[name]


def test_daily_totals_prune_columns_and_aggregate_before_join(
    spark, small_dir, plan_of
):
    plan = plan_of(sales.weighted_daily_totals(*Inputs(spark, small_dir).sales()))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "order_id:bigint,order_date:date",
        "order_id:bigint,quantity:bigint",
    ]
    assert plan.count("Exchange ") == 3 and "partial_sum" in plan.partition("Join")[2]


def test_cutoff_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "LessThan(order_date,2024-01-01)" in plan_of(
        product_series.training_summary(spark, small_dir)
    )


def test_top_products_are_limited_to_five_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* 5, Partial",
        plan_of(reports.quarter_top_products(spark, small_dir)),
    )


def test_line_ranking_reuses_partitioning_of_orders_join(spark, small_dir, plan_of):
    inputs = Inputs(spark, small_dir)
    orders_df, lines_df = inputs.sales()
    plan = plan_of(quality.validate_lines(lines_df, orders_df, inputs.read("products")))
    assert plan.count("Exchange ") == 2 * plan.count("Join ") == 4


def test_key_checks_scan_order_lines_twice(spark, small_dir, plan_of):
    assert (
        plan_of(get_jobs()["key_violations"](spark, small_dir)).count(
            "order_lines.parquet"
        )
        == 2
    )
