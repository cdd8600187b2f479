"""Reconciled forecasts match a dense least-squares solution and are competitive with the seasonal mean baseline."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from demandtide.operators.reconciliation import aggregate_hierarchy, reconcile
from demandtide.plans.forecasts import forecast_reconciliation
from tests.support import (
    frame,
    query,
    rmse,
    predict_seasonal_mean,
    build_sales_tables,
    to_sorted_tuples,
    add_calendar_columns,
    write_tables,
)

SERIES_KEYS = ["level", "store_id", "category"]
NULL_SENTINELS = {"store_id": -1, "category": "?"}


def build_summing_matrix(series_index):
    """Return the bottom-level (store, category) pairs and the matrix that sums them into each series."""
    pairs = [
        (store, category) for level, store, category in series_index if level == "pair"
    ]
    null_store, null_category = NULL_SENTINELS.values()
    series_keys_by_pair = [
        {
            ("pair", store, category),
            ("store", store, null_category),
            ("category", null_store, category),
        }
        for store, category in pairs
    ]
    return pairs, np.array(
        [
            [key[0] == "all" or key in keys for keys in series_keys_by_pair]
            for key in series_index
        ],
        float,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_reconciled_forecasts_are_coherent_least_squares_projection_of_base_forecasts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    wide_pdf = (
        frame(forecast_reconciliation(spark, data_dir))
        .fillna(NULL_SENTINELS)
        .pivot(index=SERIES_KEYS, columns="case_id")
    )
    pairs, summing_matrix = build_summing_matrix(wide_pdf.index)
    assert wide_pdf.prediction.shape[1] == 366
    expected = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix, wide_pdf.base_prediction.to_numpy())[0]
    )
    assert np.abs(wide_pdf.prediction.to_numpy() - expected).max() < 1e-6

    totals_sql = """select store_id, category, order_date, sum(quantity)::double as quantity
                from order_lines join shop_orders using (order_id)
                left join sales_agents using (agent_id) left join products using (product_id)
                where quantity is not null and order_date is not null group by all"""
    daily_pdf = frame(query(data_dir, totals_sql)).fillna(NULL_SENTINELS)
    daily_pdf = daily_pdf.pivot(
        index="order_date", columns=SERIES_KEYS[1:], values="quantity"
    )
    daily_pdf = (
        daily_pdf.reindex(
            pd.date_range(daily_pdf.index.min(), "2024-12-31", name="order_date")
        )[pairs].fillna(0)
        @ summing_matrix.T
    )
    assert np.array_equal(daily_pdf.loc["2024"].T, wide_pdf.actual)

    if tables == "sample_dir":
        daily_pdf = add_calendar_columns(
            daily_pdf.reset_index().melt(
                "order_date", var_name="series", value_name="quantity"
            )
        )
        baseline = (
            predict_seasonal_mean(
                daily_pdf[daily_pdf.year < 2024],
                daily_pdf[daily_pdf.year == 2024],
                "series",
            )
            .to_numpy()
            .reshape(-1, 366)
        )
        for level in ("pair", "store", "category", "all"):
            level_mask = wide_pdf.index.get_level_values("level") == level
            actual = wide_pdf.actual.loc[level]
            assert rmse(wide_pdf.prediction[level_mask], actual) <= 1.1 * rmse(
                baseline[level_mask], actual
            )


def make_random_base_forecasts(spark, n_stores, n_categories, pair_filter):
    """Generate two days of independent base forecasts at every hierarchy level for pairs matching `pair_filter`."""
    pairs_df = spark.range(2 * n_stores * n_categories).selectExpr(
        f"nullif(id % {n_stores}, 0) as store_id",
        f"string(nullif(id div {n_stores} % {n_categories}, 0)) as category",
        f"date '2024-01-01' + int(id div {n_stores * n_categories}) as order_date",
        f"id % {n_stores} as s",
        f"id div {n_stores} % {n_categories} as c",
        "1 as size",
    )
    noise = F.pmod(F.xxhash64(*SERIES_KEYS, "order_date"), 1000) / 100
    return (
        aggregate_hierarchy(pairs_df.where(pair_filter), "size")
        .withColumn("base_prediction", F.col("size") * noise)
        .checkpoint()
    )


@pytest.mark.parametrize(
    "sells", ["pmod(xxhash64(s, c), 10) < 3 or s = 0", "c - 3 * s between 0 and 3"]
)
def test_sparse_hierarchy_converges_to_dense_solution(spark, sells):
    wide_pdf = (
        frame(reconcile(make_random_base_forecasts(spark, 6, 20, sells)))
        .fillna(NULL_SENTINELS)
        .pivot(index=SERIES_KEYS, columns="order_date")
    )
    _, summing_matrix = build_summing_matrix(wide_pdf.index)
    expected = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix, wide_pdf.base_prediction.to_numpy())[0]
    )
    assert np.abs(wide_pdf.prediction.to_numpy() - expected).max() < 1e-7


def test_reconciles_thousands_of_categories_without_collecting_them_to_driver(
    spark, monkeypatch
):
    base_df = make_random_base_forecasts(
        spark, 12, 4000, "pmod(xxhash64(s, c), 10) < 3 or s = 0"
    )
    collected = []
    for method_name in ("collect", "toArrow", "toPandas"):
        original = getattr(DataFrame, method_name)
        monkeypatch.setattr(
            DataFrame,
            method_name,
            lambda df, original=original: collected.append(original(df))
            or collected[-1],
        )
    reconciled_df = reconcile(base_df)
    assert max(map(len, collected)) == 2

    # Compute the dense reference solution with one Lagrange multiplier per aggregation constraint.
    wide_pdf = (
        frame(reconciled_df)
        .fillna(NULL_SENTINELS)
        .pivot(index=SERIES_KEYS, columns="order_date")
    )
    is_pair, (null_store, null_category) = (
        wide_pdf.index.get_level_values("level") == "pair",
        NULL_SENTINELS.values(),
    )
    constraint_index = {
        series: index for index, series in enumerate(wide_pdf.index[~is_pair])
    }
    pair_constraints = np.array(
        [
            [
                constraint_index["store", store, null_category],
                constraint_index["category", null_store, category],
                constraint_index["all", *NULL_SENTINELS.values()],
            ]
            for _, store, category in wide_pdf.index[is_pair]
        ]
    )
    expected = wide_pdf.base_prediction.to_numpy(copy=True)
    gram_matrix = np.eye(len(constraint_index))
    residuals = -expected[~is_pair]
    np.add.at(
        gram_matrix, (pair_constraints[:, :, None], pair_constraints[:, None, :]), 1
    )
    np.add.at(residuals, pair_constraints, expected[is_pair][:, None])
    multipliers = np.linalg.solve(gram_matrix, residuals)
    expected[is_pair] -= multipliers[pair_constraints].sum(axis=1)
    expected[~is_pair] += multipliers
    assert (
        len(constraint_index) == 4013
        and np.abs(wide_pdf.prediction.to_numpy() - expected).max() < 1e-6
    )


def test_forecasts_are_zero_without_training_data(spark, tmp_path):
    result_df = forecast_reconciliation(
        spark, write_tables(tmp_path, **build_sales_tables((1, date(2024, 5, 1), 3)))
    )
    assert to_sorted_tuples(
        result_df.groupBy("base_prediction", "prediction").count()
    ) == [(0, 0, 4 * 366)]
