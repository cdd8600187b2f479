"""Compare the seasonal fits with brute-force reference implementations on gap-filled series."""

import numpy as np
import pandas as pd
import pytest

from demandtide.plans import product_series
from tests.support import (
    assert_same_rows,
    daily_totals,
    frame,
    fill_missing_days,
    query,
)


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_harmonic_fit_matches_least_squares_solution(spark, data_dir):
    expected = []
    for product, daily_sales in daily_totals(data_dir, "product_id").groupby(
        "product_id"
    ):
        values = fill_missing_days(daily_sales).astype(float)
        if len(values) < 365:
            continue
        years = (values.index - pd.Timestamp("2020-01-01")).days / 365
        angles = [2 * np.pi * years, 2 * np.pi * values.index.weekday / 7]
        fourier_terms = [
            trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)
        ]
        design = np.column_stack([np.ones(len(values)), years, *fourier_terms])
        coefficients = np.linalg.lstsq(design, values)[0]
        sse = ((values - design @ coefficients) ** 2).sum()
        sst = ((values - values.mean()) ** 2).sum()
        expected.append(
            (
                product,
                len(values),
                *coefficients.tolist(),
                float(1 - sse / sst) if sst else None,
            )
        )
    assert_same_rows(product_series.harmonic_fit(spark, data_dir), expected)


def test_smoothing_matches_holt_winters_recurrence(spark, data_dir):
    totals = daily_totals(data_dir, "product_id")
    expected = []
    end_date = totals.order_date.max()
    for product, daily_sales in totals.groupby("product_id"):
        values = fill_missing_days(daily_sales, end_date).tolist()
        if len(values) < 14:
            continue
        level, trend = sum(values[:7]) / 7, 0.0
        seasonals = [value - level for value in values[:7]]
        for value in values[7:]:
            new_level = 0.1 * (value - seasonals[-7]) + 0.9 * (level + trend)
            trend = 0.01 * (new_level - level) + 0.99 * trend
            seasonals.append(0.05 * (value - new_level) + 0.95 * seasonals[-7])
            level = new_level
        # Rounding errors scale with the series, not with a forecast that may be close to zero.
        tolerance = max(1e-9, 1e-14 * max(map(abs, values)))
        for horizon, seasonal in enumerate(seasonals[-7:], 1):
            forecast = pytest.approx(
                level + horizon * trend + seasonal, abs=tolerance, rel=0
            )
            expected.append(
                (
                    product,
                    horizon,
                    (end_date + pd.Timedelta(days=horizon)).date(),
                    forecast,
                )
            )
    assert (
        sorted(map(tuple, product_series.seasonal_smoothing(spark, data_dir).collect()))
        == expected
    )


def test_factor_fit_matches_ten_iterations_of_proportional_fitting(spark, data_dir):
    sql = """select category, product_id, order_date, sum(quantity)::bigint as quantity
             from order_lines join shop_orders using (order_id) join products using (product_id)
             where quantity > 0 and order_date is not null and category is not null group by all"""
    expected = []
    for category, sales in frame(query(data_dir, sql)).groupby("category"):
        values = pd.concat(
            {
                key: fill_missing_days(daily_sales)
                for key, daily_sales in sales.groupby("product_id")
            }
        )
        dates = values.index.get_level_values(1)
        axes = [values.index.codes[0], dates.month - 1, dates.weekday]
        factors = [np.ones(size) for size in (sales.product_id.nunique(), 12, 7)]
        for _ in range(10):
            for axis, factor in zip(axes, factors):
                fitted = np.prod(
                    [axis_factor[index] for axis_factor, index in zip(factors, axes)],
                    axis=0,
                )
                predicted, actual = (
                    np.bincount(axis, weights, len(factor))
                    for weights in (fitted, values)
                )
                factor[predicted > 0] *= (
                    actual[predicted > 0] / predicted[predicted > 0]
                )
        for kind, factor in zip(("month", "weekday"), factors[1:]):
            normalized = (factor / factor.mean()).tolist()
            expected += [
                (category, kind, position, value)
                for position, value in enumerate(normalized, 1)
            ]
    assert_same_rows(product_series.seasonal_factor_fit(spark, data_dir), expected)


def test_profiles_are_monthly_shares_for_products_meeting_min_line_count(
    spark, data_dir
):
    shares = ", ".join(
        f"sum(if(month(order_date) = {month}, quantity, 0)) / sum(quantity)"
        for month in range(1, 13)
    )
    sql = f"""select product_id, [{shares}] from order_lines join shop_orders using (order_id)
              where quantity > 0 and order_date is not null group by all having count(*) >= 50"""
    clustered_df = product_series.product_season_clusters(spark, data_dir)
    assert_same_rows(clustered_df.drop("cluster"), query(data_dir, sql))


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clustered = frame(product_series.product_season_clusters(spark, sample_dir))
    profiles = np.stack(clustered.profile)
    labels = clustered.cluster.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.choose(labels, distances.T).sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert (np.diff(centroids.argmax(axis=1)) >= 0).all()
