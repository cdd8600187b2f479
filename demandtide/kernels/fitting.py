"""NumPy kernels for the final, non-relational step of three per-series model fits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def forecast_holt_winters(
    ages: pa.ListArray,
    values: pa.ListArray,
    smoothing_params: tuple[float, float, float],
) -> pa.ListArray:
    """Compute a seven-day additive Holt-Winters forecast for each series in a batch.

    ``ages`` lists each series' days with sales, as days before the shared end date. All series are
    updated together, one day per step, and days without sales are never materialized.
    """
    alpha, beta, gamma = smoothing_params
    series_idx = np.repeat(np.arange(len(ages)), ages.value_lengths().to_numpy())
    age = ages.flatten().to_numpy()
    value = values.flatten().to_numpy()
    lengths = np.zeros(len(ages), dtype=np.int64)
    np.maximum.at(lengths, series_idx, age + 1)
    day = lengths[series_idx] - 1 - age
    day_order = np.argsort(day, kind="stable")
    day_offsets = np.searchsorted(day[day_order], np.arange(lengths.max(initial=0) + 1))

    first_week = np.zeros((7, len(ages)))
    first_week[day[day < 7], series_idx[day < 7]] = value[day < 7]
    level = first_week.mean(axis=0)
    trend = np.zeros(len(ages))
    season = first_week - level
    for t in range(7, lengths.max(initial=0)):
        sales_idx = day_order[day_offsets[t] : day_offsets[t + 1]]
        error = -(level + trend + season[t % 7])
        error[series_idx[sales_idx]] += value[sales_idx]
        is_active = t < lengths
        error *= is_active
        level += trend * is_active + alpha * error
        trend += alpha * beta * error
        season[t % 7] += (1 - alpha) * gamma * error

    horizon = np.arange(1, 8)[:, None]
    weekday_effect = np.take_along_axis(season, (lengths - 1 + horizon) % 7, axis=0)
    return _to_list_array((level + horizon * trend + weekday_effect).T)


def fit_harmonic_coefficients(
    first_day: pa.Array,
    n_days: pa.Array,
    moments: pa.ListArray,
    year_days: int,
    origin_weekday: int,
) -> pa.ListArray:
    """Fit the level, trend, and yearly and weekly harmonics of each series in a batch by least squares.

    ``moments`` holds X'y for the six regression terms. The other side of the normal equations,
    X'X, depends only on the date range. Each result contains the six coefficients followed by
    the explained sum of squares.
    """
    xty = moments.flatten().to_numpy().reshape(-1, 6)
    fits = np.empty((len(xty), 7))
    for row, (start, n) in enumerate(zip(first_day.to_pylist(), n_days.to_pylist())):
        day = np.arange(start, start + n)
        year_rad = 2 * np.pi * day / year_days
        week_rad = 2 * np.pi * ((day + origin_weekday) % 7) / 7
        terms = np.array(
            [
                day / year_days,
                np.sin(year_rad),
                np.cos(year_rad),
                np.sin(week_rad),
                np.cos(week_rad),
            ]
        )
        # Centering eliminates the intercept and keeps the system well conditioned for any date range.
        means = terms.mean(axis=1)
        terms -= means[:, None]
        centered_xty = xty[row, 1:] - xty[row, 0] * means
        slopes = np.linalg.solve(terms @ terms.T, centered_xty)
        fits[row] = [xty[row, 0] / n - slopes @ means, *slopes, slopes @ centered_xty]
    return _to_list_array(fits)


def fit_seasonal_factors(
    key: tuple, spans: pa.Table, days: pa.Table, n_iterations: int
) -> pa.Table:
    """Estimate one group's twelve month factors and seven weekday factors by iterative proportional fitting.

    ``spans`` holds units sold per selling period (``first_day`` to ``last_day``), and ``days`` holds
    units per ``day``. Dates are days since 1970-01-01. Prefix sums over the calendar make each
    iteration linear in the number of spans.
    """
    first_day, last_day, span_units = (
        spans[name].to_numpy() for name in ("first_day", "last_day", "quantity")
    )
    calendar = np.arange(first_day.min(), last_day.max() + 1)
    starts = first_day - calendar[0]
    ends = last_day - calendar[0] + 1
    month = calendar.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
    weekday = (calendar + 3) % 7
    daily_units = np.bincount(
        days["day"].to_numpy() - calendar[0], days["quantity"].to_numpy(), len(calendar)
    )

    def sum_active_spans(weights: np.ndarray | None) -> np.ndarray:
        size = len(calendar) + 1
        return np.cumsum(
            np.bincount(starts, weights, size) - np.bincount(ends, weights, size)
        )[:-1]

    def update_factors(
        factors: np.ndarray, position: np.ndarray, daily_exposure: np.ndarray
    ) -> None:
        exposure = np.bincount(position, daily_exposure, len(factors))
        np.divide(
            np.bincount(position, daily_units, len(factors)),
            exposure,
            out=factors,
            where=exposure > 0,
        )

    has_active_span = sum_active_spans(None) > 0
    month_factors = np.ones(12)
    weekday_factors = np.ones(7)
    for _ in range(n_iterations):
        prefix_sums = np.concatenate(
            [[0], np.cumsum(month_factors[month] * weekday_factors[weekday])]
        )
        level = (
            sum_active_spans(span_units / (prefix_sums[ends] - prefix_sums[starts]))
            * has_active_span
        )
        update_factors(month_factors, month, level * weekday_factors[weekday])
        update_factors(weekday_factors, weekday, level * month_factors[month])
    return pa.table(
        {
            "group": pa.repeat(key[0], 19),
            "kind": ["month"] * 12 + ["weekday"] * 7,
            "position": pa.array([*range(1, 13), *range(1, 8)], pa.int32()),
            "factor": np.concatenate(
                [
                    month_factors / month_factors.mean(),
                    weekday_factors / weekday_factors.mean(),
                ]
            ),
        }
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
