"""Point-in-time sales features, computed as of each Sunday for the days of the following week.

Each input row is one series, with a ``key`` and a ``sales`` list of ``day`` and ``quantity``. Days count from
1970-01-01, a Thursday, and weeks run Monday to Sunday. Weekly rows of multiple series are concatenated.
"""

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

# Minimum days of history required to forecast a series, and the window of the baseline mean.
RECENT_DAYS = 28

# Trailing week, month, quarter and year windows, in weeks.
LOOKBACK_WEEKS = (1, RECENT_DAYS // 7, 13, 52)

# Minimum scale of one unit per year, since a series with no sales for a year may still sell again.
MIN_SCALE = 1 / 364

FEATURES = (
    "weekday",
    "month",
    "size",
    "week_pace",
    "month_pace",
    "quarter_pace",
    "weekday_pace",
)

# Weeks materialized per slice (plus up to one extra series), and slices merged per aggregation step.
SLICE_WEEKS, SLICES_PER_SUM = 10_000, 32


def forecastable_days(first_day, last_day, batches):
    """Yield bounded-size feature batches for days in the range whose series has enough history at ``origin``."""
    for batch in filter(len, batches):
        starts = batch["start"].to_numpy()
        n_weeks = _week_index(last_day) - _week_index(starts) + 1
        boundaries = np.flatnonzero(np.diff(n_weeks.cumsum() // SLICE_WEEKS)) + 1
        for low, high in pairwise([0, *boundaries, len(batch)]):
            yield _build_daily_features(
                batch[low:high],
                starts[low:high],
                n_weeks[low:high],
                first_day,
                last_day,
            )


def cell_sums(first_day, last_day, batches):
    """Sum ``excess`` and ``weight`` by ``FEATURES`` over a task's forecastable days.

    The features have low cardinality, which bounds the number of output rows.
    """

    def compute_terms(days):
        actual, level, scale = (
            days[name].to_numpy() for name in ("actual", "level", "scale")
        )
        features = {name: days[name] for name in FEATURES}
        return pa.record_batch(
            features | {"excess": (actual - level) * scale, "weight": scale * scale}
        )

    partial_sums = []
    for chunk in batched(
        map(compute_terms, forecastable_days(first_day, last_day, batches)),
        SLICES_PER_SUM,
    ):
        cells = pa.Table.from_batches([*partial_sums, *chunk]).group_by(
            list(FEATURES), use_threads=False
        )
        sums = cells.aggregate([("excess", "sum"), ("weight", "sum")]).select(
            [*FEATURES, "excess_sum", "weight_sum"]
        )
        partial_sums = sums.rename_columns([*FEATURES, "excess", "weight"]).to_batches()
    yield from partial_sums


def _build_daily_features(series, starts, n_weeks, first_day, last_day):
    first_row = n_weeks.cumsum() - n_weeks
    row_offset, series_idx = first_row - _week_index(starts), np.repeat(
        np.arange(len(series)), n_weeks
    )
    day, quantity = (field.to_numpy() for field in series["sales"].flatten().flatten())
    row = _week_index(day) + np.repeat(
        row_offset, series["sales"].value_lengths().to_numpy()
    )
    units = np.zeros((len(series_idx), 7), np.int64)
    gross_units = np.zeros(len(series_idx), np.int64)
    np.add.at(units.ravel(), 7 * row + (day + 3) % 7, quantity)
    np.add.at(gross_units, row, np.abs(quantity))

    origin = 7 * (np.arange(len(series_idx)) - row_offset[series_idx]) + 3
    age = origin - starts[series_idx] + 1
    origin_rows = np.flatnonzero(
        (age >= RECENT_DAYS) & (origin + 7 >= first_day) & (origin < last_day)
    )
    series_idx, origin, age = (
        series_idx[origin_rows],
        origin[origin_rows, None],
        age[origin_rows, None],
    )

    def rolling_means(weekly, *windows):
        """Yield each column's daily mean over each trailing window of weeks, up to and including each origin."""
        prefix_sums = np.insert(
            weekly.reshape(len(units), -1).cumsum(axis=0), 0, 0, axis=0
        )
        for window in windows:
            window_start = np.maximum(origin_rows + 1 - window, first_row[series_idx])
            yield (
                prefix_sums[origin_rows + 1] - prefix_sums[window_start]
            ) / np.minimum(age, 7 * window)

    week_mean, month_mean, quarter_mean, year_mean = rolling_means(
        units.sum(axis=1), *LOOKBACK_WEEKS
    )
    scale = (
        sum(rolling_means(gross_units, LOOKBACK_WEEKS[1], LOOKBACK_WEEKS[-1])) / 2
        + MIN_SCALE
    )
    (by_weekday,) = rolling_means(units, LOOKBACK_WEEKS[-1])
    forecast_days = origin + np.arange(1, 8)
    in_range = (forecast_days >= first_day) & (forecast_days <= last_day)
    months = (
        np.arange(starts.min(), last_day + 7)
        .astype("M8[D]")
        .astype("M8[M]")
        .astype(int)
        % 12
        + 1
    )

    def expand_to_days(values, dtype):
        return np.broadcast_to(values.astype(dtype, copy=False), in_range.shape)[
            in_range
        ]

    def quantize_pace(mean, bins_per_unit):
        """Quantize ``arcsinh(mean / scale)``. Noisier features use fewer bins per unit."""
        return expand_to_days(
            np.rint(bins_per_unit * np.arcsinh(mean / scale)), np.int8
        )

    return pa.record_batch(
        {
            "key": series["key"].take(expand_to_days(series_idx[:, None], np.int32)),
            "order_date": pa.array(
                expand_to_days(forecast_days, np.int32), pa.date32()
            ),
            "origin": pa.array(expand_to_days(origin, np.int32), pa.date32()),
            "actual": expand_to_days(units[origin_rows + 1], np.int64),
            "recent_mean": expand_to_days(month_mean, float),
            "level": expand_to_days((month_mean + quarter_mean + year_mean) / 3, float),
            "scale": expand_to_days(scale, float),
            "weekday": expand_to_days(np.arange(7), np.int8),
            "month": expand_to_days(months[forecast_days - starts.min()], np.int8),
            "size": expand_to_days(np.floor(np.log(scale) / np.log(4.0)), np.int8),
            "week_pace": quantize_pace(week_mean, 2),
            "month_pace": quantize_pace(month_mean, 4),
            "quarter_pace": quantize_pace(quarter_mean, 3),
            "weekday_pace": quantize_pace(7 * by_weekday - year_mean, 2),
        }
    )


def _week_index(day):
    return (day + 3) // 7
