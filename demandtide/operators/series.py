"""Window operations on sales time series.

A series has one ``quantity`` per day or month, so window partition sizes are bounded by the date
range, even when order lines are heavily skewed towards one product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.functions.dates import month_index, month_start, year_month
from demandtide.functions.evaluation import evaluate_once
from demandtide.functions.numeric import WIDE_INTEGER
from demandtide.operators.joins import sum_by_key
from demandtide.operators.spread import get_top_n_per_group
from demandtide.runtime import estimate_num_partitions, get_shuffle_partitions

YEAR_AGO_LAG_DAYS = 364


def aggregate_monthly_sales(
    sales: DataFrame, by: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Sum ``quantity`` per series and ``month_no``, a sequential month index. See :func:`sum_by_key` for ``source``."""
    month = month_index("order_date").alias("month_no")
    if len(by) == 1:
        return sum_by_key(
            sales.select(*by, month, "quantity"), by[0], "month_no", source
        )
    return sales.groupBy(*by, month).agg(F.sum("quantity").alias("quantity"))


def head(daily: DataFrame, by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` days of each series, with the row number in ``position``."""
    return get_top_n_per_group(daily, by, ["order_date"], n).select(
        *by, "position", "order_date", "quantity"
    )


def fill_gaps(
    series: DataFrame, by: Sequence[str], time_col: str = "order_date"
) -> DataFrame:
    """Insert a zero-quantity row, flagged as ``filled``, for each missing time step within a series.

    ``time_col`` must be a date or integer column. Rows are generated after the shuffle and stay
    partitioned by series, so later windows over ``by`` need no additional shuffle.
    """
    next_step = F.lead(time_col).over(Window.partitionBy(*by).orderBy(time_col))
    return (
        # Set the partition count explicitly, since Spark would base it on the size before gap filling.
        series.repartition(
            estimate_num_partitions(series)
            or get_shuffle_partitions(series.sparkSession),
            *by,
        )
        .withColumn("_until", F.coalesce(next_step - 1, F.col(time_col)))
        .select(
            *by,
            "quantity",
            F.posexplode(F.sequence(time_col, "_until")).alias("_offset", time_col),
        )
        .selectExpr(
            *by,
            time_col,
            "if(_offset = 0, quantity, 0) as quantity",
            "_offset > 0 as filled",
        )
    )


def with_lag_features(gap_filled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``mean_7d``, the trailing 7-day mean including the current day, and ``year_ago``, the 52-week lag.

    Each is null until the series has enough history.
    """
    ordered_window = Window.partitionBy(*by).orderBy("order_date")
    has_full_week = F.lag("quantity", 6).over(ordered_window).isNotNull()
    week_total = F.sum("quantity").over(ordered_window.rowsBetween(-6, 0))
    year_ago = F.lag("quantity", YEAR_AGO_LAG_DAYS).over(ordered_window)
    return gap_filled_df.withColumns(
        {"mean_7d": F.when(has_full_week, week_total / 7), "year_ago": year_ago}
    )


def compute_year_over_year(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare each month with the same month a year earlier; ``growth`` is null unless the base is positive."""
    prior_year_window = (
        Window.partitionBy(*by).orderBy("month_no").rangeBetween(-12, -12)
    )
    previous_quantity = (
        F.max("quantity").over(prior_year_window).alias("previous_quantity")
    )
    growth = "if(previous_quantity > 0, (quantity - previous_quantity) / previous_quantity, null)"
    return monthly.select(
        *by, _month_label(), "quantity", previous_quantity
    ).withColumn("growth", F.expr(growth))


def decompose(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split monthly series into ``trend``, ``seasonal`` and ``residual`` by classical additive decomposition.

    The trend is the centred 2x12 moving average, so trend and residual are null for the first and last
    six months. Series shorter than 24 months are dropped, as their trend can't cover every calendar month.
    """
    series_window = Window.partitionBy(*by)
    ordered_window = series_window.orderBy("month_no")
    sum_13m, sum_11m = (
        F.sum("quantity").over(ordered_window.rowsBetween(-n, n)) for n in (6, 5)
    )
    bounds = {
        "_first": F.min("month_no").over(series_window),
        "_last": F.max("month_no").over(series_window),
    }
    has_full_window = F.expr("month_no between _first + 6 and _last - 6")
    calendar_month_window = Window.partitionBy(*by, F.col("month_no") % 12)
    mean_effect = F.avg(F.expr("if(month_no < _first + 12, _effect, null)")).over(
        series_window
    )
    return (
        fill_gaps(monthly, by, "month_no")
        .withColumns(bounds)
        .filter("_last - _first + 1 >= 24")
        .withColumn("trend", F.when(has_full_window, (sum_13m + sum_11m) / 24))
        .withColumn(
            "_effect", F.avg(F.expr("quantity - trend")).over(calendar_month_window)
        )
        .withColumn("seasonal", F.col("_effect") - mean_effect)
        .withColumn("residual", F.expr("quantity - trend - seasonal"))
        .select(*by, _month_label(), "quantity", "trend", "seasonal", "residual")
    )


def detect_spikes(
    daily: DataFrame, by: Sequence[str], half_window: int = 7, factor: float = 5.0
) -> DataFrame:
    """Return days whose quantity exceeds ``factor`` times the median of the neighbouring days with sales.

    Uses up to ``half_window`` rows on each side. Requires at least ``half_window`` neighbours in
    total and a positive median.
    """
    ordered_window = Window.partitionBy(*by).orderBy("order_date")
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    neighbours = F.array(
        *(F.lag("quantity", offset).over(ordered_window) for offset in offsets)
    )
    # The descending sort puts nulls (missing neighbours) last.
    n_neighbours = " + ".join(
        f"int(_sorted[{index}] is not null)" for index in range(len(offsets))
    )
    median = "(get(_sorted, int((_n - 1) / 2)) + get(_sorted, int(_n / 2))) / 2"
    return (
        daily.withColumn("_sorted", F.sort_array(neighbours, asc=False))
        .withColumn("_n", evaluate_once(F.expr(n_neighbours)))
        .withColumn("neighbour_median", F.expr(median))
        .filter(
            f"_n >= {half_window} and neighbour_median > 0 and quantity > {factor}D * neighbour_median"
        )
        .selectExpr(
            *by,
            "order_date",
            "quantity",
            "neighbour_median",
            "quantity / neighbour_median as ratio",
        )
    )


def compute_autocorrelation(
    daily: DataFrame, by: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Compute the autocorrelation of each series at each of ``lags``, treating missing days as zero.

    Zeros contribute nothing to the sums, so no gap filling is needed. With n days, total S and
    p lagged pairs, n^2 times the sum of the cross-products of deviations from the mean equals
    n^2 * (sum of pair products) - n * S * (sum of pair values) + p * S^2, which is exact in integer arithmetic.
    """
    ordered_window = Window.partitionBy(*by).orderBy("t")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_cols = {
        f"x_{lag}": F.max("quantity").over(ordered_window.rangeBetween(-lag, -lag))
        for lag in lags
    }
    bounds = {
        "first_t": F.min("t").over(series_window),
        "last_t": F.max("t").over(series_window),
    }
    x = f"cast(quantity as {WIDE_INTEGER})"
    lag_structs = ", ".join(
        f"""named_struct(
            'lag_days', {lag},
            'products', coalesce(sum({x} * x_{lag}), 0),
            'members', sum(quantity * (int(t - {lag} >= first_t) + int(t + {lag} <= last_t))))"""
        for lag in lags
    )
    sums_df = (
        daily.withColumn("t", F.unix_date("order_date"))
        .withColumns({**bounds, **lag_cols})
        .groupBy(*by)
        .agg(
            F.expr(f"cast(max(t) - min(t) + 1 as {WIDE_INTEGER}) as n"),
            F.expr(f"cast(sum(quantity) as {WIDE_INTEGER}) as total"),
            F.expr(f"sum({x} * quantity) as squares"),
            F.expr(f"array({lag_structs}) as per_lag"),
        )
    )
    scaled_covariance = (
        "double(n * n * products - n * total * members + n_pairs * total * total)"
    )
    scaled_variance = "double(n * n * squares - n * total * total)"
    autocorrelation = f"if(n_pairs > 0, try_divide({scaled_covariance}, {scaled_variance}), null) as autocorrelation"
    return (
        sums_df.selectExpr("*", "inline(per_lag)")
        .withColumn("n_pairs", F.expr("greatest(bigint(n) - lag_days, 0)"))
        .selectExpr(*by, "lag_days", "n_pairs", autocorrelation)
    )


def _month_label() -> Column:
    return year_month(month_start("month_no")).alias("year_month")
