"""Feature engineering and analysis jobs for per-product sales time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import CYCLE_DAYS, days_since
from demandtide.functions.draws import DEFAULT_SEED
from demandtide.models.clustering import cluster_profiles
from demandtide.operators import features, sales, seasonality, series
from demandtide.operators.features import DEFAULT_CUTOFF
from demandtide.operators.metrics import summarize_target
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import register_view

PRODUCT_KEY = ("product_id",)


def train_test_views(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Add calendar features to daily product sales and split them into train and test sets at ``cutoff``.

    Also registers the splits as the ``product_sales_train`` and ``product_sales_test`` views.
    """
    features_df = features.add_calendar_features(_daily(spark, data_dir))
    train_df, test_df = features.time_split(features_df, cutoff)
    register_view(train_df, "product_sales_train")
    register_view(test_df, "product_sales_test")
    return features_df.withColumn("split", features.split_label(cutoff))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sine/cosine encodings of weekday, month and position in the yearly cycle to daily product sales."""
    return (
        _daily(spark, data_dir)
        .transform(features.cyclical_encode, "weekday", F.weekday("order_date"), 7)
        .transform(features.cyclical_encode, "month", F.month("order_date"), 12)
        .transform(
            features.cyclical_encode, "year", days_since("order_date"), CYCLE_DAYS
        )
    )


def training_summary(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarize daily totals before ``cutoff`` per product, plus an overall row with a null ``product_id``."""
    train_df, _ = features.time_split(_daily(spark, data_dir), cutoff)
    overall_df = summarize_target(sales.aggregate_lines(train_df, "order_date")).filter(
        "n_days > 0"
    )
    return summarize_target(train_df, PRODUCT_KEY).unionByName(
        overall_df, allowMissingColumns=True
    )


def series_head(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` days with sales for each product."""
    return series.head(_daily(spark, data_dir), PRODUCT_KEY, n)


def product_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in each product's sales series and add trailing-week and 52-week lag features."""
    return series.with_lag_features(
        series.fill_gaps(_daily(spark, data_dir), PRODUCT_KEY), PRODUCT_KEY
    )


def daily_spikes(
    spark: SparkSession, data_dir: str, *, window_radius: int = 7, factor: float = 5.0
) -> DataFrame:
    """Detect spikes in each product's daily sales relative to the surrounding days with sales."""
    return series.detect_spikes(
        _daily(spark, data_dir), PRODUCT_KEY, window_radius, factor
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = (1, 7, 182, 364)
) -> DataFrame:
    """Compute the autocorrelation of each product's daily sales at the given ``lags``, in days."""
    return series.compute_autocorrelation(_daily(spark, data_dir), PRODUCT_KEY, lags)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly sales into trend, seasonal and residual components."""
    orders_df, lines_df = Inputs(spark, data_dir).sales()
    return series.decompose(
        series.aggregate_monthly_sales(
            sales.join_valid_lines(orders_df, lines_df), PRODUCT_KEY, source=lines_df
        ),
        PRODUCT_KEY,
    )


def weekday_pattern_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each product's weekday pattern fits the sinusoid assumed by demand planning."""
    return seasonality.summarize_weekday_pattern(
        _read_sales(spark, data_dir), PRODUCT_KEY
    )


def harmonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's base level, trend, and yearly and weekly harmonics."""
    return seasonality.fit_harmonics(_daily(spark, data_dir), PRODUCT_KEY)


def seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's next seven days by exponential smoothing with weekday effects."""
    return seasonality.smooth_week_ahead(_daily(spark, data_dir), PRODUCT_KEY)


def seasonal_factor_fit(
    spark: SparkSession, data_dir: str, *, n_passes: int = 10
) -> DataFrame:
    """Estimate each category's month and weekday factors, accounting for new and discontinued products."""
    inputs = Inputs(spark, data_dir)
    orders_df, lines_df = inputs.sales()
    daily_df = sales.aggregate_product_daily_sales(
        orders_df, lines_df.filter("quantity > 0")
    )
    categorized_df = sales.with_category(daily_df, inputs.read("products")).filter(
        "category is not null"
    )
    return seasonality.fit_factors(categorized_df, "product_id", "category", n_passes)


def product_season_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 4,
    min_lines: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster products by monthly sales profile so that similar products can share a seasonal pattern."""
    profiles_df = seasonality.compute_monthly_profiles(
        _read_sales(spark, data_dir), PRODUCT_KEY, min_lines
    )
    return cluster_profiles(profiles_df, n_clusters, seed)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.join_valid_lines(*Inputs(spark, data_dir).sales())


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
