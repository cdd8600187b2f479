"""Jobs that aggregate sales by day, weekday and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandtide.operators import rollups, sales, series
from demandtide.operators.quality import validate_primary_key
from demandtide.operators.weekday import (
    REPORT_SCHEMA,
    compute_weekday_means,
    weekday_report,
)
from demandtide.runtime import checkpointed
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import Warehouse

DAILY_SCHEMA = "order_date date, quantity bigint"


def daily_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``daily_sales`` table (units sold per order date) used by reports and forecasts."""
    daily_df = publish_daily_sales(
        Warehouse(spark, output_dir), *Inputs(spark, data_dir).sales()
    )
    return daily_df.orderBy(daily_df.order_date.asc_nulls_last())


def weekday_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``weekday_report``: mean daily sales per month and weekday, weighted by daily order count."""
    daily_df = sales.weighted_daily_totals(*Inputs(spark, data_dir).sales())
    return publish_report(
        Warehouse(spark, output_dir), weekday_report(daily_df)
    ).orderBy("year_month")


def daily_order_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold and the order counts used as weights in the weekday report."""
    return sales.weighted_daily_totals(*Inputs(spark, data_dir).sales()).orderBy(
        "order_date"
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-weighted and unweighted mean daily sales per store, month and weekday."""
    inputs = Inputs(spark, data_dir)
    orders_df = sales.get_store_orders(
        inputs.read("shop_orders"), inputs.read("sales_agents")
    )
    daily_df = sales.weighted_daily_totals(
        orders_df, inputs.read("order_lines"), ["store_id"]
    )
    return compute_weekday_means(daily_df, ["store_id"]).orderBy(
        "store_id", "year_month", "weekday"
    )


def product_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-by-weekday report for each product using unweighted means."""
    daily_df = sales.aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    return weekday_report(daily_df, ["product_id"], weighted=False)


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, orders and active clients per category by month, quarter, year and overall."""
    inputs = Inputs(spark, data_dir)
    return rollups.rollup_by_category(*inputs.sales(), inputs.read("products"))


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly sales year over year to check for recurring seasonality."""
    orders_df, lines_df = Inputs(spark, data_dir).sales()
    monthly_df = series.aggregate_monthly_sales(
        sales.join_valid_lines(orders_df, lines_df), ["product_id"], source=lines_df
    )
    return series.compute_year_over_year(monthly_df, ["product_id"])


def quarter_top_products(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the top ``n`` best-selling products per category and calendar quarter."""
    inputs = Inputs(spark, data_dir)
    return rollups.get_top_products(
        sales.join_valid_lines(*inputs.sales()), inputs.read("products"), n
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active clients per store by month, year and overall."""
    inputs = Inputs(spark, data_dir)
    orders_df = sales.get_store_orders(
        inputs.read("shop_orders"), inputs.read("sales_agents")
    )
    return rollups.estimate_active_clients(orders_df, ["store_id"])


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily product sales per month and weekday to show variation that means would hide."""
    daily_df = sales.aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    return rollups.estimate_calendar_quantiles(
        daily_df, {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Estimate the most frequent products among the order lines entered in each year.

    Allowing for sketch error, the default includes every product with a share of at least 0.2% and none below 0.1%.
    """
    lines_df = Inputs(spark, data_dir).read("order_lines").filter("line_ts is not null")
    product_years_df = lines_df.selectExpr("year(line_ts) as year", "product_id")
    frequent_df = rollups.estimate_frequent_items(
        product_years_df, "product_id", ["year"], min_share
    )
    return frequent_df.withColumnsRenamed(
        {"n_rows": "n_lines", "group_rows": "year_lines"}
    )


def publish_daily_sales(
    warehouse: Warehouse, orders_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Overwrite the ``daily_sales`` table and read it back."""
    return warehouse.table("daily_sales", DAILY_SCHEMA).replace(
        sales.daily_sales(orders_df, lines_df)
    )


def publish_report(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    """Validate that ``year_month`` is non-null and unique, then overwrite ``weekday_report`` and read it back."""
    report_df = checkpointed(report_df)
    validate_primary_key(report_df, ["year_month"])
    return warehouse.table("weekday_report", REPORT_SCHEMA).replace(report_df)
