"""Jobs that export CSV files for analysts and verify them by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.text import has_short_year
from demandtide.operators import sales
from demandtide.operators.weekday import weekday_report
from demandtide.runtime import run_concurrently, ensure_min_parallelism
from demandtide.sources import csv_files
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import Warehouse


def daily_sales_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily series to ``exports/daily_sales.csv`` and return the file's numbered lines."""
    daily = sales.daily_totals(*Inputs(spark, data_dir).sales())
    path = csv_files.export_daily(Warehouse(spark, output_dir), daily)
    return csv_files.read_numbered_lines(spark, path)


def weekday_report_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekday report to ``exports/weekday_report.csv`` and return the file's numbered lines."""
    report = weekday_report(
        sales.weighted_daily_totals(*Inputs(spark, data_dir).sales())
    )
    path = csv_files.export_report(Warehouse(spark, output_dir), report)
    return csv_files.read_numbered_lines(spark, path)


def predictions_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the forecast log to one CSV directory per model, and return the rows read back.

    Rows dated outside the two-digit year range are written to the ``unexported_predictions`` table instead.
    """
    log_df = Inputs(spark, data_dir).read("forecast_log")
    warehouse = Warehouse(spark, output_dir)
    is_exportable = F.isnull("case_id") | has_short_year("case_id")
    path, _ = run_concurrently(
        spark,
        lambda: csv_files.export_forecast_log(
            warehouse, ensure_min_parallelism(log_df.filter(is_exportable), "series_id")
        ),
        lambda: warehouse.table("unexported_predictions").replace(
            log_df.filter(~is_exportable)
        ),
    )
    return csv_files.read_forecast_log(spark, path)
