"""Jobs that prepare chart data from the CSV files exported for analysts.

Charts read the exported file rather than the source tables, so the chart and the export always agree.
By default each job writes a fresh export first; pass ``export`` to chart an existing file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.seasons import weekday_scale
from demandtide.functions.text import has_short_year
from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import FORECAST_SETTINGS, TreeSettings
from demandtide.operators import sales
from demandtide.operators.features import DEFAULT_CUTOFF, split_label, time_split
from demandtide.operators.metrics import accuracy, attach_predictions
from demandtide.operators.weekday import (
    compute_value_range,
    weekday_report,
    unpivot_weekdays,
)
from demandtide.runtime import run_concurrently
from demandtide.sources import csv_files
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import Warehouse


def weekday_report_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str = "",
) -> DataFrame:
    """Unpivot the exported weekday report into one curve per month, with weekday on the x-axis.

    ``expected_scale`` is the reference sinusoid; ``lo`` and ``hi`` are the minimum and maximum across all curves.
    """
    if not export:
        daily = sales.weighted_daily_totals(*Inputs(spark, data_dir).sales())
        export = csv_files.export_report(
            Warehouse(spark, output_dir), weekday_report(daily)
        )
    report = csv_files.read_report(spark, export)
    bounds = {
        name: F.lit(value).cast("double")
        for name, value in compute_value_range(report).first().asDict().items()
    }
    return unpivot_weekdays(report).withColumns(
        {"expected_scale": weekday_scale(F.col("weekday") - 1), **bounds}
    )


def daily_forecast_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str = "",
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = FORECAST_SETTINGS,
    patience: int = 50,
) -> DataFrame:
    """Forecast the exported daily series, export the predictions, and join them to the full series.

    The test set is also the validation set for early stopping; its metrics are written to ``chart_accuracy``.
    Dates outside the two-digit year range are not charted, but saved in the ``set_aside`` part of ``chart_days``.
    """
    warehouse = Warehouse(spark, output_dir)
    if not export:
        is_exportable = has_short_year("order_date")
        tables = warehouse.table_pair(
            "chart_days", is_exportable, "exported", "set_aside"
        )
        totals = tables.replace(sales.daily_totals(*Inputs(spark, data_dir).sales()))
        export = csv_files.export_daily(warehouse, totals.filter(is_exportable))
    daily = csv_files.read_daily(spark, export)
    train, test = time_split(daily, cutoff)
    model = CalendarModel.fit(
        train, Recipe(settings, "mon0", patience=patience), validation=test
    )
    scored_df = model.score_cases(test)
    path, _ = run_concurrently(
        spark,
        lambda: csv_files.export_predictions(
            warehouse, scored_df, "chart_predictions.csv"
        ),
        lambda: warehouse.table("chart_accuracy").replace(accuracy(scored_df)),
    )
    labelled_df = daily.withColumn("split", split_label(cutoff))
    return attach_predictions(labelled_df, csv_files.read_predictions(spark, path))
