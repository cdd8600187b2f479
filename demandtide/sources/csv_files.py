"""Readers and writers for the three CSV layouts that analysts exchange: daily series, report and predictions.

All layouts use a quoted upper-case header, LF line endings, ``DD-MON-YY`` dates and empty fields for nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import WEEKDAY_NAMES
from demandtide.functions.text import (
    format_day,
    format_hundredths,
    parse_day,
    parse_year_month,
)
from demandtide.sources.warehouse import Warehouse

# The header fields of the three layouts.
DAILY_HEADER = ("DATA_ACHIZITIE", "CANTITATE")
REPORT_HEADER = ("LUNA_AN", "MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
PREDICTIONS_HEADER = ("CASE_ID", "ACTUAL", "PREDICTION")


def export_daily(
    warehouse: Warehouse, daily_df: DataFrame, name: str = "daily_sales.csv"
) -> str:
    """Write a daily series to a single file, sorted by date, and return its path."""
    fields = [format_day("order_date"), F.col("quantity")]
    return _export_file(warehouse, name, daily_df, "order_date", DAILY_HEADER, fields)


def export_report(
    warehouse: Warehouse, report_df: DataFrame, name: str = "weekday_report.csv"
) -> str:
    """Write a month-by-weekday report to a single file, sorted by month, and return its path."""
    month = F.format_string('"%s"', "year_month")
    weekday_cols = [format_hundredths(F.col(day)) for day in WEEKDAY_NAMES]
    return _export_file(
        warehouse, name, report_df, "year_month", REPORT_HEADER, [month, *weekday_cols]
    )


def export_predictions(
    warehouse: Warehouse, predictions_df: DataFrame, name: str = "predictions.csv"
) -> str:
    """Write the predictions for one series to a single file, sorted by date, and return its path."""
    fields = [format_day("case_id"), F.col("actual"), F.col("prediction")]
    return _export_file(
        warehouse, name, predictions_df, "case_id", PREDICTIONS_HEADER, fields
    )


def export_forecast_log(warehouse: Warehouse, log_df: DataFrame) -> str:
    """Write the predictions for any number of series, partitioned by model, without a shuffle.

    Model names are percent-encoded to keep partition directory names ASCII on every file system.
    """
    fields = [
        F.col("series_id"),
        format_day("case_id"),
        F.col("actual"),
        F.col("prediction"),
    ]
    model = F.url_encode("model_name").alias("model_name")
    path = warehouse.path("exports", "forecast_log")
    if any(
        not entry.startswith(("model_name=", "_"))
        for entry in warehouse.files.names_in(path)
    ):
        raise FileExistsError(f"{path} holds more than an earlier export")
    writer = _build_csv_writer(
        log_df, ("SERIES_ID", *PREDICTIONS_HEADER), fields, model
    ).partitionBy("model_name")
    writer.option("partitionOverwriteMode", "static").save(path, mode="overwrite")
    return path


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read daily files as ``order_date`` and ``quantity``. Like the other CSV readers, fails on malformed input."""
    df = _read_csv(spark, path, "order_date string, quantity bigint")
    return df.withColumn(
        "order_date", _require_parsed(parse_day(df.order_date), df.order_date)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report files as ``year_month`` and ``mon`` through ``sun``."""
    weekday_schema = ", ".join(f"{day} double" for day in WEEKDAY_NAMES)
    df = _read_csv(spark, path, f"year_month string, {weekday_schema}")
    return df.withColumn(
        "year_month", _require_parsed(parse_year_month(df.year_month), df.year_month)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction files as ``case_id``, ``actual`` and ``prediction``, resolving columns by header name."""
    df = spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    raw_date, actual, prediction = (df[name] for name in PREDICTIONS_HEADER)
    return df.select(
        _require_parsed(parse_day(raw_date), raw_date).alias("case_id"),
        actual.cast("bigint").alias("actual"),
        prediction.cast("double").alias("prediction"),
    )


def read_forecast_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_forecast_log`."""
    schema = "series_id bigint, case_id string, actual bigint, prediction double, model_name string"
    df = _read_csv(spark, path, schema)
    return df.select(
        "series_id",
        # Spark stores an empty partition value as null.
        F.coalesce(F.url_decode("model_name"), F.lit("")).alias("model_name"),
        _require_parsed(parse_day(df.case_id), df.case_id).alias("case_id"),
        "actual",
        "prediction",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-series export as a 1-based ``line_no`` and ``line_text``, including the header."""
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")
    numbered_df = spark.read.text(path, wholetext=True).select(F.posexplode(lines))
    return numbered_df.selectExpr("pos + 1 as line_no", "col as line_text")


def _export_file(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    order_by: str,
    header: Sequence[str],
    fields: Sequence[Column],
) -> str:
    """Write one sorted CSV file. A single task is enough because a series has at most one row per calendar day."""
    target_path = warehouse.path("exports", name)
    fs = warehouse.files
    with fs.staging_folder(warehouse.path("exports")) as staging_dir:
        sorted_df = df.repartition(1).sortWithinPartitions(order_by)
        _build_csv_writer(sorted_df, header, fields).option(
            "maxRecordsPerFile", 0
        ).save(staging_dir)
        (part_file,) = (
            entry for entry in fs.names_in(staging_dir) if entry.endswith(".csv")
        )
        fs.copy(f"{staging_dir}/{part_file}", target_path)
    return target_path


def _build_csv_writer(
    df: DataFrame,
    header: Sequence[str],
    fields: Sequence[Column],
    *partition_cols: Column,
) -> DataFrameWriter:
    # Spark can't quote only the header, so disable quoting and embed the quotes in the column names.
    columns = [
        field.alias(f'"{name}"') for name, field in zip(header, fields, strict=True)
    ]
    return (
        df.select(*columns, *partition_cols)
        .write.format("csv")
        .options(header=True, quote="", lineSep="\n")
    )


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")


def _require_parsed(parsed: Column, raw: Column) -> Column:
    parse_error = F.raise_error(F.concat(F.lit("unreadable date in CSV file: "), raw))
    return F.when(raw.isNotNull(), F.coalesce(parsed, parse_error))
