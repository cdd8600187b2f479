"""Tests for reading and writing files in the three CSV layouts."""

from datetime import date
from pathlib import Path

import pytest

from demandtide.operators.weekday import REPORT_SCHEMA
from demandtide.plans.charts import weekday_report_chart
from demandtide.plans.exports import predictions_csv_export
from demandtide.sources import csv_files
from demandtide.sources.warehouse import Warehouse
from tests.support import to_sorted_tuples


def test_daily_export_writes_single_file_with_expected_bytes(spark, output_dir):
    rows = [(date(2022, 3, 7), 318), (date(1995, 1, 1), -4), (date(2022, 3, 8), None)]
    daily_df = spark.createDataFrame(rows, "order_date date, quantity long")
    path = Path(csv_files.export_daily(Warehouse(spark, output_dir), daily_df))
    assert (
        path.read_bytes()
        == b'"DATA_ACHIZITIE","CANTITATE"\n01-JAN-95,-4\n07-MAR-22,318\n08-MAR-22,\n'
    )
    assert [entry for entry in path.parent.iterdir() if entry.suffix != ".crc"] == [
        path
    ]
    assert to_sorted_tuples(csv_files.read_daily(spark, str(path))) == to_sorted_tuples(
        daily_df
    )


def test_report_export_preserves_nulls(spark, output_dir):
    report_df = spark.createDataFrame(
        [("2022-03", 700.0, 41.5, 0.25, None, 1e8, -3.0, None)], REPORT_SCHEMA
    )
    path = csv_files.export_report(Warehouse(spark, output_dir), report_df)
    assert (
        Path(path).read_text().splitlines()[1]
        == '"2022-03",700,41.5,0.25,,100000000,-3,'
    )
    assert to_sorted_tuples(csv_files.read_report(spark, path)) == to_sorted_tuples(
        report_df
    )


def test_log_export_does_not_overwrite_unrelated_files(spark, odd_dir, output_dir):
    unrelated_file = Path(output_dir, "exports", "forecast_log", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        predictions_csv_export(spark, odd_dir, output_dir)
    assert unrelated_file.read_text() == "keep me"


def test_chart_reads_existing_export_without_input_tables(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text(
        '"LUNA_AN","MON","TUE","WED","THU","FRI","SAT","SUN"\n"2022-03",5,4,3.5,6,7,9,\n'
    )
    points = to_sorted_tuples(
        weekday_report_chart(spark, "nowhere", export=str(path)).drop("expected_scale")
    )
    assert points == [
        ("2022-03", day, value, 3.5, 9)
        for day, value in enumerate([5, 4, 3.5, 6, 7, 9, None], 1)
    ]


def test_prediction_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "predictions.csv"
    path.write_text('"PREDICTION","CASE_ID","ACTUAL"\n301.625,17-MAR-24,318\n')
    assert to_sorted_tuples(csv_files.read_predictions(spark, str(path))) == [
        (date(2024, 3, 17), 318, 301.625)
    ]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize("line", ["31-FEB-20,5", "01-JAN-20,five", "01-JAN-20,5,6"])
def test_daily_reader_raises_on_malformed_records(spark, tmp_path, line):
    path = tmp_path / "daily.csv"
    path.write_text(f'"DATA_ACHIZITIE","CANTITATE"\n{line}\n')
    with pytest.raises(Exception, match="unreadable date|MALFORMED|FAILED_READ_FILE"):
        csv_files.read_daily(spark, str(path)).collect()
