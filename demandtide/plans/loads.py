"""Jobs that ingest CSV files from franchise outlets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import WEEKDAY_NAMES
from demandtide.functions.numeric import id_bucket_start
from demandtide.operators.quality import split_by_status
from demandtide.operators.weekday import unpivot_weekdays, with_value_range
from demandtide.runtime import cached, run_concurrently
from demandtide.sources import csv_lines
from demandtide.sources.export_folder import read_export_folder
from demandtide.sources.inputs import Inputs
from demandtide.sources.scratch import scratch_tables, stored
from demandtide.sources.tables import MergeTable
from demandtide.sources.warehouse import Warehouse

OUTLET_DAILY_SCHEMA = (
    "outlet_id bigint, order_date date, quantity bigint, file_id bigint, "
    "exported_at timestamp_ntz, line_no int"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no int, outlet_id bigint, exported_at timestamp_ntz, "
    "status string, line_text string"
)


def daily_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load daily sales files into the typed table ``daily_lines``, quarantining malformed lines."""
    parsed_df = csv_lines.parse_daily_lines(
        Inputs(spark, data_dir).read("export_lines")
    )
    return _load_and_quarantine(
        Warehouse(spark, output_dir), "daily", parsed_df, csv_lines.DAILY_FIELDS
    )


def pivot_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load weekday report files into the typed table ``pivot_lines``, quarantining malformed lines."""
    parsed_df = csv_lines.parse_report_lines(
        Inputs(spark, data_dir).read("export_lines")
    )
    return _load_and_quarantine(
        Warehouse(spark, output_dir), "pivot", parsed_df, csv_lines.REPORT_FIELDS
    )


def predictions_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load prediction files into the typed table ``prediction_lines``, quarantining malformed lines.

    Column order is determined by each file's header.
    """
    parsed_df = csv_lines.parse_prediction_lines(
        Inputs(spark, data_dir).read("export_lines")
    )
    return _load_and_quarantine(
        Warehouse(spark, output_dir),
        "prediction",
        parsed_df,
        csv_lines.PREDICTION_FIELDS,
    )


def pivot_csv_weekday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each outlet's latest weekday report into chart series, with the report's min and max values."""
    valid_df, _ = split_by_status(
        csv_lines.parse_report_lines(Inputs(spark, data_dir).read("export_lines"))
    )
    unpivoted_df = unpivot_weekdays(
        with_value_range(csv_lines.get_latest_outlet_reports(valid_df), ["outlet_id"])
    )
    return unpivoted_df.select(
        "outlet_id", "year_month", "weekday", "avg_quantity", "lo", "hi"
    )


def daily_csv_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily files into ``outlet_daily_sales``, keeping one row per outlet and date.

    Run on each new batch of files with the same ``output_dir``. The latest export for a date takes
    precedence, so the merge is idempotent and independent of arrival order.
    """
    warehouse = Warehouse(spark, output_dir)
    target_table = outlet_daily_table(warehouse)
    quarantine_table = warehouse.merge_table(
        "outlet_daily_quarantine", QUARANTINE_SCHEMA, F.year("exported_at")
    )
    with cached(
        csv_lines.validate_daily_lines(Inputs(spark, data_dir).read("export_lines"))
    ) as validated_df:
        valid_df, invalid_df = split_by_status(validated_df)
        run_concurrently(
            spark,
            lambda: upsert_outlet_days(target_table, valid_df),
            lambda: quarantine_table.upsert(invalid_df, ["file_id", "line_no"]),
        )
    return target_table.read().drop("line_no")


def csv_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of CSV files into one typed table per layout and return all data lines.

    ``data_dir`` must contain the files as ``<layout>/<outlet id>/<file id>.csv``. Valid lines are written to
    ``daily_file_lines``, ``pivot_file_lines`` and ``predictions_file_lines``; invalid lines and their raw text go to
    ``file_line_quarantine``. Earlier loads are retained, and reloading a file replaces its own rows. A corrected
    file needs a new ID. Files with unrecognized paths are listed in ``skipped_files``.
    """
    warehouse = Warehouse(spark, output_dir)
    file_key = ["layout", "outlet_id", "file_id"]
    with scratch_tables(spark) as materialize:
        lines_df, skipped_df = read_export_folder(spark, data_dir, materialize)
        # Materialize only prediction lines: matching them to their file headers requires multiple scans.
        predictions_df = materialize(lines_df.filter("layout = 'predictions'"))
        weekday_values = F.when(F.col("status") == "ok", F.array(*WEEKDAY_NAMES))
        column_mapping = {"case_id": "order_date", "actual": "quantity"}
        layout_dfs = (
            csv_lines.parse_daily_lines(lines_df),
            csv_lines.parse_prediction_lines(predictions_df, "path").withColumnsRenamed(
                column_mapping
            ),
            csv_lines.parse_report_lines(lines_df)
            .withColumn("cells", weekday_values)
            .drop(*WEEKDAY_NAMES),
        )
        parsed_df = stored(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs
            ).drop("path")
        )

    def upsert_lines(table_name: str, condition: str, *columns: str) -> None:
        filtered_df = parsed_df.filter(condition).select(*file_key, "line_no", *columns)
        table = warehouse.merge_table(
            table_name,
            filtered_df.schema.toDDL(),
            id_bucket_start("file_id", least_bits=12),
        )
        table.upsert(filtered_df, file_key)

    def make_loader(layout: str, *columns: str) -> Callable[[], None]:
        return partial(
            upsert_lines,
            f"{layout}_file_lines",
            f"status = 'ok' and layout = '{layout}'",
            *columns,
        )

    run_concurrently(
        spark,
        make_loader("daily", "order_date", "quantity"),
        make_loader("pivot", "year_month", "cells"),
        make_loader("predictions", "order_date", "quantity", "prediction"),
        lambda: upsert_lines(
            "file_line_quarantine", "status != 'ok'", "line_text", "status"
        ),
        lambda: warehouse.table("skipped_files").replace(skipped_df),
    )
    return parsed_df


def outlet_daily_table(
    warehouse: Warehouse, name: str = "outlet_daily_sales"
) -> MergeTable:
    """Return the table holding the latest quantity per outlet and date, with its source file and line number."""
    return warehouse.merge_table(
        name, OUTLET_DAILY_SCHEMA, F.trunc("order_date", "month")
    )


def upsert_outlet_days(
    target_table: MergeTable, daily_df: DataFrame, batch_id: int | None = None
) -> None:
    """Insert new outlet-date rows and update existing ones for which ``daily_df`` has a newer revision."""
    target_table.merge(
        csv_lines.get_latest_outlet_days(daily_df),
        lambda existing_df, updates_df: csv_lines.get_latest_outlet_days(
            existing_df.unionByName(updates_df)
        ),
        batch_id,
    )


def _load_and_quarantine(
    warehouse: Warehouse,
    prefix: str,
    parsed_df: DataFrame,
    fields: csv_lines.FieldParsers,
) -> DataFrame:
    """Overwrite the ``loaded`` and ``quarantined`` outputs of ``<prefix>_lines`` and return the rows from both."""
    table_pair = warehouse.table_pair(
        f"{prefix}_lines", F.expr("status = 'ok'"), "loaded", "quarantined"
    )
    lines_df = parsed_df.select(
        "file_id", "line_no", "outlet_id", "status", *fields, "line_text"
    )
    return table_pair.replace(csv_lines.nullify_valid_line_text(lines_df)).drop(
        "line_text"
    )
