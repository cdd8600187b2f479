"""Parse the lines of outlet CSV files into typed rows with a validation status.

Each parser takes ``export_lines`` rows from a table or a micro-batch and preserves their columns. It adds
the typed fields and ``status``: the first of ``bad_header``, ``bad_fields``, ``bad_date`` and
``bad_number`` that applies, or ``ok``. Only ``ok`` lines have parsed values; empty numeric fields become null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions import text
from demandtide.functions.dates import WEEKDAY_NAMES
from demandtide.operators.joins import join_dimension
from demandtide.operators.spread import get_latest_records
from demandtide.runtime import ensure_min_parallelism
from demandtide.sources.csv_files import PREDICTIONS_HEADER

FieldParsers = Mapping[str, Callable[[Column], Column]]

# Column parsers for each layout. The first column must be the date.
DAILY_FIELDS: FieldParsers = {
    "order_date": text.parse_day,
    "quantity": text.parse_integer,
}
REPORT_FIELDS: FieldParsers = {
    "year_month": text.parse_year_month,
    **dict.fromkeys(WEEKDAY_NAMES, text.parse_decimal),
}
PREDICTION_FIELDS: FieldParsers = {
    "case_id": text.parse_day,
    "actual": text.parse_integer,
    "prediction": text.parse_decimal,
}

# Ordering columns for deduplication: among lines with the same key, the highest values mark the latest revision.
REVISION_COLUMNS = ("exported_at", "file_id", "line_no")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_daily_lines(export_lines: DataFrame) -> DataFrame:
    """Parse the data lines of ``daily`` files. Line 1 is skipped regardless of its content."""
    return _parse_lines(_filter_data_lines(export_lines, "daily"), DAILY_FIELDS)


def parse_report_lines(export_lines: DataFrame) -> DataFrame:
    """Parse the data lines of ``pivot`` files. Line 1 is skipped regardless of its content."""
    return _parse_lines(_filter_data_lines(export_lines, "pivot"), REPORT_FIELDS)


def parse_prediction_lines(
    export_lines: DataFrame, file_key: str = "file_id"
) -> DataFrame:
    """Parse the data lines of ``predictions`` files, taking the field order from each file's header."""
    header = F.regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
    header_names = F.transform(F.split(text.ascii_upper(header), ","), text.unquote)
    positions = [
        (F.array_position("names", name) - 1).cast("int") for name in PREDICTIONS_HEADER
    ]
    valid_headers_df = (
        export_lines.filter("line_no = 1")
        .select(file_key, header_names.alias("names"))
        .filter(F.sort_array("names") == F.lit(sorted(PREDICTIONS_HEADER)))
        .select(file_key, F.array(*positions).alias("positions"))
    )
    lines_df = join_dimension(
        _filter_data_lines(export_lines, "predictions"),
        valid_headers_df,
        file_key,
        "left",
    )
    field_positions = [
        lines_df.positions[index] for index in range(len(PREDICTION_FIELDS))
    ]
    return _parse_lines(lines_df, PREDICTION_FIELDS, field_positions).drop("positions")


def validate_daily_lines(export_lines: DataFrame) -> DataFrame:
    """Parse daily lines and flag otherwise valid lines with an empty quantity as ``no_quantity``."""
    status = F.expr("if(status = 'ok' and quantity is null, 'no_quantity', status)")
    return nullify_valid_line_text(
        parse_daily_lines(export_lines).withColumn("status", status)
    )


def get_latest_outlet_days(daily_df: DataFrame) -> DataFrame:
    """Return the latest revision for each outlet and date."""
    return get_latest_records(
        daily_df, ["outlet_id", "order_date"], REVISION_COLUMNS, ["quantity"]
    )


def get_latest_outlet_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest revision for each outlet and month, taking all values from the same line."""
    return get_latest_records(
        reports_df, ["outlet_id", "year_month"], REVISION_COLUMNS, WEEKDAY_NAMES
    )


def nullify_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for ``ok`` lines; only quarantined lines need their raw text."""
    return parsed_df.withColumn(
        "line_text", F.expr("if(status = 'ok', null, line_text)")
    )


def _filter_data_lines(export_lines: DataFrame, layout: str) -> DataFrame:
    lines_df = export_lines.filter(F.col("layout") == layout).filter("line_no > 1")
    return ensure_min_parallelism(lines_df, "file_id")


def _parse_lines(
    lines_df: DataFrame, fields: FieldParsers, positions: Sequence[Column] | None = None
) -> DataFrame:
    positions = positions or [F.lit(index) for index in range(len(fields))]
    date_col, *numeric_cols = fields
    raw_cols = {name: F.col(f"{name}_text") for name in fields}
    parsed_df = (
        lines_df.withColumn("parts", F.split("line_text", ","))
        .withColumns(
            {
                f"{name}_text": text.unquote(F.get("parts", position))
                for name, position in zip(fields, positions)
            }
        )
        .withColumns({name: parse(raw_cols[name]) for name, parse in fields.items()})
    )
    status = (
        F.when(positions[0].isNull(), "bad_header")
        .when(F.size("parts") != len(fields), "bad_fields")
        .when(F.isnull(date_col), "bad_date")
        .when(
            reduce(
                or_, (F.isnull(name) & (raw_cols[name] != "") for name in numeric_cols)
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    value_exprs = ", ".join(
        f"if(status = 'ok', {name}, null) as {name}" for name in fields
    )
    # The generator blocks predicate pushdown, which would repeat the parsing for each column a filter references.
    result_expr = f"inline(array(struct(status, {value_exprs})))"
    return parsed_df.withColumn("status", status).selectExpr(
        *lines_df.columns, result_expr
    )
