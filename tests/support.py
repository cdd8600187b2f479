"""Test helpers for writing small input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from demandtide.catalog import get_sql_statements
from demandtide.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable auto-broadcast joins and force many partitions so small tables get the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": "1k",
}


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def write_input_file(folder, table_name, rows, file_name=None):
    """Write tuples to a Parquet file in an input table and return its path. Overwrites ``file_name`` if it exists."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = table_dir / f"{file_name or uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_input_file(folder, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def build_sales_tables(*totals):
    """Build the order and order line tables, with one order per (product, day, quantity) tuple."""
    return {
        "shop_orders": [
            (order_id, day, None, None) for order_id, (_, day, _) in enumerate(totals)
        ],
        "order_lines": [
            (product_id, order_id, quantity, None)
            for order_id, (product_id, _, quantity) in enumerate(totals)
        ],
    }


def list_data_files(folder):
    """Return a table's Parquet files as a set of (partition directory, file name) pairs."""
    return {
        (path.parent.name, path.name) for path in Path(folder).glob("part=*/*.parquet")
    }


def query(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {table_name} as select * from read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def frame(rows):
    """Convert a Spark DataFrame or Arrow table to pandas, with dates as datetime64."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return table.to_pandas(date_as_object=False)


def to_sorted_tuples(rows):
    """Convert a Spark DataFrame or Arrow table to a list of tuples in deterministic order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two multisets of rows are equal, allowing floats to differ by ``tolerance``."""
    actual, expected = (
        (
            sorted(rows, key=_row_sort_key)
            if isinstance(rows, list)
            else to_sorted_tuples(rows)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, job_name, data_dir):
    """Assert that a job's columns, types and rows match those of its reference SQL query."""
    actual = result.toArrow()
    expected = query(data_dir, get_sql_statements()[job_name])
    assert _get_field_types(actual.schema) == _get_field_types(expected.schema)
    assert_same_rows(actual, expected)


def daily_totals(data_dir, *group_cols):
    """Compute daily totals in DuckDB, independently of Spark, and add ``month``, ``weekday`` and ``year``."""
    totals = frame(
        query(
            data_dir,
            f"""select {"".join(f"{name}, " for name in group_cols)} order_date, sum(quantity)::bigint as quantity
                from order_lines join shop_orders using (order_id) left join sales_agents using (agent_id)
                where quantity is not null and order_date is not null
                group by all order by all""",
        )
    )
    return add_calendar_columns(totals.dropna(subset=list(group_cols)))


def add_calendar_columns(df, date_col="order_date"):
    return df.assign(
        month=df[date_col].dt.month,
        weekday=df[date_col].dt.weekday,
        year=df[date_col].dt.year,
    )


def predict_seasonal_mean(train, test, *group_cols):
    """Predict each test day as the training mean for its month and weekday, falling back to the series mean."""
    seasonal_keys = [*group_cols, "month", "weekday"]
    means = test.join(
        train.groupby(seasonal_keys).quantity.mean().rename("mean"), on=seasonal_keys
    )["mean"]
    if not group_cols:
        return means.fillna(train.quantity.mean())
    return means.fillna(
        test.join(
            train.groupby(list(group_cols)).quantity.mean().rename("all"),
            on=list(group_cols),
        )["all"]
    )


def rmse(predicted, actual):
    return math.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def fill_missing_days(series, last_day=None):
    """Return a single series' quantities indexed by date, filling missing days with zero."""
    days = pd.date_range(series.order_date.min(), last_day or series.order_date.max())
    return series.set_index("order_date").quantity.reindex(days, fill_value=0)


@contextmanager
def sql_conf(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan as a string."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def inject_failure_once(
    monkeypatch, target, method, predicate=lambda *args, **kwargs: True
):
    """Patch ``target.method`` to raise :class:`SimulatedStop` on the first call that satisfies ``predicate``."""
    original, failures = getattr(target, method), []

    def fail_once(*args, **kwargs):
        if not failures and predicate(*args, **kwargs):
            failures.append(True)
            raise SimulatedStop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, fail_once)


def _get_field_types(schema):
    return [
        (field.name, getattr(field.type, "value_type", field.type)) for field in schema
    ]


def _row_sort_key(row):
    """Return a sort key with floats as tiebreakers, so rounding error can only reorder otherwise equal rows."""
    exact_key = tuple(
        "" if isinstance(value, float | list) else repr(value) for value in row
    )
    return exact_key, tuple(
        (value != value, value == value and value)
        for value in row
        if isinstance(value, float)
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected
