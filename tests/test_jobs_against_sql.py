"""Every job with an exact result returns the same rows as its reference SQL query in DuckDB."""

import pytest

from demandtide.catalog import get_jobs, get_sql_statements
from tests.support import assert_matches_sql


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(get_jobs()[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    ("name", "n_sort_columns"),
    [
        ("daily_sales_table", 1),
        ("daily_order_weights", 1),
        ("weekday_report_refresh", 1),
        ("weekday_profile", 3),
    ],
)
def test_reports_are_sorted_in_calendar_order_with_nulls_last(
    spark, odd_dir, name, n_sort_columns
):
    sort_keys = [
        row[:n_sort_columns] for row in get_jobs()[name](spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, key=lambda key: (key[0] is None, key))
