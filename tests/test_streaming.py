"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from demandtide.catalog import get_sql_statements
from demandtide.models.calendar_trees import CalendarModel
from demandtide.operators.features import time_split
from demandtide.operators.sales import daily_totals
from demandtide.sources import inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.tables import ParquetFolder
from demandtide.sources.warehouse import Warehouse
from demandtide.streaming import forecasts, outlets, sales
from demandtide.streaming.matching import OrderMatcher
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    write_input_file,
    query,
    inject_failure_once,
    to_sorted_tuples,
    write_tables,
)

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "stream_daily_sales": (["order_lines"], "store_daily_sales"),
    "stream_weekday_report": (["shop_orders", "order_lines"], "live_weekday_report"),
    "stream_line_append": (["order_lines"], "distinct_lines"),
    "stream_order_totals": (["shop_orders", "order_lines"], "order_totals"),
    "stream_rolling_week": (["order_lines"], "category_entry_days"),
    "stream_outlet_monthly_sales": (["export_lines"], "outlet_monthly_sales"),
    "stream_forecast_errors": (["forecast_log"], "weekly_forecast_errors"),
}


def deliveries(data_dir, stream_tables, n_deliveries=3):
    """Write the static edge-case tables, then the streaming ones in shuffled chunks, yielding after each chunk."""
    tables = odd_tables.build_tables()
    stream_rows = {name: tables.pop(name) for name in stream_tables}
    write_tables(data_dir, **tables)
    for rows in stream_rows.values():
        random.Random(3).shuffle(rows)
    for chunk_index in range(n_deliveries):
        for name, rows in stream_rows.items():
            write_input_file(data_dir, name, rows[chunk_index::n_deliveries])
        yield chunk_index


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "STREAM_BYTES_PER_CORE", 1)
    data_dir = str(tmp_path / "input")
    list(deliveries(data_dir, ["order_lines"]))
    assert_matches_sql(
        sales.stream_daily_sales(spark, data_dir, output_dir),
        "stream_daily_sales",
        data_dir,
    )
    assert (
        len(
            Warehouse(spark, output_dir).files.names_in(
                f"{output_dir}/checkpoints/daily_sales/commits"
            )
        )
        > 2
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, output_dir):
    orders = [(1, date(2024, 1, 1), None, None)]
    line = (7, 1, 10, None)
    data_dir = write_tables(tmp_path / "input", shop_orders=orders, order_lines=[line])
    sales.stream_daily_sales(spark, data_dir, output_dir)
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(write_input_file(data_dir, "order_lines", [line]), (old_mtime, old_mtime))
    assert sales.stream_daily_sales(spark, data_dir, output_dir).first().quantity == 20


def test_orders_without_lines_update_live_report(spark, tmp_path, output_dir):
    mondays = date(2024, 1, 1), date(2024, 1, 8)
    data_dir = write_tables(
        tmp_path / "input",
        shop_orders=[(1, mondays[0], None, None), (2, mondays[1], None, None)],
        order_lines=[(7, 1, 10, None), (7, 2, 30, None)],
    )
    assert sales.stream_weekday_report(spark, data_dir, output_dir).first().mon == 20
    write_input_file(
        data_dir,
        "shop_orders",
        [(3, mondays[0], None, None), (4, mondays[0], None, None)],
    )
    assert sales.stream_weekday_report(spark, data_dir, output_dir).first().mon == 15


def test_invalid_outlet_lines_are_quarantined_with_raw_text(spark, odd_dir, output_dir):
    outlets.stream_outlet_monthly_sales(spark, odd_dir, output_dir)
    sql = f"""select file_id, line_no, line_text
              from ({get_sql_statements()["daily_csv_load"]}) join export_lines using (file_id, line_no)
              where quantity is null"""
    quarantine_df = spark.read.parquet(f"{output_dir}/live_outlet_quarantine")
    assert to_sorted_tuples(
        quarantine_df.select("file_id", "line_no", "line_text")
    ) == to_sorted_tuples(query(odd_dir, sql))


def test_stream_scoring_reuses_model_from_first_run(spark, tmp_path, output_dir):
    data_dir, model = str(tmp_path / "input"), None
    for _ in deliveries(data_dir, ["order_lines"], 2):
        scored_df = forecasts.stream_sales_scoring(spark, data_dir, output_dir)
        model = model or ModelStore(Warehouse(spark, output_dir)).load(
            "live_forecast", CalendarModel
        )
        _, holdout_df = time_split(
            daily_totals(*inputs.Inputs(spark, data_dir).sales())
        )
        assert to_sorted_tuples(scored_df) == to_sorted_tuples(
            model.score_cases(holdout_df)
        )


def test_stream_scoring_trains_when_history_is_available(spark, tmp_path, output_dir):
    orders = [(1, date(2023, 1, 2), None, None), (2, date(2024, 1, 1), None, None)]
    data_dir = write_tables(tmp_path / "input", shop_orders=orders)
    assert forecasts.stream_sales_scoring(spark, data_dir, output_dir).isEmpty()
    write_input_file(data_dir, "order_lines", [(7, 1, 10, None), (7, 2, 30, None)])
    (scored_row,) = forecasts.stream_sales_scoring(
        spark, data_dir, output_dir
    ).collect()
    assert (scored_row.actual, scored_row.prediction) == pytest.approx(
        (30, 10), abs=0.1
    )


def test_days_scored_before_training_are_rescored(spark, tmp_path, output_dir):
    orders = [(1, date(2023, 1, 2), None, None), (2, date(2024, 1, 1), None, None)]
    data_dir = write_tables(
        tmp_path / "input", shop_orders=orders, order_lines=[(7, 2, 30, None)]
    )
    assert to_sorted_tuples(
        forecasts.stream_sales_scoring(spark, data_dir, output_dir)
    ) == [(date(2024, 1, 1), 30, 0.5)]
    write_input_file(data_dir, "order_lines", [(7, 1, 10, None)])
    (scored_row,) = forecasts.stream_sales_scoring(
        spark, data_dir, output_dir
    ).collect()
    assert (scored_row.actual, scored_row.prediction) == pytest.approx(
        (30, 10), abs=0.1
    )


def test_only_unmatched_lines_remain_pending_after_restart(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "STREAM_BYTES_PER_CORE", 1)
    data_dir = str(tmp_path / "input")
    list(deliveries(data_dir, ["shop_orders", "order_lines"], 10))
    inject_failure_once(
        monkeypatch,
        ParquetFolder,
        "_mark_applied",
        lambda table, batch: table.path.endswith("totals") and batch == 5,
    )
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        sales.stream_order_totals(spark, data_dir, output_dir)
    assert_matches_sql(
        sales.stream_order_totals(spark, data_dir, output_dir),
        "stream_order_totals",
        data_dir,
    )

    unmatched_sql = "select order_id, count(*) from order_lines anti join shop_orders using (order_id) group by all"
    pending_df = OrderMatcher(Warehouse(spark, output_dir), "order_totals").waiting(
        batch=10
    )
    assert to_sorted_tuples(
        pending_df.groupBy("order_id").sum("n_lines")
    ) == to_sorted_tuples(query(data_dir, unmatched_sql))


def test_new_line_rewrites_only_its_order_partition(spark, tmp_path, output_dir):
    orders = [
        (order_id, date(2024, 1, 1), None, None)
        for order_id in (1, 2**30, -(2**63), 2**63 - 1)
    ]
    data_dir = write_tables(tmp_path / "input", shop_orders=orders)
    sales.stream_order_totals(spark, data_dir, output_dir)
    files_before = list_data_files(f"{output_dir}/order_totals")
    write_input_file(data_dir, "order_lines", [(7, 2**30, 5, None)])
    assert (
        sales.stream_order_totals(spark, data_dir, output_dir)
        .groupBy()
        .sum("n_other")
        .first()[0]
        == 1
    )
    changed_files = files_before ^ list_data_files(f"{output_dir}/order_totals")
    assert len(files_before) == 4 and {partition for partition, _ in changed_files} == {
        f"part={2**30}"
    }
