"""Incremental totals match a full rebuild after any change to order or line files, and after crash recovery."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from demandtide.plans.upserts import line_folder_sync, product_sales_upsert
from demandtide.sources.files import Files
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedStop,
    assert_matches_sql,
    list_data_files,
    write_input_file,
    query,
    sql_conf,
    inject_failure_once,
    to_sorted_tuples,
)
from tests.test_streaming import deliveries

OLD = date(2021, 3, 1)
MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
ORDERS = [
    (1, OLD, None, None),
    (2, MAY, None, None),
    (3, JUNE, None, None),
    (4, None, None, None),
]
FULL_REBUILD_SQL = """select order_date, sum(quantity)::bigint, count(*) from order_lines join shop_orders using (order_id)
             where quantity is not null and order_date is not null group by all"""


@pytest.fixture
def data_dir(tmp_path):
    write_input_file(tmp_path / "input", "shop_orders", ORDERS, "orders")
    return str(tmp_path / "input")


def write_order_lines(data_dir, file_name, *lines):
    """Write (order_id, quantity) pairs to an order_lines input file."""
    return write_input_file(
        data_dir,
        "order_lines",
        [(7, order_id, quantity, None) for order_id, quantity in lines],
        file_name,
    )


def read_stored_totals(spark, output_dir):
    """Read the daily totals directly from Parquet, as an external consumer would."""
    return to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/daily_totals").drop("part")
    )


def corrupt_file(path):
    """Corrupt a file but preserve its size and mtime, so it looks unchanged and any job that rereads it fails."""
    file_stat = path.stat()
    path.write_bytes(b"?" * file_stat.st_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_sync_applies_inserts_updates_and_deletes_without_reading_unchanged_files(
    spark, data_dir, output_dir
):
    deleted_file = write_order_lines(data_dir, "old", (1, 5), (1, 5))
    unchanged_file = write_order_lines(
        data_dir, "a [b] {c}%20*", (2, 1), (4, 9), (2, None)
    )
    write_order_lines(data_dir, "june", (3, 2), (3, 2))
    assert {
        row.action for row in line_folder_sync(spark, data_dir, output_dir).collect()
    } == {"inserted"}

    deleted_file.unlink()
    corrupt_file(unchanged_file)
    write_order_lines(data_dir, "june", (3, 2))
    write_order_lines(data_dir, "july", (5, 4), (5, -4))
    write_input_file(data_dir, "shop_orders", [(5, date(2023, 7, 1), None, None)])
    assert to_sorted_tuples(line_folder_sync(spark, data_dir, output_dir)) == [
        (OLD, 10, 2, None, None, "deleted"),
        (MAY, 1, 1, 1, 1, "kept"),
        (JUNE, 4, 2, 2, 1, "updated"),
        (date(2023, 7, 1), None, None, 0, 2, "inserted"),
    ]
    assert read_stored_totals(spark, output_dir) == [
        (MAY, 1, 1),
        (JUNE, 2, 1),
        (date(2023, 7, 1), 0, 2),
    ]
    assert {
        row.action for row in line_folder_sync(spark, data_dir, output_dir).collect()
    } == {"kept"}


def test_unmatched_lines_join_late_arriving_order_without_reread_and_can_be_retracted(
    spark, data_dir, output_dir
):
    lines_file = write_order_lines(data_dir, "early", (9, 3), (9, 4))
    assert line_folder_sync(spark, data_dir, output_dir).isEmpty()
    corrupt_file(lines_file)
    write_input_file(data_dir, "shop_orders", [(9, MAY, None, None)])
    assert to_sorted_tuples(line_folder_sync(spark, data_dir, output_dir)) == [
        (MAY, None, None, 7, 2, "inserted")
    ]
    lines_file.unlink()
    assert to_sorted_tuples(line_folder_sync(spark, data_dir, output_dir)) == [
        (MAY, 7, 2, None, None, "deleted")
    ]


def test_input_compaction_does_not_double_count_or_rewrite_partitions(
    spark, data_dir, output_dir
):
    small_files = write_order_lines(data_dir, "one", (2, 5)), write_order_lines(
        data_dir, "two", (2, 10)
    )
    product_sales_upsert(spark, data_dir, output_dir)
    files_before = list_data_files(f"{output_dir}/product_sales")
    write_order_lines(data_dir, "both", (2, 5), (2, 10))
    for path in small_files:
        path.unlink()
    assert to_sorted_tuples(product_sales_upsert(spark, data_dir, output_dir)) == [
        (7, MAY, 15, 2, "kept")
    ]
    assert list_data_files(f"{output_dir}/product_sales") == files_before


def test_upsert_picks_up_rows_added_to_single_file_table(
    spark, data_dir, tmp_path, output_dir
):
    for lines, expected_total in (([(2, 15)], 15), ([(2, 15), (2, 100)], 115)):
        (Path(data_dir) / "order_lines.parquet").write_bytes(
            write_order_lines(tmp_path, "lines", *lines).read_bytes()
        )
        assert (
            product_sales_upsert(spark, data_dir, output_dir).first().quantity
            == expected_total
        )


def test_upsert_matches_full_rebuild_after_random_file_changes(
    spark, tmp_path, output_dir
):
    rng = random.Random(5)
    data_dir = str(tmp_path)
    files = {}
    dates = [OLD, MAY, JUNE, None]
    timestamps = [None, datetime(2023, 1, 1), datetime(2024, 2, 1)]
    row_factories = {
        "shop_orders": lambda file_no: [
            (10 * file_no + offset, rng.choice(dates), None, None)
            for offset in rng.sample(range(10), 7)
        ],
        "order_lines": lambda file_no: [
            (
                rng.randrange(3),
                8 * file_no + rng.randrange(14),
                rng.choice([None, -1, 0, 1, 5]),
                rng.choice(timestamps),
            )
            for _ in range(rng.randrange(30))
        ],
    }
    for table in row_factories:
        write_input_file(data_dir, table, [])
    for _ in range(5):
        for table, file_no in rng.sample(
            [(table, file_no) for table in row_factories for file_no in range(4)], 4
        ):
            if (table, file_no) in files and rng.random() < 0.4:
                files.pop((table, file_no)).unlink()
            else:
                files[table, file_no] = write_input_file(
                    data_dir, table, row_factories[table](file_no), f"file-{file_no}"
                )
        assert_matches_sql(
            product_sales_upsert(spark, data_dir, output_dir),
            "product_sales_upsert",
            data_dir,
        )


def test_out_of_order_edge_case_batches_match_full_rebuild_with_large_data_conf(
    spark, tmp_path, output_dir
):
    with sql_conf(spark, LARGE_DATA_CONF):
        for _ in deliveries(tmp_path / "input", ["shop_orders", "order_lines"]):
            result_df = product_sales_upsert(spark, str(tmp_path / "input"), output_dir)
            assert_matches_sql(result_df, "product_sales_upsert", tmp_path / "input")


@pytest.mark.parametrize(
    "record",
    ["_manifest/_applied/1", "totals/_pending", "totals/_applied/1", "_posted.json"],
)
def test_retry_after_crash_at_any_step_does_not_double_count_even_if_files_change(
    spark, data_dir, output_dir, monkeypatch, record
):
    first_file = write_order_lines(data_dir, "first", (1, 1), (2, 2))
    line_folder_sync(spark, data_dir, output_dir)
    first_file.unlink()
    write_order_lines(data_dir, "second", (2, 4), (3, 8))
    inject_failure_once(
        monkeypatch, Files, "write_text", lambda _, path, text: path.endswith(record)
    )
    with pytest.raises(SimulatedStop):
        line_folder_sync(spark, data_dir, output_dir)
    write_order_lines(data_dir, "second", (2, 4), (2, 16), (3, 32))
    line_folder_sync(spark, data_dir, output_dir)
    assert read_stored_totals(spark, output_dir) == to_sorted_tuples(
        query(data_dir, FULL_REBUILD_SQL)
    )


def test_sync_accepts_custom_lines_dir_and_preserves_totals_if_dir_is_missing(
    spark, data_dir, tmp_path, output_dir
):
    write_order_lines(tmp_path / "deliveries" / "2023", "lines", (2, 6))
    line_folder_sync(
        spark, data_dir, output_dir, lines_dir=str(tmp_path / "deliveries")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        line_folder_sync(
            spark, data_dir, output_dir, lines_dir=str(tmp_path / "mistyped")
        )
    assert read_stored_totals(spark, output_dir) == [(MAY, 6, 1)]
