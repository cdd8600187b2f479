"""Tests that loading CSV files matches loading their lines from a table, using synthetic, partly malformed files."""

import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from demandtide.plans import loads
from demandtide.sources.export_folder import read_export_folder
from demandtide.sources.scratch import stored
from demandtide.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import get_executed_plan, sql_conf, to_sorted_tuples, write_tables


def write_csv(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_folder_load_matches_table_load_statuses_and_values(spark, tmp_path):
    lines_by_file, rows = defaultdict(list), []
    for file_id, _, outlet_id, layout, exported_at, text in sorted(
        odd_tables.build_tables()["export_lines"]
    ):
        file_lines = lines_by_file[f"{layout}/{outlet_id}/{file_id}.csv"]
        file_lines.append(text.replace("\n", " ").replace("\r", " "))
        rows.append(
            (file_id, len(file_lines), outlet_id, layout, exported_at, file_lines[-1])
        )
    for name, file_lines in lines_by_file.items():
        write_csv(tmp_path / "files" / name, "\n".join(file_lines) + "\n")
    data_dir = write_tables(tmp_path / "tables", export_lines=rows)

    df = loads.csv_folder_load(spark, str(tmp_path / "files"))
    for layout, job, value_cols in (
        ("daily", loads.daily_csv_load, ["order_date", "quantity"]),
        (
            "pivot",
            loads.pivot_csv_load,
            ["year_month", *(f"cells[{index}]" for index in range(7))],
        ),
        (
            "predictions",
            loads.predictions_csv_load,
            ["order_date", "quantity", "prediction"],
        ),
    ):
        layout_df = df.filter(df.layout == layout).selectExpr(
            "file_id", "line_no", "outlet_id", "status", *value_cols
        )
        assert to_sorted_tuples(layout_df) == to_sorted_tuples(job(spark, data_dir))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_csv(
        tmp_path / "daily/1/2.csv",
        "".join(f"{line_no}\r\n" for line_no in range(1, 3001)),
    )
    with sql_conf(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert (
            spark.read.text(
                str(tmp_path), recursiveFileLookup=True
            ).rdd.getNumPartitions()
            > 10
        )
        lines_df, _ = read_export_folder(spark, str(tmp_path))
        assert sorted(lines_df.select("line_no", "line_text").collect()) == [
            (n, str(n)) for n in range(1, 3001)
        ]


@pytest.mark.parametrize(("cores_before", "cores_after"), [(4, 3), (1, 7), (9, 1)])
def test_cluster_resize_preserves_lines_and_line_numbers(
    spark, tmp_path, cores_before, cores_after
):
    line_counts = {2: 5000, 3: 1, 4: 700}
    for file_id, n_lines in line_counts.items():
        write_csv(
            tmp_path / f"daily/1/{file_id}.csv",
            "".join(f"é{n}\n" for n in range(1, n_lines + 1)),
        )
    # Spark splits files into one task per core unless this setting overrides it, so it can simulate a cluster resize.
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with sql_conf(
        spark, {"spark.sql.files.openCostInBytes": 1, min_partitions_key: cores_before}
    ):
        lines_df, _ = read_export_folder(spark, str(tmp_path))
        spark.conf.set(min_partitions_key, cores_after)
        assert sorted(lines_df.select("file_id", "line_no", "line_text").collect()) == [
            (file_id, n, f"é{n}")
            for file_id, n_lines in line_counts.items()
            for n in range(1, n_lines + 1)
        ]


def test_folder_load_is_incremental_and_idempotent(spark, tmp_path, output_dir):
    write_csv(
        tmp_path / "first/predictions/1/5.csv",
        "ACTUAL,CASE_ID,PREDICTION\n3,01-JAN-24,2.5\n\n",
    )
    write_csv(tmp_path / "second/predictions/2/5.csv", "DAY\n01-JAN-24")
    write_csv(tmp_path / "second/notes.txt", "not an export")
    for batch_dir in ("first", "first", "second"):
        loads.csv_folder_load(spark, str(tmp_path / batch_dir), output_dir)

    def read_output_rows(table_name):
        return to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/{table_name}").drop("layout", "part")
        )

    assert read_output_rows("predictions_file_lines") == [
        (1, 5, 2, date(2024, 1, 1), 3, 2.5)
    ]
    assert read_output_rows("file_line_quarantine") == [
        (1, 5, 3, "", "bad_fields"),
        (2, 5, 2, "01-JAN-24", "bad_header"),
    ]
    assert (
        Warehouse(spark, output_dir)
        .table("skipped_files")
        .read()
        .first()
        .path.endswith("second/notes.txt")
    )


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    sc, job_group = spark.sparkContext, str(tmp_path)
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    n_files = 40 + 4 * sc.defaultParallelism
    original_value = spark.conf.get(conf_key)
    for file_id in range(n_files):
        write_csv(tmp_path / f"daily/{file_id}/{file_id}.csv", "first\nsecond\n")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with sql_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            lines_df, _ = read_export_folder(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < n_files / 2
    )
    assert spark.conf.get(conf_key) == original_value
    expected = [
        (file_id, *line)
        for file_id in range(n_files)
        for line in ((1, "first"), (2, "second"))
    ]
    assert (
        sorted(lines_df.select("file_id", "line_no", "line_text").collect()) == expected
    )


def test_layout_filter_is_pushed_down_to_skip_other_layouts(spark, tmp_path):
    for i in range(60):
        write_csv(
            tmp_path / f"{('daily', 'pivot', 'predictions')[i % 3]}/1/{i}.csv",
            "line\n" * (i + 1),
        )
    tables = []
    with sql_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        lines_df, _ = read_export_folder(
            spark, str(tmp_path), lambda df: tables.append(stored(df)) or tables[-1]
        )
        plan = get_executed_plan(lines_df.filter("layout = 'pivot'"))
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema.*line_text", plan
    )
    assert len(pushed_filters) == 1 and "EqualTo(layout,pivot)" in pushed_filters[0]
    layouts_per_file = [
        set(pq.read_table(path)["layout"].to_pylist())
        for path in tables[0].inputFiles()
    ]
    assert sum(len(layouts) > 1 for layouts in layouts_per_file) <= 2


def test_layout_is_inferred_from_path_or_file_is_skipped(spark, tmp_path):
    valid_files = {
        "daily/pivot/1/2.csv": ("pivot", 1, 2),
        "pivot/daily/3/4/part-0.txt": ("daily", 3, 4),
        "layout=predictions/outlet_id=-5/file_id=6/part-0.txt": ("predictions", -5, 6),
        "later/layout=daily/7/8.pivot": ("daily", 7, 8),
    }
    bad_files = [
        "daily/7/8.csv",
        "daily/x/9.csv",
        "kind=pivot/1/3.csv",
        "weekly/1/2.csv",
        f"daily/1/{10**20}",
        "1.csv",
    ]
    for name in [*valid_files, *bad_files]:
        write_csv(tmp_path / name, f"{name}\n\n{name}")
    write_csv(tmp_path / "daily/1/5.csv", "")
    lines_df, skipped_df = read_export_folder(spark, str(tmp_path))
    assert sorted(lines_df.drop("path").collect()) == sorted(
        (*key, line_no, text)
        for name, key in valid_files.items()
        for line_no, text in enumerate([name, "", name], 1)
    )
    assert sorted(
        row.path.partition(f"{tmp_path}/")[2] for row in skipped_df.collect()
    ) == sorted(bad_files)


@pytest.mark.parametrize("names", [[], ["notes.txt"]])
def test_folder_without_exports_returns_no_rows(spark, tmp_path, names):
    for name in names:
        write_csv(tmp_path / name, "not an export")
    assert loads.csv_folder_load(spark, str(tmp_path)).collect() == []
