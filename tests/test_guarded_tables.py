"""Writes to a constrained table are atomic: either all rows are committed or none are."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from demandtide.plans import audits
from demandtide.runtime import create_small_df
from demandtide.sources.guarded_tables import (
    ConstrainedTable,
    WriteRejectedError,
    TableConstraints,
    WriteReport,
)
from demandtide.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedStop,
    get_executed_plan,
    sql_conf,
    inject_failure_once,
    to_sorted_tuples,
    write_tables,
)

SCHEMA = "id bigint, name string, note string"
RULES = TableConstraints(
    key=["id"], not_null=["name"], max_length={"name": 3, "note": 5}
)
STORED_ROWS = [(1, "😀😀😀", None), (2, "", "  é ")]


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def table(spark, warehouse):
    ConstrainedTable.create(warehouse, "things", SCHEMA, RULES).replace(
        create_small_df(spark, STORED_ROWS, SCHEMA)
    )
    return ConstrainedTable(warehouse, "things")


@pytest.mark.parametrize(
    ("write", "n_repeated"),
    [(ConstrainedTable.replace, 3), (ConstrainedTable.append, 4)],
)
def test_rejected_write_reports_all_violations_and_leaves_table_unchanged(
    spark, table, write, n_repeated
):
    files_before = set(Path(table.path).rglob("*"))
    rows = [
        (1, "a", None),
        (1, "a", None),
        *[(3, None, "abcdef")] * 3,
        (4, "abc ", "abcdef"),
        (None, "a", ""),
    ]
    with sql_conf(spark, LARGE_DATA_CONF), pytest.raises(
        WriteRejectedError, match="'name is not null': 3"
    ) as exc_info:
        write(table, create_small_df(spark, [*rows, (9, "ok", "ok")], SCHEMA))
    violations = {
        "id is not null": 1,
        "name is not null": 3,
        "length(name) <= 3": 1,
        "length(note) <= 5": 4,
    }
    assert exc_info.value.report == WriteReport(
        8, 4, 4, n_repeated, violations | {"unique (id)": n_repeated}
    )
    assert (
        to_sorted_tuples(table.read()) == STORED_ROWS
        and set(Path(table.path).rglob("*")) == files_before
    )


def test_valid_writes_accumulate_and_existing_reader_keeps_its_snapshot(spark, table):
    snapshot_df = table.read()
    assert table.append(
        spark.sql("select 'x' note, 'c' name, 3 id, 0 extra")
    ) == WriteReport(1, 0, 0, 0, {})
    assert table.append(snapshot_df.filter("false")) == WriteReport(0, 0, 0, 0, {})
    table.replace(table.read().filter("id > 1"))
    table.append(snapshot_df.filter("id = 1"))
    assert (
        to_sorted_tuples(table.read()) == [*STORED_ROWS, (3, "c", "x")]
        and to_sorted_tuples(snapshot_df) == STORED_ROWS
    )
    assert len(table.unused_folders()) == 3


def test_input_rows_are_evaluated_only_once(spark, table):
    udf_calls = spark.sparkContext.accumulator(0)
    name_udf = F.udf(lambda row_id: udf_calls.add(1) or "abc")
    table.append(
        spark.range(10, 110).select(
            "id", name_udf("id").alias("name"), F.lit("").alias("note")
        )
    )
    assert udf_calls.value == 100


def test_row_level_constraints_trigger_no_extra_spark_job(spark, warehouse):
    table = ConstrainedTable.create(
        warehouse,
        "keyless",
        SCHEMA,
        TableConstraints(not_null=["id"], max_length={"name": 3}),
    )
    spark.sparkContext.setJobGroup("guarded write", "")
    try:
        table.append(spark.range(100).selectExpr("id", "'abc' as name", "'' as note"))
        assert (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup("guarded write"))
            == 1
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("write", [ConstrainedTable.replace, ConstrainedTable.append])
def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, table, monkeypatch, write
):
    df = create_small_df(spark, [(3, "c", None)], SCHEMA)
    inject_failure_once(monkeypatch, ConstrainedTable, "_accept")
    with pytest.raises(SimulatedStop):
        write(table, df)
    assert to_sorted_tuples(table.read()) == STORED_ROWS
    write(table, df)
    assert to_sorted_tuples(table.read().filter("id = 3")) == to_sorted_tuples(df)


def test_recreating_table_truncates_it_and_constraints_cannot_be_bypassed(
    spark, warehouse, table
):
    with pytest.raises(FileExistsError):
        warehouse.table("things").replace(table.read())
    assert (
        ConstrainedTable.create(warehouse, "things", SCHEMA, RULES).read().collect()
        == []
    )


def test_invalid_table_definitions_are_rejected(spark, warehouse):
    warehouse.table("plain").replace(spark.range(1))
    with pytest.raises(FileExistsError):
        ConstrainedTable.create(warehouse, "plain", SCHEMA, RULES)
    with pytest.raises(ValueError, match="colour"):
        ConstrainedTable.create(
            warehouse, "new", SCHEMA, TableConstraints(not_null=["colour"])
        )
    with pytest.raises(LookupError):
        ConstrainedTable(warehouse, "new")


def test_append_scans_only_its_own_batch(spark, tmp_path, monkeypatch):
    lines = [(7, order_id, 1, None) for order_id in range(2000)]
    data_dir = write_tables(tmp_path, order_lines=[*lines, lines[0], lines[-1]])
    scanned_row_counts = []
    original_append = ConstrainedTable.append

    def spy_append(table, df):
        scanned_row_counts.append(spark.read.parquet(*df.inputFiles()).count())
        return original_append(table, df)

    monkeypatch.setattr(ConstrainedTable, "append", spy_append)
    audits.guarded_table_writes(spark, data_dir)
    assert sorted(scanned_row_counts) == [0, 0, 0, 0, 2, 2]


def test_identical_snapshots_are_counted_only_once(spark, table):
    before_df = table.read()
    table.append(create_small_df(spark, [(3, "c", None)], SCHEMA))
    counts_df = audits._count_rows(
        [before_df, table.read(), table.read(), table.read()]
    )
    plan = get_executed_plan(counts_df)
    assert plan.count("FileScan") == 2 and plan.count("ReusedExchange") == 2
    assert to_sorted_tuples(counts_df) == [(1, 2), (2, 3), (3, 3), (4, 3)]


def test_audit_reports_table_row_count_after_each_write(spark, tmp_path):
    lines = [
        (7, 1, 2, None),
        (7, 1, 2, None),
        (7, 2, None, None),
        (7, None, 1, None),
        (7, None, 1, None),
    ]
    data_dir = write_tables(
        tmp_path, order_lines=[*lines, (8, 1, 1, None)], products=[(7, None, None)]
    )
    assert to_sorted_tuples(audits.guarded_table_writes(spark, data_dir)) == [
        *(
            ("model_settings", write_no, 0, 0, 0, 0, True, 0)
            for write_no in (1, 2, 3, 4)
        ),
        ("order_lines", 1, 1, 0, 0, 0, True, 1),
        ("order_lines", 2, 1, 0, 0, 0, True, 2),
        ("order_lines", 3, 6, 3, 0, 2, False, 2),
        ("order_lines", 4, 1, 0, 0, 1, False, 2),
        *(
            ("products", write_no, write_no % 2, 0, 0, 0, True, 1)
            for write_no in (1, 2, 3, 4)
        ),
    ]
