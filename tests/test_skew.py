"""Tests for data skew: hot keys are distributed across tasks, and large-table plans return the same rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from demandtide.catalog import get_jobs
from demandtide.operators import joins, quality, rollups, sales
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    frame,
    sql_conf,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with sql_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def lines(spark):
    """Return skewed order lines in which half the rows are duplicates of a single line."""
    key = "if(id % 2 = 0, 0, id % 9999)"
    columns = [
        f"{key} as order_id",
        f"{key} % 50 as product_id",
        "1L as quantity",
        f"{key} as line_ts",
    ]
    return spark.range(0, 400_000, numPartitions=64).selectExpr(*columns)


@pytest.fixture
def orders(spark):
    return spark.range(10_000).selectExpr(
        "id as order_id", "date '2024-01-01' as order_date"
    )


def count_rows_per_partition(df):
    return frame(df.groupBy(F.spark_partition_id()).count())["count"]


def test_hot_keys_detects_keys_that_would_overload_a_task(lines):
    assert joins.hot_keys(lines, "order_id") == [0]
    assert joins.hot_keys(
        lines.selectExpr("nullif(order_id, 0) as order_id"), "order_id"
    ) == [None]
    assert joins.hot_keys(lines.filter("order_id > 0"), "order_id") == []
    assert joins.hot_keys(lines.filter("order_id < 0"), "order_id") == []


def test_hot_keys_are_detected_per_column(lines):
    keys_df = lines.selectExpr(
        "order_id + 5 as shifted",
        "nullif(order_id, 0) as blank",
        "xxhash64(rand(1)) as even",
    )
    assert joins.hot_keys_by_column(keys_df, *keys_df.columns) == {
        "shifted": [5],
        "blank": [None],
        "even": [],
    }
    assert joins.hot_keys_by_column(lines.limit(0), "order_id", "product_id") == {
        "order_id": [],
        "product_id": [],
    }


def test_hot_key_count_is_not_capped(spark):
    with sql_conf(spark, {"spark.sql.shuffle.partitions": 400}):
        assert sorted(
            joins.hot_keys(spark.range(30_000_000).selectExpr("id % 150 as key"), "key")
        ) == list(range(150))


def test_multi_stage_ranking_applies_only_to_skewed_orders(
    spark, lines, orders, monkeypatch
):
    ranked_dfs, flag_first = [], quality.flag_first
    monkeypatch.setattr(
        quality,
        "flag_first",
        lambda df, *args: ranked_dfs.append(df) or flag_first(df, *args),
    )
    quality.validate_lines(lines, orders, spark.range(50).toDF("product_id"))
    assert [
        row.order_id
        for df in ranked_dfs
        for row in df.select("order_id").distinct().collect()
    ] == [0]


def test_skewed_join_is_distributed_across_tasks(spark, lines, orders):
    with sql_conf(spark, {"spark.sql.shuffle.partitions": 32}):
        counts = count_rows_per_partition(sales.join_valid_lines(orders, lines))
    assert counts.sum() == 400_000 and counts.max() < 50_000


def test_ranking_of_exact_duplicates_is_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 64_000, 1, 32).selectExpr(
        "id div 64000 as key", "id div 64000 as value"
    )
    flagged = frame(
        quality.flag_first(duplicates_df, ["key"], ["value"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len(flagged) == 64_000 and flagged.is_first.sum() == 1
    assert flagged.task.value_counts(normalize=True).max() < 0.3


def test_validation_of_exact_duplicates_is_distributed_across_tasks(
    spark, lines, orders
):
    with sql_conf(spark, {"spark.sql.shuffle.partitions": 32}):
        validated_df = quality.validate_lines(
            lines, orders, spark.range(50).toDF("product_id")
        ).checkpoint()
    assert count_rows_per_partition(validated_df).max() < 80_000
    assert dict(validated_df.groupBy("outcome").count().collect()) == {
        "loaded": 9999,
        "repeated_key": 390_001,
    }


def test_skewed_order_lines_are_pre_aggregated(spark, lines):
    products_df = spark.range(50).selectExpr(
        "id as product_id", "string(id % 3) as category"
    )
    totals_df = rollups._aggregate_order_totals(lines, products_df, 8)
    assert sum(row.quantity for row in totals_df.collect()) == 400_000
    assert totals_df.agg(F.max("n_lines")).first()[0] < 100


@pytest.mark.parametrize(
    ("clients", "huge", "products"),
    [([], [], []), ([8, None], [1], [7]), ([8, 9], [1, 2], [])],
)
def test_rollup_result_is_independent_of_hot_keys(
    spark, tmp_path, monkeypatch, clients, huge, products
):
    dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 9),
        date(2024, 2, 1),
        date(2024, 7, 1),
        None,
    ]
    order_rows = [
        (i, dates[i % 6], None, [8, 9, 10, None, 8][i % 5]) for i in range(60)
    ]
    line_rows = [
        (6 + i % 4, i % 63, [2, -1, 0, None, 5][i % 5], None) for i in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[*order_rows, (None, dates[0], None, 11)],
        order_lines=[
            *line_rows,
            *line_rows[:9],
            (7, None, 3, None),
            (None, 1, 4, None),
        ],
        products=[(6, "beds", None), (7, "", None), (8, None, None)],
    )
    monkeypatch.setattr(rollups, "hot_keys", lambda *_: clients)
    monkeypatch.setattr(
        rollups,
        "hot_keys_by_column",
        lambda *_: {"order_id": huge, "product_id": products},
    )
    assert_matches_sql(
        get_jobs()["sales_calendar_rollup"](spark, data_dir),
        "sales_calendar_rollup",
        data_dir,
    )
