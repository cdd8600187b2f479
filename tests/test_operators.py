"""Unit tests for operators, using small cases that can be verified by hand."""

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from demandtide.operators import features, metrics, sales, spread, weekday
from tests.support import LARGE_DATA_CONF, frame, sql_conf, to_sorted_tuples


@pytest.fixture(scope="module")
def mondays(spark):
    """Return daily totals for two Mondays (3 orders, 10 units; 1 order, 30 units) and a Tuesday with no lines."""
    dates = [date(2024, 1, day) for day in (1, 1, 1, 8, 9)]
    orders_df = spark.createDataFrame(
        list(enumerate(dates, 1)), "order_id long, order_date date"
    )
    lines_df = spark.createDataFrame(
        [(1, 4), (1, 6), (4, 30)], "order_id long, quantity long"
    )
    return sales.weighted_daily_totals(orders_df, lines_df)


@pytest.mark.parametrize(("weighted", "mean"), [(True, 15.0), (False, 20.0)])
def test_orders_without_lines_count_towards_report_weights(mondays, weighted, mean):
    assert to_sorted_tuples(weekday.weekday_report(mondays, weighted=weighted)) == [
        ("2024-01", mean, *[None] * 6)
    ]


def test_report_unpivots_to_seven_rows_and_has_expected_value_range(mondays):
    report_df = weekday.weekday_report(mondays)
    assert to_sorted_tuples(weekday.unpivot_weekdays(report_df)) == [
        ("2024-01", day, 15 if day == 1 else None) for day in range(1, 8)
    ]
    assert to_sorted_tuples(weekday.compute_value_range(report_df)) == [(15, 15)]


def test_r2_differs_from_squared_correlation_for_scaled_forecast(spark):
    scored_df = spark.createDataFrame(
        [(1, 2.0), (2, 4.0), (3, 6.0)], "actual long, prediction double"
    )
    assert tuple(metrics.accuracy(scored_df).first()) == pytest.approx(
        (3, 2, 2.160247, -6, 1)
    )


def test_time_split_holds_out_cutoff_date_and_drops_null_dates(spark):
    days_df = spark.createDataFrame(
        [(date(2023, 12, 31),), (date(2024, 1, 1),), (None,)], "order_date date"
    )
    train_df, test_df = features.time_split(features.add_calendar_features(days_df))
    assert to_sorted_tuples(train_df) == [(date(2023, 12, 31), 1, 4, 12, 2023)]
    assert to_sorted_tuples(test_df) == [(date(2024, 1, 1), 2, 1, 1, 2024)]


def test_running_totals_carry_across_partitions(spark):
    df = (
        spark.range(5000)
        .selectExpr("id * id - 99 as key", "id % 7 as weight")
        .repartition(3)
    )
    with sql_conf(spark, LARGE_DATA_CONF):
        result_df, total = spread.add_running_total(
            df, ["key"], F.col("weight"), "so_far"
        )
    expected = list(accumulate(index % 7 for index in range(5000)))
    assert (
        list(frame(result_df).sort_values("key").so_far) == expected
        and total == expected[-1]
    )


def test_repeat_rows_distributes_skewed_count_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [(1, 1_000_003), (2, 1), (3, 0), (4, -2), (5, None)], "key long, n long"
    )
    expanded_df = spread.repeat_rows(counts_df, ["key"], F.col("n"), "nth")
    key_stats_df = expanded_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("nth"), F.min("nth"), F.max("nth")
    )
    assert to_sorted_tuples(key_stats_df) == [
        (1, 1_000_003, 1_000_003, 0, 1_000_002),
        (2, 1, 1, 0, 0),
    ]
    assert (
        max(
            row["count"]
            for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 250_000
    )


def test_repeat_rows_in_order_range_partitions_by_key(spark):
    repeated_df = spread.repeat_rows(
        spark.range(100), ["id"], F.lit(3), "nth", in_order=True
    )
    key_ranges = sorted(
        row[1:]
        for row in repeated_df.groupBy(F.spark_partition_id())
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    assert len(key_ranges) > 1 and all(
        prev_max < next_min
        for (_, prev_max), (next_min, _) in zip(key_ranges, key_ranges[1:])
    )
