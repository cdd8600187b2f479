"""Tests for catalog tables, views and models referenced by name in SQL."""

import re
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import TreeSettings
from demandtide.models.sql_scoring import SqlModels
from demandtide.operators import sales
from demandtide.plans import named_tables
from demandtide.sources.bucketed_sales import BucketedSales
from demandtide.sources.database import Database
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    daily_totals,
    get_executed_plan,
    frame,
    rmse,
    predict_seasonal_mean,
    build_sales_tables,
    sql_conf,
    to_sorted_tuples,
    add_calendar_columns,
    write_tables,
)

RECIPE = Recipe(TreeSettings(num_round=10, max_depth=3))


@pytest.fixture
def name():
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the shop's output"))


@pytest.fixture
def database(warehouse, name):
    return Database(warehouse, name)


@pytest.fixture
def models(warehouse, database):
    return SqlModels(ModelStore(warehouse), database)


def make_daily_sales(spark, base_quantity):
    """Generate about three years of daily sales for two stores and a null store_id."""
    days_df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) store_id", "date '2020-01-01' + int(id div 3) as order_date"
    )
    signal = (
        F.weekday("order_date")
        + F.month("order_date")
        + 9 * F.year("order_date")
        + F.nvl("store_id", F.lit(0))
    )
    return days_df.withColumn("quantity", base_quantity + signal)


def list_warehouse_files(warehouse, pattern):
    return [path for path in Path(warehouse.root).glob(pattern) if path.is_file()]


def test_view_reflects_table_refresh_drop_and_recreation(
    spark, warehouse, database, name
):
    database.drop("sales")
    database.create("sales", spark.sql("select 1 as units, 10 as price"))
    database.define_view(
        "revenue", f"select units * price + units as amount from {name}.sales"
    )
    database.refresh(
        "sales", spark.sql("select 100 as price, 2 as units, 'extra' as note")
    )
    assert to_sorted_tuples(spark.sql(f"select * from {name}.revenue")) == [(202,)]

    database.drop("sales")
    assert not database.has("sales") and not list_warehouse_files(
        warehouse, "databases/**/*"
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        database.read("revenue")
    spark.sql(
        f"create table {name}.sales using parquet as select 3 as units, 5 as price"
    )
    assert to_sorted_tuples(database.read("revenue")) == [(18,)]


def test_unsafe_sql_identifiers_are_rejected(warehouse, database):
    with pytest.raises(ValueError, match="plain name"):
        database.drop("sales; drop database default")
    with pytest.raises(ValueError, match="plain name"):
        Database(warehouse, "../elsewhere")


def test_bucketed_sales_return_same_totals_without_shuffling_on_order_id(
    spark, odd_dir, database
):
    orders_df, lines_df = Inputs(spark, odd_dir).sales()
    bucketed = BucketedSales(database)
    bucketed.publish(orders_df, lines_df)
    with sql_conf(spark, LARGE_DATA_CONF):
        for aggregate in (sales.daily_sales, sales.weighted_daily_totals):
            totals_df = getattr(bucketed, aggregate.__name__)()
            assert re.findall(
                r"Exchange hashpartitioning\((\w+)", get_executed_plan(totals_df)
            ) == ["order_date"]
            assert to_sorted_tuples(totals_df) == to_sorted_tuples(
                aggregate(orders_df, lines_df)
            )


def test_skewed_order_is_written_and_read_by_multiple_tasks(spark, warehouse, database):
    orders_df = spark.range(1000).selectExpr(
        "id as order_id", "date '2024-01-01' + int(id % 9) as order_date"
    )
    lines_df = spark.range(0, 600_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 5, id % 1001) order_id", "1L quantity"
    )
    bucketed = BucketedSales(database)
    bucketed.publish(orders_df, lines_df)
    assert (
        len(list_warehouse_files(warehouse, "**/order_lines/is_huge=false/part-*")) == 8
    )
    assert (
        len(list_warehouse_files(warehouse, "**/order_lines/is_huge=true/part-*")) >= 5
    )
    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        totals_df = bucketed.weighted_daily_totals()
        bucketed_flags = re.findall(
            r"FileScan parquet \S*order_lines.*Bucketed: (\w+)",
            get_executed_plan(totals_df),
        )
        assert sorted(bucketed_flags) == ["false", "true"]
        assert to_sorted_tuples(totals_df) == to_sorted_tuples(
            sales.weighted_daily_totals(orders_df, lines_df)
        )


def test_sql_scoring_matches_saved_model_without_python_udfs_or_shuffle(
    spark, models, name
):
    model = CalendarModel.fit(make_daily_sales(spark, 100), RECIPE)
    models.save("sales-v1.2", model)
    days_df = spark.range(4000).selectExpr(
        "date '2017-01-01' + int(nullif(id, 0)) as order_date"
    )
    with sql_conf(spark, LARGE_DATA_CONF):
        scored_df = spark.sql(
            f"select *, {name}.predict('sales-v1.2', order_date) from {{days}}",
            days=days_df,
        )
        assert to_sorted_tuples(scored_df) == to_sorted_tuples(
            model.score(days_df)
        ) and (None, None) in to_sorted_tuples(scored_df)
        assert not re.search(
            "Python|Arrow|Join|hashpartitioning", get_executed_plan(scored_df)
        )


def test_sql_scores_each_series_with_its_own_model(spark, models, name):
    model = CalendarModel.fit(make_daily_sales(spark, 100), RECIPE, ["store_id"])
    models.save("stores", model)
    days_df = make_daily_sales(spark, 0).withColumn("store_id", F.col("store_id") * 2)
    scored_df = spark.sql(
        f"select *, {name}.predict_series('stores', string(store_id), order_date) from {{d}}",
        d=days_df,
    )
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(model.score(days_df))


def test_view_uses_retrained_model_and_fails_after_model_is_dropped(
    spark, warehouse, database, models, name
):
    original_model, retrained_model = (
        CalendarModel.fit(make_daily_sales(spark, base_quantity), RECIPE)
        for base_quantity in (0, 1000)
    )
    models.save("sales", original_model)
    models.save("sales_old", original_model)
    database.define_view(
        "outlook", f"select {name}.predict('sales', date '2030-05-05') as units"
    )
    (original_prediction,) = database.read("outlook").first()
    models.save("sales", retrained_model)
    assert database.read("outlook").first()[0] == pytest.approx(
        original_prediction + 1000
    )

    other_model_files = set(list_warehouse_files(warehouse, "**/*sales_old/**/*"))
    for model_name in ("sales", "sales", "never_saved"):
        models.drop(model_name)
    assert (
        not list_warehouse_files(warehouse, "**/*sales/**/*")
        and set(list_warehouse_files(warehouse, "**/*sales_old/**/*"))
        == other_model_files
    )
    assert (
        spark.sql(f"select {name}.predict('sales_old', date '2030-05-05')").first()[0]
        == original_prediction
    )
    for sql_fragment in (
        f"* from {name}.outlook",
        f"{name}.predict('x', null)",
        f"{name}.predict_series('x', '1', null)",
    ):
        with pytest.raises(PySparkException, match="no such model"):
            spark.sql(f"select {sql_fragment}").collect()


def test_lifecycle_retrains_one_model_without_affecting_others(
    spark, sample_dir, warehouse, name
):
    ModelStore(warehouse).save(
        "sales", CalendarModel.fit(make_daily_sales(spark, 0), RECIPE)
    )
    scored_pdf = frame(
        named_tables.sql_model_lifecycle(
            spark, sample_dir, warehouse.root, database=name
        )
    )
    assert ModelStore(warehouse).exists("sales")

    wide_pdf = scored_pdf.pivot(
        index=["case_id", "actual"],
        columns=["stage", "model_name"],
        values="prediction",
    )
    daily_pdf = add_calendar_columns(
        wide_pdf.index.to_frame(index=False, name=["order_date", "quantity"])
    )
    assert daily_pdf.equals(daily_totals(sample_dir))
    old_model_columns = [
        (stage, "sales_old") for stage in ("trained", "retrained", "dropped")
    ]
    assert set(wide_pdf.columns) == {
        *old_model_columns,
        ("trained", "sales"),
        ("retrained", "sales"),
    }
    assert all(
        wide_pdf[column].equals(wide_pdf["trained", "sales"])
        for column in old_model_columns
    )
    assert not wide_pdf["retrained", "sales"].equals(wide_pdf["trained", "sales"])
    for stage, first_test_year in (("trained", 2023), ("retrained", 2024)):
        daily_pdf["prediction"] = wide_pdf[stage, "sales"].to_numpy()
        train_pdf = daily_pdf[daily_pdf.year < first_test_year]
        test_pdf = daily_pdf[daily_pdf.year >= first_test_year]
        assert rmse(test_pdf.prediction, test_pdf.quantity) <= 1.1 * rmse(
            predict_seasonal_mean(train_pdf, test_pdf), test_pdf.quantity
        )
        assert (
            daily_pdf[daily_pdf.year >= first_test_year - 1]
            .groupby(["month", "weekday"])
            .prediction.nunique()
            .max()
            == 1
        )


def test_lifecycle_returns_no_rows_without_initial_training_data(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **build_sales_tables((1, date(2023, 1, 1), 5)))
    assert (
        named_tables.sql_model_lifecycle(spark, data_dir, database=name).collect() == []
    )


def test_saved_store_model_is_published_without_retraining(
    spark, odd_dir, warehouse, name, monkeypatch
):
    first_run_rows = to_sorted_tuples(
        named_tables.store_sql_scoring(spark, odd_dir, warehouse.root, database=name)
    )
    model = ModelStore(warehouse).load("stores", CalendarModel)
    assert first_run_rows == to_sorted_tuples(
        model.score_cases(
            spark.table(f"{name}.store_daily_sales").filter("year(order_date) > 2023")
        )
    )
    monkeypatch.delattr(CalendarModel, "fit")
    rerun_df = named_tables.store_sql_scoring(
        spark, odd_dir, warehouse.root, database=f"{name}_2", retrain=False
    )
    assert first_run_rows and to_sorted_tuples(rerun_df) == first_run_rows
