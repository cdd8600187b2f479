"""Jobs that register sales tables, reports and models in the catalog for SQL access."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import (
    FORECAST_SETTINGS,
    QUICK_SETTINGS,
    TreeSettings,
    load_tree_settings,
)
from demandtide.models.sql_scoring import SqlModels
from demandtide.operators import sales
from demandtide.operators.features import DEFAULT_CUTOFF, time_split
from demandtide.operators.weekday import REPORT_SCHEMA, weekday_report
from demandtide.runtime import (
    checkpointed,
    map_concurrently,
    run_concurrently,
    create_small_df,
)
from demandtide.sources.bucketed_sales import BucketedSales
from demandtide.sources.database import Database, to_sql_literal
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse

LIFECYCLE_SCHEMA = (
    "stage string, model_name string, case_id date, actual bigint, prediction double"
)

FEATURE_VIEW_SQL = """
    select order_date, quantity, dayofweek(order_date) as weekday,
           quarter(order_date) as quarter, month(order_date) as month, year(order_date) as year
    from {database}.daily_sales
    where order_date {comparison} date '{cutoff}'"""

TRAIN_TEST_UNION_SQL = """
    select :stage as stage, order_date, 'train' as split, * except (order_date) from {database}.sales_train
    union all
    select :stage, order_date, 'test', * except (order_date) from {database}.sales_test"""

PREDICTIONS_VIEW_SQL = """
    select {model} as model_name, order_date as case_id, quantity as actual,
           {database}.predict({model}, order_date) as prediction
    from {database}.daily_sales"""

STORE_PREDICTIONS_VIEW_SQL = """
    select store_id, order_date as case_id, quantity as actual,
           {database}.predict_series({model}, string(store_id), order_date) as prediction
    from {database}.store_daily_sales
    where order_date >= date '{cutoff}'"""


def sales_catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "retail",
    cutoff: date = DEFAULT_CUTOFF,
    created_at: date = date(2024, 1, 1),
    refreshed_at: date = date(2024, 7, 1),
) -> DataFrame:
    """Publish orders, lines and daily sales as catalog tables, with train and test views that reflect each reload.

    ``shop_orders`` and ``order_lines`` are bucketed by order to avoid shuffling them when loading ``daily_sales``.
    That table is created from lines entered before ``created_at``, refreshed with those before ``refreshed_at``, then
    dropped and recreated from all lines. The ``sales_train`` and ``sales_test`` views are defined once. Returns a
    snapshot of both views at each ``stage``, showing how late-arriving lines changed the daily totals.
    """
    db = Database(Warehouse(spark, output_dir), database)
    bucketed_sales = BucketedSales(db)
    bucketed_sales.publish(*Inputs(spark, data_dir).sales())

    def snapshot_views(stage: str) -> DataFrame:
        return checkpointed(
            spark.sql(TRAIN_TEST_UNION_SQL.format(database=db.name), {"stage": stage})
        )

    db.create(
        "daily_sales",
        bucketed_sales.daily_sales(~sales.entered_since(created_at)).dropna(),
    )
    for view_name, comparison in (("sales_train", "<"), ("sales_test", ">=")):
        db.define_view(
            view_name,
            FEATURE_VIEW_SQL.format(
                database=db.name, comparison=comparison, cutoff=cutoff
            ),
        )
    created_df = snapshot_views("created")

    db.refresh(
        "daily_sales",
        bucketed_sales.daily_sales(~sales.entered_since(refreshed_at)).dropna(),
    )
    refreshed_df = snapshot_views("refreshed")

    db.drop("daily_sales")
    db.create("daily_sales", bucketed_sales.daily_sales().dropna())
    return created_df.union(refreshed_df).union(snapshot_views("recreated"))


def catalog_weekday_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "retail",
    publish: bool = True,
) -> DataFrame:
    """Refresh the ``weekday_report`` catalog table from the bucketed orders and lines, without shuffling either.

    If ``publish`` is false, uses the orders and lines already in the database and does not read ``data_dir``.
    """
    db = Database(Warehouse(spark, output_dir), database)
    bucketed_sales = BucketedSales(db)
    if publish:
        bucketed_sales.publish(*Inputs(spark, data_dir).sales())
    elif not bucketed_sales.is_published():
        raise LookupError(f"the database {database} has no orders and lines yet")
    report_df = checkpointed(weekday_report(bucketed_sales.weighted_daily_totals()))
    db.declare("weekday_report", REPORT_SCHEMA)
    db.refresh("weekday_report", report_df)
    return report_df.orderBy("year_month")


def sql_model_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "model_lifecycle",
    trained_at: date = date(2023, 1, 1),
    retrained_at: date = DEFAULT_CUTOFF,
    set_name: str = "forecast",
) -> DataFrame:
    """Score daily sales in SQL by model name as the ``sales`` model is trained, retrained and dropped.

    ``sales_old`` retains the initial model for comparison. The ``sales_predictions`` and ``sales_old_predictions``
    views are defined once, and the result contains their snapshots at each ``stage``. Both models are stored
    separately from those of other jobs. Training and scoring are skipped if there is no data before ``trained_at``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    db = Database(warehouse, database)
    sql_models, settings, _ = run_concurrently(
        spark,
        lambda: SqlModels(ModelStore(Warehouse(spark, warehouse.path(database))), db),
        lambda: load_tree_settings(
            inputs.read("model_settings"), set_name, FORECAST_SETTINGS
        ),
        lambda: db.create(
            "daily_sales", sales.daily_totals(*inputs.sales()).drop("n_lines")
        ),
    )
    train_dfs = [
        time_split(db.read("daily_sales"), cutoff)[0]
        for cutoff in (trained_at, retrained_at)
    ]
    if train_dfs[0].isEmpty():
        return create_small_df(spark, [], LIFECYCLE_SCHEMA)
    initial_model, retrained_model = map_concurrently(
        spark, lambda df: CalendarModel.fit(df, Recipe(settings)), train_dfs
    )

    def snapshot_predictions(stage: str) -> DataFrame:
        scored_df = reduce(
            DataFrame.union,
            (db.read(f"{name}_predictions") for name in sql_models.names()),
        )
        return checkpointed(scored_df.select(F.lit(stage).alias("stage"), "*"))

    for name in ("sales", "sales_old"):
        sql_models.save(name, initial_model)
        view_sql = PREDICTIONS_VIEW_SQL.format(
            database=db.name, model=to_sql_literal(name)
        )
        db.define_view(f"{name}_predictions", view_sql)
    trained_df = snapshot_predictions("trained")

    sql_models.save("sales", retrained_model)
    retrained_df = snapshot_predictions("retrained")

    sql_models.drop("sales")
    return trained_df.union(retrained_df).union(snapshot_predictions("dropped"))


def store_sql_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "retail",
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = QUICK_SETTINGS,
    model_name: str = "stores",
    retrain: bool = True,
) -> DataFrame:
    """Expose store forecasts in SQL via ``predict_series`` and return the ``store_predictions`` view that calls it.

    The view contains each store's sales from ``cutoff`` onward, with predictions from a model trained on earlier
    dates (null for stores without training data). If ``retrain`` is false, the existing saved model is published.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    db = Database(warehouse, database)
    model_store = ModelStore(warehouse)
    db.create(
        "store_daily_sales",
        sales.aggregate_store_daily_sales(*inputs.sales(), inputs.read("sales_agents")),
    )
    if retrain:
        train_df, _ = time_split(db.read("store_daily_sales"), cutoff)
        model_store.save(
            model_name, CalendarModel.fit(train_df, Recipe(settings), ["store_id"])
        )
    SqlModels(model_store, db).publish(model_name)
    view_sql = STORE_PREDICTIONS_VIEW_SQL.format(
        database=db.name, model=to_sql_literal(model_name), cutoff=cutoff
    )
    db.define_view("store_predictions", view_sql)
    return checkpointed(db.read("store_predictions"))
