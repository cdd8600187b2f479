"""Streaming jobs that score live sales and monitor forecast errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import FORECAST_SETTINGS, TreeSettings
from demandtide.operators.features import DEFAULT_CUTOFF, time_split
from demandtide.operators.joins import filter_to_key_range
from demandtide.operators.metrics import compute_error_sums, filter_valid_scores
from demandtide.operators.sales import daily_totals
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from demandtide.streaming.micro_batches import (
    process_available_batches,
    upsert_stream_aggregate,
)

# Alert on weeks with at least this many scores and a weighted absolute percentage error (WAPE) above 10%.
ALERT_MIN_SCORES, ALERT_ONE_PART_IN = 4, 10


def stream_sales_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = FORECAST_SETTINGS,
    model_name: str = "live_forecast",
) -> DataFrame:
    """Incrementally update ``live_scored_sales`` with daily actuals and forecasts from ``cutoff`` onward.

    The first run with historical data trains and saves the model. Later runs only load it, so streamed lines
    never change it. Until a model exists, days get the base score; they are rescored once it is trained.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    past_orders, live_orders = time_split(inputs.read("shop_orders"), cutoff)
    history = daily_totals(past_orders, inputs.read("order_lines"))
    model = _load_or_train(ModelStore(warehouse), model_name, history, settings)
    schema = "case_id date, actual bigint, prediction double"
    table = warehouse.merge_table("live_scored_sales", schema, F.year("case_id"))

    def accumulate_and_rescore(existing: DataFrame, changes: DataFrame) -> DataFrame:
        daily_actuals = (
            existing.unionByName(changes)
            .groupBy("case_id")
            .agg(F.sum("actual").alias("actual"))
        )
        return model.score(daily_actuals, "case_id")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        deltas = daily_totals(
            filter_to_key_range(live_orders, lines, "order_id"), lines
        )
        table.merge(model.score_cases(deltas), accumulate_and_rescore, batch_id)

    process_available_batches(
        inputs.stream("order_lines").select("order_id", "quantity"),
        warehouse,
        "sales_scoring",
        process_batch,
    )
    rescored = model.score(
        table.read().withColumnRenamed("prediction", "stored"), "case_id"
    )
    changed_predictions = rescored.filter("not prediction <=> stored")
    if not changed_predictions.isEmpty():
        table.upsert(changed_predictions, ["case_id"])
    return table.read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``weekly_forecast_errors``, setting ``alert`` on weeks with a WAPE above 10%.

    The streaming state holds four sums per series, model and week.
    """
    warehouse = Warehouse(spark, output_dir)
    schema = (
        "series_id bigint, model_name string, week_start date, "
        "n bigint, mae double, rmse double, alert boolean"
    )
    table = warehouse.merge_table(
        "weekly_forecast_errors", schema, F.trunc("week_start", "month")
    )
    key_columns = ["series_id", "model_name", "week_start"]
    scores = filter_valid_scores(Inputs(spark, data_dir).stream("forecast_log"))
    weekly_errors = compute_error_sums(
        scores.withColumn("week_start", F.trunc("case_id", "week")), key_columns
    ).selectExpr(
        *key_columns,
        "n",
        "absolute_error / n as mae",
        "sqrt(squared_error / n) as rmse",
        f"n >= {ALERT_MIN_SCORES} and {ALERT_ONE_PART_IN} * absolute_error > absolute_actual as alert",
    )
    upsert_stream_aggregate(
        weekly_errors, warehouse, "forecast_errors", table, key_columns
    )
    return table.read()


def _load_or_train(
    store: ModelStore, name: str, history: DataFrame, settings: TreeSettings
) -> CalendarModel:
    """Load the model, training it if needed. With no history, nothing is saved so a later run can still train."""
    if not store.exists(name):
        model = CalendarModel.fit(history, Recipe(settings))
        if not model.best_rounds().first().round_no:
            return model
        store.save(name, model)
    return store.load(name, CalendarModel)
