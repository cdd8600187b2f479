"""Gradient-boosted tree forecasting jobs for total, outlet, store and product sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.intervals import forecast_with_intervals
from demandtide.models.pooled import POOLED_SETTINGS, PooledModel
from demandtide.models.settings import (
    FORECAST_SETTINGS,
    QUICK_SETTINGS,
    TreeSettings,
    load_tree_settings,
)
from demandtide.models.week_ahead import (
    WEEK_AHEAD_SETTINGS,
    WeekAheadModel,
    sunday_on_or_before,
)
from demandtide.operators import sales
from demandtide.operators.demand import build_date_spine_per_key
from demandtide.operators.features import (
    DEFAULT_CUTOFF,
    add_calendar_features,
    time_split,
)
from demandtide.operators.joins import partitioned_join
from demandtide.operators.metrics import accuracy, to_scoring_schema, summarize_target
from demandtide.operators.quality import split_by_status
from demandtide.operators.reconciliation import (
    SERIES_KEY,
    aggregate_hierarchy,
    reconcile,
)
from demandtide.operators.requests import validate_requests
from demandtide.operators.spread import explode_date_range
from demandtide.plans.reports import publish_daily_sales
from demandtide.runtime import checkpointed, run_concurrently
from demandtide.sources.csv_files import export_predictions
from demandtide.sources.csv_lines import get_latest_outlet_days, validate_daily_lines
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse, register_view


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    set_name: str = "forecast",
    model_name: str = "sales_forecast",
    retrain: bool = True,
) -> DataFrame:
    """Forecast total daily sales from calendar features and evaluate on dates from ``cutoff`` onward.

    Overwrites the ``daily_sales`` table and the saved model, registers the ``sales_train``,
    ``sales_test`` and ``sales_predictions`` views, writes metrics to ``training_summary`` and
    ``forecast_accuracy``, and exports ``exports/predictions.csv``. If ``retrain`` is false, the existing
    model is evaluated instead. If there is no data before ``cutoff``, the forecast is the base score.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    daily_df, settings = run_concurrently(
        spark,
        lambda: publish_daily_sales(warehouse, *inputs.sales()).dropna(),
        lambda: load_tree_settings(
            inputs.read("model_settings"), set_name, FORECAST_SETTINGS
        ),
    )
    train_df, test_df = time_split(add_calendar_features(daily_df), cutoff)
    train_df, test_df = register_view(train_df, "sales_train"), register_view(
        test_df, "sales_test"
    )

    model_store = ModelStore(warehouse)
    if retrain:
        model_store.save(model_name, CalendarModel.fit(train_df, Recipe(settings)))
    scored_df = register_view(
        model_store.load(model_name, CalendarModel).score_cases(test_df),
        "sales_predictions",
    )
    run_concurrently(
        spark,
        lambda: warehouse.table("training_summary").replace(summarize_target(train_df)),
        lambda: warehouse.table("forecast_accuracy").replace(accuracy(scored_df)),
        lambda: export_predictions(warehouse, scored_df),
    )
    return scored_df


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = "sales_forecast",
) -> DataFrame:
    """Score queued requests with the saved model and register the result as the ``request_scores`` view.

    Runs ``sales_forecast`` first if the model does not exist. Requests without a valid date get a null prediction.
    """
    warehouse = Warehouse(spark, output_dir)
    if not ModelStore(warehouse).exists(model_name):
        sales_forecast(spark, data_dir, warehouse.root, model_name=model_name)
    requests_df = validate_requests(
        Inputs(spark, data_dir).read("day_requests")
    ).select("request_id", "order_date")
    return register_view(
        score_days(warehouse, model_name, requests_df), "request_scores"
    )


def forecast_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEFAULT_CUTOFF.year,
    settings: TreeSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Forecast daily sales for ``year`` and reconcile the total, store, category and store-category levels.

    Trains one model per series, starting from the earliest sale overall and zero-filling missing dates. The base
    forecast is 0 if there is no training data. Missing stores and categories are grouped under null. The result
    is written to ``reconciled_forecast``.
    """
    inputs = Inputs(spark, data_dir)
    forecast_start = date(year, 1, 1)
    orders_df, lines_df = inputs.sales()
    sales_df = sales.join_valid_lines(
        sales.with_store(orders_df, inputs.read("sales_agents")), lines_df
    )
    sales_df = sales.with_category(
        sales.aggregate_lines(sales_df, "store_id", "product_id", "order_date"),
        inputs.read("products"),
    )
    totals_df = checkpointed(
        aggregate_hierarchy(
            sales.aggregate_lines(sales_df, "store_id", "category", "order_date"),
            "quantity",
        )
    )

    start_date = totals_df.agg(
        F.least(F.min("order_date"), F.lit(forecast_start))
    ).first()[0]
    spine_df = explode_date_range(
        totals_df.select(SERIES_KEY).distinct(),
        SERIES_KEY,
        F.lit(start_date),
        F.lit(date(year, 12, 31)),
    )
    filled_df = (
        spine_df.drop("day_index")
        .withColumn("quantity", F.lit(0))
        .unionByName(totals_df)
    )
    daily_groups = filled_df.filter(F.year("order_date") <= year).groupBy(
        *SERIES_KEY, "order_date"
    )
    train_df, test_df = time_split(
        checkpointed(daily_groups.agg(F.sum("quantity").alias("quantity"))),
        forecast_start,
    )
    base_df = (
        CalendarModel.fit(train_df, Recipe(settings), SERIES_KEY)
        .score(test_df)
        .fillna({"prediction": 0.0})
    )
    reconciled_df = reconcile(
        checkpointed(base_df.withColumnRenamed("prediction", "base_prediction"))
    )
    return (
        Warehouse(spark, output_dir)
        .table("reconciled_forecast")
        .replace(to_scoring_schema(reconciled_df))
    )


def outlet_csv_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = FORECAST_SETTINGS,
    patience: int = 50,
) -> DataFrame:
    """Train one model per outlet on its daily CSV files and return the full series with holdout predictions.

    The test set is also used for early stopping, so the R-squared written to ``outlet_models``
    alongside each outlet's best boosting round is somewhat optimistic.
    """
    warehouse = Warehouse(spark, output_dir)
    key_cols = ["outlet_id"]
    valid_df, _ = split_by_status(
        validate_daily_lines(Inputs(spark, data_dir).read("export_lines"))
    )
    daily_df = checkpointed(
        get_latest_outlet_days(valid_df).select(*key_cols, "order_date", "quantity")
    )
    train_df, test_df = time_split(daily_df, cutoff)
    model = CalendarModel.fit(
        train_df,
        Recipe(settings, "mon0", patience=patience),
        key_cols,
        validation=test_df,
    )

    holdout_prediction = F.when(F.col("order_date") >= cutoff, F.col("prediction"))
    scored_df = checkpointed(
        model.score(daily_df).withColumn("prediction", holdout_prediction)
    )
    metrics_df = accuracy(
        to_scoring_schema(scored_df.filter("prediction is not null")), key_cols
    ).select(*key_cols, "r2")
    warehouse.table("outlet_models").replace(
        model.best_rounds().join(metrics_df, key_cols, "left")
    )
    return scored_df


def product_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = DEFAULT_CUTOFF.year,
    settings: TreeSettings = POOLED_SETTINGS,
    model_name: str = "product_forecast",
) -> DataFrame:
    """Forecast daily sales for ``year`` with one pooled model for all products sold before that year.

    Dates without sales count as zero. Saves the model and writes the result to ``product_forecast``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    forecast_start = date(year, 1, 1)
    forecast_end = date(year, 12, 31)
    train_df, test_df = time_split(
        checkpointed(sales.aggregate_product_daily_sales(*inputs.sales())),
        forecast_start,
    )
    train_df = sales.with_category(train_df, inputs.read("products"))
    model = PooledModel.fit(
        train_df, "product_id", "category", forecast_start - timedelta(days=1), settings
    )

    forecast_df = partitioned_join(
        model.forecast(forecast_start, forecast_end),
        test_df,
        ["product_id", "order_date"],
        "left",
    )
    schema = "product_id bigint, case_id date, actual bigint, prediction double"
    table = warehouse.table("product_forecast", schema)
    result_df, _ = run_concurrently(
        spark,
        lambda: table.replace(to_scoring_schema(forecast_df.fillna({"quantity": 0}))),
        lambda: ModelStore(warehouse).save(model_name, model),
    )
    return result_df


def product_week_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = WEEK_AHEAD_SETTINGS,
    model_name: str = "product_week_ahead",
) -> DataFrame:
    """Backtest daily product forecasts from ``cutoff`` onward, each using sales through the preceding Sunday.

    Trains and saves a single model on the weeks that ended before ``cutoff``. Forecasts for a product start once
    28 days have passed since its first sale, and include its trailing 28-day mean as a baseline.
    """
    daily_df = checkpointed(
        sales.aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    )
    max_date = daily_df.agg(F.max("order_date")).first()[0] or cutoff
    model = WeekAheadModel.fit(
        daily_df,
        "product_id",
        min(sunday_on_or_before(cutoff - timedelta(1)), max_date),
        settings,
    )
    ModelStore(Warehouse(spark, output_dir)).save(model_name, model)
    return model.backtest(daily_df, cutoff, max_date).withColumnRenamed(
        "order_date", "case_id"
    )


def product_coming_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sunday: str = "",
    model_name: str = "product_week_ahead",
) -> DataFrame:
    """Forecast product sales for the week after ``sunday`` (YYYY-MM-DD) and write them to ``coming_week``.

    ``sunday`` defaults to the last Sunday on or before the latest sale. Reuses the saved model if it exists;
    otherwise trains one on the data through that Sunday.
    """
    warehouse = Warehouse(spark, output_dir)
    daily_df = sales.aggregate_product_daily_sales(*Inputs(spark, data_dir).sales())
    model_store = ModelStore(warehouse)
    daily_df = checkpointed(daily_df)
    max_date = daily_df.agg(F.max("order_date")).first()[0] or DEFAULT_CUTOFF
    forecast_origin = (
        date.fromisoformat(sunday) if sunday else sunday_on_or_before(max_date)
    )
    if not model_store.exists(model_name):
        model_store.save(
            model_name,
            WeekAheadModel.fit(daily_df, "product_id", min(forecast_origin, max_date)),
        )
    forecast_df = model_store.load(model_name, WeekAheadModel).forecast(
        daily_df, forecast_origin
    )
    return warehouse.table("coming_week").replace(
        forecast_df.withColumnRenamed("order_date", "forecast_date")
    )


def store_next_year_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: TreeSettings = QUICK_SETTINGS,
    model_name: str = "store_forecast",
) -> DataFrame:
    """Train on the full store sales history, save the model, and reload it to forecast the next year.

    The model is keyed by ``store_id``: each store gets a separate tree ensemble fitted on calendar features.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    daily_df = checkpointed(
        sales.aggregate_store_daily_sales(*inputs.sales(), inputs.read("sales_agents"))
    )
    model, years = run_concurrently(
        spark,
        lambda: CalendarModel.fit(daily_df, Recipe(settings), ["store_id"]),
        lambda: sales.get_year_range(daily_df),
    )
    model_store = ModelStore(warehouse)
    model_store.drop(model_name)
    model_store.save(model_name, model)
    return forecast_stores(
        warehouse, model_name, range(years.stop, years.stop + 1) if years else years
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    coverage: float = 0.8,
    settings: TreeSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Forecast daily store sales from ``cutoff`` onward, with prediction intervals at the target ``coverage``."""
    inputs = Inputs(spark, data_dir)
    daily_df = checkpointed(
        sales.aggregate_store_daily_sales(*inputs.sales(), inputs.read("sales_agents"))
    )
    train_df, test_df = time_split(daily_df, cutoff)
    return to_scoring_schema(
        forecast_with_intervals(
            train_df, test_df, ["store_id"], Recipe(settings), coverage
        )
    )


def score_days(
    warehouse: Warehouse, model_name: str, df: DataFrame, date_col: str = "order_date"
) -> DataFrame:
    """Add a ``prediction`` column using a saved calendar model. Raises ``LookupError`` if the model is not found."""
    return ModelStore(warehouse).load(model_name, CalendarModel).score(df, date_col)


def forecast_stores(warehouse: Warehouse, model_name: str, years: range) -> DataFrame:
    """Overwrite ``store_forecast`` with predictions from a saved model. Does not require sales data."""
    model = ModelStore(warehouse).load(model_name, CalendarModel)
    scored_df = model.score(
        build_date_spine_per_key(model.fits.select("store_id"), years)
    )
    forecast_df = scored_df.selectExpr(
        "store_id", "order_date as forecast_date", "prediction"
    )
    return warehouse.table("store_forecast").replace(forecast_df)
