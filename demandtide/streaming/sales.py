"""Streaming jobs for orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.operators import sales
from demandtide.operators.joins import null_safe_join, filter_to_key_range
from demandtide.operators.weekday import (
    get_distinct_months,
    weekday_report,
    filter_to_months,
)
from demandtide.plans.upserts import live_report_table
from demandtide.runtime import checkpointed
from demandtide.sources.inputs import SCHEMAS, Inputs
from demandtide.sources.warehouse import Warehouse
from demandtide.streaming.matching import (
    OrderMatcher,
    read_order_events,
    order_id_partition,
)
from demandtide.streaming.micro_batches import process_available_batches

LATENESS_THRESHOLD_DAYS = 7


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``store_daily_sales`` as lines arrive. Orders without a store get a null ``store_id``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders = inputs.read("shop_orders")
    agents = inputs.read("sales_agents")
    schema = "store_id bigint, order_date date, quantity bigint, n_lines bigint"
    table = warehouse.merge_table("store_daily_sales", schema, F.year("order_date"))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        orders_with_store = sales.with_store(
            filter_to_key_range(orders, lines, "order_id"), agents
        )
        table.accumulate(
            sales.daily_totals(orders_with_store, lines, ["store_id"]),
            ["store_id", "order_date"],
            batch_id,
        )

    process_available_batches(
        inputs.stream("order_lines").select("order_id", "quantity"),
        warehouse,
        "daily_sales",
        process_batch,
    )
    return table.read()


def stream_weekday_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``live_weekday_report`` as orders and lines arrive.

    Each batch adds its quantities and order counts to a daily table, from which the affected months are
    recomputed. Even an order without lines changes its day's weight, and therefore the report.
    """
    warehouse = Warehouse(spark, output_dir)
    matcher = OrderMatcher(warehouse, "live_weekday")
    daily_schema = "order_date date, quantity bigint, n_orders bigint"
    daily_table = warehouse.merge_table(
        "live_weekday_days", daily_schema, F.year("order_date")
    )
    report_table = live_report_table(warehouse, "live_weekday_report")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_orders, matched_lines = matcher.match(events, batch_id)
        deltas = checkpointed(
            new_orders.withColumn("n_orders", F.lit(1))
            .unionByName(matched_lines, allowMissingColumns=True)
            .filter("order_date is not null")
            .groupBy("order_date")
            .agg(
                F.sum("quantity").alias("quantity"), F.sum("n_orders").alias("n_orders")
            )
        )
        daily_table.accumulate(deltas, ["order_date"], batch_id)
        days_in_affected_months = filter_to_months(
            daily_table.read().filter("quantity is not null"),
            get_distinct_months(deltas),
        )
        report_table.upsert(
            weekday_report(days_in_affected_months), ["year_month"], batch_id
        )

    process_available_batches(
        read_order_events(Inputs(spark, data_dir)),
        warehouse,
        "weekday_report",
        process_batch,
    )
    return report_table.read()


def stream_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each dated order, total the lines entered in the seven days from its order date and count the rest.

    Orders without lines get zeros. Each batch rewrites only the affected ID ranges of ``order_totals``.
    """
    warehouse = Warehouse(spark, output_dir)
    key_columns = ["order_id", "order_date"]
    matcher = OrderMatcher(warehouse, "order_totals", by=["order_id", "entry_date"])
    schema = "order_id bigint, order_date date, n_timely bigint, quantity bigint, n_other bigint"
    table = warehouse.merge_table("order_totals", schema, order_id_partition())
    is_timely = (
        f"datediff(entry_date, order_date) between 0 and {LATENESS_THRESHOLD_DAYS - 1}"
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_orders, matched_lines = matcher.match(events, batch_id)
        dated_events = matched_lines.unionByName(
            new_orders, allowMissingColumns=True
        ).filter("order_date is not null")
        deltas = dated_events.groupBy(*key_columns).agg(
            F.expr(f"coalesce(sum(if({is_timely}, n_lines, 0)), 0) as n_timely"),
            F.expr(f"coalesce(sum(if({is_timely}, quantity, 0)), 0) as quantity"),
            F.expr(f"coalesce(sum(if({is_timely}, 0, n_lines)), 0) as n_other"),
        )
        table.accumulate(deltas, key_columns, batch_id)

    events = read_order_events(
        Inputs(spark, data_dir), F.to_date("line_ts").alias("entry_date")
    )
    process_available_batches(events, warehouse, "order_totals", process_batch)
    return table.read()


def stream_line_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated lines to ``distinct_lines`` and return its totals by entry date.

    Duplicates can arrive arbitrarily late, so the table itself serves as the deduplication state. Each
    batch is compared only with stored lines in the same partitions and order ID range.
    """
    warehouse = Warehouse(spark, output_dir)
    schema = SCHEMAS["order_lines"] + ", entry_date date"
    table = warehouse.append_table(
        "distinct_lines", schema, F.trunc("entry_date", "quarter")
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        new_lines = lines.distinct()
        if batch_id:
            existing_lines = filter_to_key_range(
                table.read(table.partitions_of(lines), before=batch_id),
                lines,
                "order_id",
            )
            new_lines = null_safe_join(
                new_lines, existing_lines, existing_lines.columns, "left_anti"
            )
        table.append(new_lines, batch_id)

    lines = (
        Inputs(spark, data_dir)
        .stream("order_lines")
        .withColumn("entry_date", F.to_date("line_ts"))
    )
    process_available_batches(lines, warehouse, "line_append", process_batch)
    return (
        table.read()
        .groupBy("entry_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("quantity").alias("quantity"),
        )
    )


def stream_rolling_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum sales per category over sliding seven-day windows of entry date to smooth out weekly seasonality.

    The stream incrementally updates ``category_entry_days``. Those daily totals, rather than individual lines, are
    then exploded into their seven overlapping windows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    schema = "category string, entry_date date, quantity bigint, n_lines bigint"
    table = warehouse.merge_table("category_entry_days", schema, F.year("entry_date"))
    lines = inputs.stream("order_lines").filter(
        "quantity is not null and line_ts is not null"
    )
    products = inputs.read("products")
    key_columns = ["category", "entry_date"]

    def process_batch(new_lines: DataFrame, batch_id: int) -> None:
        product_sales = sales.with_category(
            sales.aggregate_lines(new_lines, "product_id", "entry_date"), products
        )
        deltas = product_sales.groupBy(*key_columns).agg(
            F.sum("quantity").alias("quantity"), F.sum("n_lines").alias("n_lines")
        )
        table.accumulate(deltas, key_columns, batch_id)

    process_available_batches(
        lines.selectExpr("product_id", "date(line_ts) as entry_date", "quantity"),
        warehouse,
        "rolling_week",
        process_batch,
    )
    return (
        table.read()
        .withColumn(
            "first_day", F.expr("explode(sequence(entry_date - 6, entry_date))")
        )
        .groupBy("category", "first_day")
        .agg(F.sum("quantity").alias("quantity"), F.sum("n_lines").alias("n_lines"))
    )
