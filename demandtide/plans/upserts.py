"""Jobs that incrementally update stored aggregates from inserted, updated or deleted order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import year_month
from demandtide.operators import sales
from demandtide.operators.joins import filter_to_key_range
from demandtide.operators.weekday import (
    REPORT_SCHEMA,
    get_distinct_months,
    weekday_report,
    filter_to_months,
)
from demandtide.runtime import checkpointed, run_concurrently
from demandtide.sources.inputs import Inputs
from demandtide.sources.line_ledger import LineLedger
from demandtide.sources.tables import MergeTable
from demandtide.sources.warehouse import Warehouse

PRODUCT_SALES_SCHEMA = "product_id bigint, order_date date, quantity bigint, n_lines bigint, n_new_lines bigint"
DAILY_TOTALS_SCHEMA = "order_date date, quantity bigint, n_lines bigint"


def product_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    new_since: date = date(2024, 1, 1),
) -> DataFrame:
    """Write daily sales per product, then merge in the lines entered on or after ``new_since``.

    Later runs in the same ``output_dir`` process the files added, rewritten or removed since the last run, so the
    table always matches a full rebuild. A line is deferred until its order arrives. ``action`` shows whether a row was
    ``inserted`` or ``updated`` by lines entered on or after ``new_since``, or ``kept`` with only older lines.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    key = ["product_id", "order_date"]
    table = product_sales_table(warehouse)

    def merge_batch(deltas: DataFrame, batch_id: int) -> None:
        deltas = deltas.withColumn("n_new_lines", F.expr("if(is_new, n_lines, 0)"))
        if batch_id == 0:
            table.replace(
                _aggregate_deltas(deltas.filter("not is_new").drop("is_new"), key)
            )
            deltas = deltas.filter("is_new")
        table.accumulate(
            _aggregate_deltas(deltas.drop("is_new"), key),
            key,
            batch_id,
            count="n_lines",
        )

    by = ["product_id", sales.entered_since(new_since).alias("is_new")]
    LineLedger(
        warehouse,
        "product_sales",
        inputs.files("shop_orders"),
        inputs.files("order_lines"),
        by,
    ).sync(merge_batch)
    action = "case n_new_lines when n_lines then 'inserted' when 0 then 'kept' else 'updated' end"
    return table.read().withColumn("action", F.expr(action)).drop("n_new_lines")


def line_folder_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lines_dir: str = "",
) -> DataFrame:
    """Sync ``daily_totals`` to match a full rebuild from a directory of line files, and return the diff.

    ``lines_dir`` defaults to the ``order_lines`` table. Its files may have been added, rewritten, compacted or
    removed since the last run in this ``output_dir``; only new and changed files are read. Each date stored before or
    after the sync is returned with its old and new values and an ``action``: inserted, deleted, updated or kept.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    key = ["order_date"]
    table = warehouse.merge_table(
        "daily_totals", DAILY_TOTALS_SCHEMA, F.year("order_date")
    )
    old_totals = checkpointed(
        table.read().toDF("order_date", "old_quantity", "old_n_lines")
    )
    ledger = LineLedger(
        warehouse,
        "daily_totals",
        inputs.files("shop_orders"),
        inputs.files("order_lines", lines_dir),
    )
    ledger.sync(
        lambda deltas, batch_id: table.accumulate(
            _aggregate_deltas(deltas, key), key, batch_id, count="n_lines"
        )
    )
    action = (
        F.when(F.isnull("old_n_lines"), "inserted")
        .when(F.isnull("n_lines"), "deleted")
        .when(F.expr("quantity = old_quantity and n_lines = old_n_lines"), "kept")
        .otherwise("updated")
    )
    return checkpointed(
        old_totals.join(table.read(), key, "full").withColumn("action", action)
    )


def weekday_report_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    new_since: date = date(2024, 12, 1),
    refresh_only: bool = False,
) -> DataFrame:
    """Write the weekday report, then refresh only the months affected by lines entered on or after ``new_since``.

    Late-arriving lines can affect much older months. ``refreshed`` marks the recomputed months. ``refresh_only``
    skips the initial load and reuses an earlier run's report, so only the affected months' orders are joined.
    """
    orders, lines = Inputs(spark, data_dir).sales()
    table = live_report_table(Warehouse(spark, output_dir))
    is_new = sales.entered_since(new_since)
    if refresh_only and not table.exists():
        raise LookupError(f"there is no report to refresh at {table.path}")

    def write_initial_report() -> None:
        if not refresh_only:
            table.replace(
                weekday_report(
                    sales.weighted_daily_totals(orders, lines.filter(~is_new))
                )
            )

    new_sales = sales.daily_totals(orders, lines.filter(is_new))
    months, _ = run_concurrently(
        spark,
        lambda: checkpointed(get_distinct_months(new_sales)),
        write_initial_report,
    )
    affected_orders = filter_to_months(orders, months)
    affected_totals = sales.weighted_daily_totals(
        affected_orders, filter_to_key_range(lines, affected_orders, "order_id")
    )
    table.upsert(weekday_report(affected_totals), ["year_month"])
    refreshed = months.select(
        year_month("month").alias("year_month"), F.lit(True).alias("refreshed")
    )
    return (
        table.read().join(refreshed, "year_month", "left").fillna({"refreshed": False})
    )


def product_sales_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of daily sales per product, including each row's count of newly entered lines."""
    return warehouse.merge_table(
        "product_sales", PRODUCT_SALES_SCHEMA, F.trunc("order_date", "month")
    )


def live_report_table(
    warehouse: Warehouse, name: str = "current_weekday_report"
) -> MergeTable:
    """Return a weekday report table that supports upserts by month."""
    return warehouse.merge_table(name, REPORT_SCHEMA, F.substring("year_month", 1, 4))


def _aggregate_deltas(deltas: DataFrame, key: list[str]) -> DataFrame:
    """Sum deltas per key, dropping net-zero keys (e.g. after compaction) to avoid rewriting their partitions."""
    value_cols = deltas.drop(*key).columns
    net_deltas = deltas.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return net_deltas.filter(" or ".join(f"{name} != 0" for name in value_cols))
