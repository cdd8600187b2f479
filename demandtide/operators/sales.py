"""Aggregation of orders and order lines into daily time series.

A line is *valid* if it has a quantity and belongs to a known order with a date. Duplicate lines are
all included, and late-arriving lines are attributed to their order's date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.operators.joins import sum_by_key, join_dimension


def join_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their orders, spreading the lines of hot orders across tasks to avoid skew."""
    return join_dimension(lines, orders, "order_id")


def join_valid_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join valid lines to their orders."""
    return join_lines(
        orders.filter("order_date is not null"), lines.filter("quantity is not null")
    )


def entered_since(start_date: date) -> Column:
    """Return a predicate for lines entered on or after ``start_date``; false for a null ``line_ts``."""
    return F.expr(
        f"line_ts is not null and line_ts >= timestamp_ntz '{start_date.isoformat()}'"
    )


def aggregate_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``quantity`` and ``n_lines`` per group. Partial aggregation shrinks large groups before the shuffle."""
    return lines.groupBy(*by).agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("n_lines")
    )


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum ``quantity`` per ``order_date`` over all matched lines, without filtering out invalid ones.

    Orders with a null date form one row, and a day whose quantities are all null has a null total.
    """
    per_order = aggregate_lines(lines, "order_id").join(orders, "order_id")
    return per_order.groupBy("order_date").agg(F.sum("quantity").alias("quantity"))


def daily_totals(
    orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``quantity`` and ``n_lines`` of valid lines per day and the ``by`` columns of ``orders``."""
    per_order = aggregate_lines(lines.filter("quantity is not null"), "order_id")
    return (
        per_order.join(orders.filter("order_date is not null"), "order_id")
        .groupBy(*by, "order_date")
        .agg(F.sum("quantity").alias("quantity"), F.sum("n_lines").alias("n_lines"))
    )


def weighted_daily_totals(
    orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each day's ``quantity`` and its weight ``n_orders``, which includes orders without lines.

    An outer join yields both in one pass over each table. Days with a null total are dropped.
    """
    return (
        orders.filter("order_date is not null")
        .join(aggregate_lines(lines, "order_id"), "order_id", "left")
        .groupBy(*by, "order_date")
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("n_orders"))
        .filter("quantity is not null")
    )


def aggregate_product_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum ``quantity`` per ``product_id`` and ``order_date``; days without a valid line are omitted."""
    valid_lines = join_valid_lines(orders, lines).select(
        "product_id", "order_date", "quantity"
    )
    return sum_by_key(valid_lines, "product_id", "order_date", source=lines)


def aggregate_store_daily_sales(
    orders: DataFrame, lines: DataFrame, agents: DataFrame
) -> DataFrame:
    """Sum ``quantity`` per ``store_id`` and ``order_date`` for the orders that have a store."""
    return daily_totals(get_store_orders(orders, agents), lines, ["store_id"]).drop(
        "n_lines"
    )


def with_store(orders: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the ``store_id`` of each order's agent, null where there is none."""
    return join_dimension(
        orders, agents.select("agent_id", "store_id"), "agent_id", "left"
    )


def get_store_orders(orders: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the orders whose agent is assigned to a store, with its ``store_id``."""
    return with_store(orders, agents).filter("store_id is not null")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's ``category``, null for unknown or uncategorized products.

    Expects rows already aggregated per product and period; use :func:`with_line_category` for raw lines.
    """
    return join_dimension(
        df, products.select("product_id", "category"), "product_id", "left", hot=[]
    )


def with_line_category(
    lines: DataFrame, products: DataFrame, hot_product_ids: Sequence | None = None
) -> DataFrame:
    """Add ``category`` to raw lines like :func:`with_category`, but handle skew. Pass ``hot_product_ids`` if known."""
    return join_dimension(
        lines,
        products.select("product_id", "category"),
        "product_id",
        "left",
        hot_product_ids,
    )


def count_orders_by_year(orders: DataFrame) -> DataFrame:
    """Return the order count ``n_orders`` for each ``year`` that has orders."""
    dated_orders = orders.filter("order_date is not null")
    return dated_orders.groupBy(F.year("order_date").alias("year")).agg(
        F.count("*").alias("n_orders")
    )


def get_year_range(df: DataFrame) -> range:
    """Return the years from the earliest to the latest ``order_date``, inclusive; empty if there are no dates."""
    first_year, last_year = df.agg(
        F.year(F.min("order_date")), F.year(F.max("order_date"))
    ).first()
    return range(0) if first_year is None else range(first_year, last_year + 1)
