"""Exact and approximate (sketch-based) aggregates by calendar period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandtide.functions.dates import month_index, month_start, weekday, year_month
from demandtide.operators.features import add_calendar_features
from demandtide.operators.joins import hot_keys, hot_keys_by_column, null_safe_join
from demandtide.operators.sales import (
    with_line_category,
    aggregate_lines,
    with_category,
)
from demandtide.operators.spread import get_top_n_per_group
from demandtide.runtime import estimate_num_partitions

# 2^14 registers keep a distinct count's standard error under 1%.
DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many items keeps the error of estimated counts within about 0.02% of the row count.
FREQUENT_ITEMS_TRACKED = 10_000


def rollup_by_category(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, distinct orders and distinct clients per category by month, quarter, year and overall.

    An order has one date and one client, so once lines are aggregated per order and category, a row
    count gives the distinct orders. A client is counted only on their first order in each period.
    That makes all three measures additive, so only monthly aggregates need to be rolled up.

    Hot and null client IDs would skew the window partitions, so they are salted with the order ID.
    The few hot clients are counted from their distinct IDs in the final aggregation.
    """
    # The aggregation and the join run in the same tasks, so use partitions of half the usual size.
    n_partitions = 2 * (
        estimate_num_partitions(orders, lines)
        or lines.sparkSession.sparkContext.defaultParallelism
    )
    dated_orders = orders.filter("order_date is not null")
    order_clients = dated_orders.select(
        "order_id", "client_id", month_index("order_date").alias("month_no")
    )
    is_hot_client = F.isnull("client_id") | F.col("client_id").isin(
        hot_keys(dated_orders, "client_id")
    )
    partition_cols = ["client_id", "apart", "category"]
    purchases = (
        _aggregate_order_totals(lines, products, n_partitions)
        .join(order_clients.hint("shuffle_hash"), "order_id")
        .select(
            "category",
            "client_id",
            "month_no",
            "quantity",
            F.when(is_hot_client, F.col("order_id")).alias("apart"),
        )
        .repartition(n_partitions, *partition_cols)
        .withColumn(
            "previous",
            F.lag("month_no").over(
                Window.partitionBy(*partition_cols).orderBy("month_no")
            ),
        )
    )
    monthly = purchases.groupBy(
        "category",
        "month_no",
        F.when(is_hot_client, F.col("client_id")).alias("hot_client"),
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("n_orders"),
        F.expr("count_if(apart is null and not previous <=> month_no) as in_month"),
        F.expr(
            "count_if(apart is null and not previous div 3 <=> month_no div 3) as in_quarter"
        ),
        F.expr(
            "count_if(apart is null and not previous div 12 <=> month_no div 12) as in_year"
        ),
        F.expr("count_if(apart is null and previous is null) as ever"),
    )
    periods = """stack(4, 'month', year, quarter, month, in_month,
                          'quarter', year, quarter, null, in_quarter,
                          'year', year, null, null, in_year,
                          'all', null, null, null, ever) as (grain, year, quarter, month, n_clients)"""
    n_clients = F.sum("n_clients") + F.size(F.collect_set("hot_client"))
    return (
        add_calendar_features(
            monthly.withColumn("start", month_start("month_no")), "start"
        )
        .selectExpr("category", periods, "quantity", "n_orders", "hot_client")
        .groupBy("category", "grain", "year", "quarter", "month")
        .agg(
            *(F.sum(name).alias(name) for name in ("quantity", "n_orders")),
            n_clients.alias("n_clients"),
        )
    )


def get_top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` best sellers per category and quarter, with their share of the group's positive sales."""
    group_cols = ["category", "start"]
    by_quarter = sales.withColumn("start", F.trunc("order_date", "quarter"))
    product_totals = aggregate_lines(by_quarter, "product_id", "start").filter(
        "quantity > 0"
    )
    categorized = with_category(product_totals, products)
    top_products = get_top_n_per_group(
        categorized, group_cols, [F.desc("quantity"), "product_id"], n
    )
    category_totals = categorized.groupBy(*group_cols).agg(
        F.sum("quantity").alias("total")
    )
    return null_safe_join(top_products, category_totals, group_cols, "left").selectExpr(
        "category",
        "year(start) as year",
        "quarter(start) as quarter",
        "position",
        "product_id",
        "quantity",
        "quantity / total as share",
    )


def estimate_active_clients(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``n_orders`` and approximate ``n_clients`` per ``period``: each month, each year and ``all``.

    Orders are scanned once into a fixed-size HyperLogLog sketch per month; longer periods merge those sketches.
    """
    monthly = (
        orders.filter("order_date is not null and client_id is not null")
        .groupBy(*by, F.trunc("order_date", "month").alias("start"))
        .agg(
            F.count("*").alias("n_orders"),
            F.hll_sketch_agg("client_id", DISTINCT_SKETCH_BITS).alias("clients"),
        )
    )
    periods = F.array(year_month("start"), F.date_format("start", "yyyy"), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy(*by, "period")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"),
        )
    )


def estimate_calendar_quantiles(
    daily: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count ``n`` and the named approximate quantiles of daily totals per month and ISO weekday."""
    estimates = F.percentile_approx(
        "quantity", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"estimates[{index}] as {name}" for index, name in enumerate(quantiles)
    )
    return (
        daily.groupBy(
            F.month("order_date").alias("month"), weekday("order_date").alias("weekday")
        )
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr("month", "weekday", "n", *quantile_exprs)
    )


def estimate_frequent_items(
    rows: DataFrame, item_col: str, by: Sequence[str], min_share: float
) -> DataFrame:
    """Return the items whose estimated count ``n_rows`` is at least ``min_share`` of their group's ``group_rows``.

    Each task emits one fixed-size sketch per group, regardless of item cardinality.
    """
    # Even with every count overestimated, fewer than this many items can reach min_share.
    max_frequent_items = int(2 / min_share)
    max_items_tracked = max(FREQUENT_ITEMS_TRACKED, 5 * max_frequent_items)
    return (
        rows.groupBy(*by)
        .agg(
            F.count("*").alias("group_rows"),
            F.expr(
                f"approx_top_k({item_col}, {max_frequent_items}, {max_items_tracked})"
            ).alias("leaders"),
        )
        .select(*by, F.inline("leaders").alias(item_col, "n_rows"), "group_rows")
        .filter(F.col("n_rows") >= F.col("group_rows") * min_share)
    )


def _aggregate_order_totals(
    lines: DataFrame, products: DataFrame, n_partitions: int
) -> DataFrame:
    """Sum ``quantity`` per order and category, partitioned by ``order_id`` so a join with orders can reuse the shuffle.

    Only the lines of hot orders are pre-aggregated before that shuffle; the others would barely shrink.
    """
    lines = lines.filter("quantity is not null and order_id is not null")
    hot_ids = hot_keys_by_column(lines, "product_id", "order_id")

    def add_category(df: DataFrame) -> DataFrame:
        return with_line_category(df, products, hot_ids["product_id"]).select(
            "order_id", "quantity", "category"
        )

    is_hot_order = F.col("order_id").isin(hot_ids["order_id"])
    categorized = add_category(lines.filter(~is_hot_order))
    if hot_ids["order_id"]:
        categorized = categorized.unionByName(
            aggregate_lines(
                add_category(lines.filter(is_hot_order)), "order_id", "category"
            ).drop("n_lines")
        )
    return aggregate_lines(
        categorized.repartition(n_partitions, "order_id"), "order_id", "category"
    )
