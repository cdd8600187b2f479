"""Order and line catalog tables, co-bucketed by ``order_id`` so that they join without a shuffle.

Both tables are partitioned by ``is_huge``, which flags the few skewed orders with too many lines for one
bucket. Their lines are written and read by multiple tasks, and are aggregated before the join to orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.operators.joins import hot_keys
from demandtide.operators.sales import aggregate_lines
from demandtide.runtime import run_concurrently, get_shuffle_partitions
from demandtide.sources.database import Database

ORDERS, LINES = "shop_orders", "order_lines"


@dataclass(frozen=True)
class BucketedSales:
    """The bucketed ``shop_orders`` and ``order_lines`` tables of a database."""

    database: Database

    def publish(self, orders: DataFrame, lines: DataFrame) -> None:
        """Overwrite both tables with one bucket per shuffle partition. Their rows are shuffled only on this write."""
        spark = self.database.spark
        n_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        is_skewed = F.coalesce(
            F.col("order_id").isin(hot_keys(lines, "order_id")), F.lit(False)
        )
        # Spark uses the same hash for repartitioning and bucketing, so each non-skewed bucket is a single file.
        shuffle_key = F.when(
            F.col("is_huge"), F.spark_partition_id().cast("bigint")
        ).otherwise(F.col("order_id"))

        def create_table(name: str, df: DataFrame) -> None:
            shuffled = (
                df.withColumn("is_huge", is_skewed)
                .withColumn("_task", shuffle_key)
                .repartition(n_buckets, "_task")
            )
            self.database.create(
                name, shuffled.drop("_task"), ["is_huge"], (n_buckets, "order_id")
            )

        run_concurrently(
            spark,
            lambda: create_table(ORDERS, orders),
            lambda: create_table(LINES, lines),
        )

    def is_published(self) -> bool:
        return self.database.has(ORDERS) and self.database.has(LINES)

    def daily_sales(self, lines_where: Column | str = "true") -> DataFrame:
        """Like :func:`demandtide.operators.sales.daily_sales`, over the lines matching ``lines_where``."""
        return (
            self.totals("order_date", lines_where=lines_where)
            .filter("n_lines > 0")
            .select("order_date", "quantity")
        )

    def weighted_daily_totals(self) -> DataFrame:
        """Like :func:`demandtide.operators.sales.weighted_daily_totals`."""
        return (
            self.totals("order_date")
            .drop("n_lines")
            .filter("order_date is not null and quantity is not null")
        )

    def totals(self, *by: str, lines_where: Column | str = "true") -> DataFrame:
        """Aggregate ``quantity``, ``n_lines`` and ``n_orders`` by order columns, including orders without lines."""
        orders = self.database.read(ORDERS)
        lines = self.database.read(LINES).filter(lines_where)
        per_order = orders.join(
            aggregate_lines(lines.filter("not is_huge"), "order_id"), "order_id", "left"
        )
        # Grouping by order_id would use a bucketed scan and read each skewed order in a single task. Grouping by its
        # bitwise complement lets Spark split the files freely and shuffle only each task's partial sums.
        skewed = aggregate_lines(
            lines.filter("is_huge").withColumn("complement", F.expr("~order_id")),
            "complement",
        )
        # Safe to broadcast: there are fewer skewed orders than buckets.
        skewed = orders.filter("is_huge").join(
            F.broadcast(skewed), F.expr("order_id = ~complement")
        )
        combined = per_order.selectExpr(
            *by, "quantity", "coalesce(n_lines, 0) as n_lines", "1 as n_orders"
        ).union(skewed.selectExpr(*by, "quantity", "n_lines", "0"))
        return combined.groupBy(*by).agg(
            *(F.sum(name).alias(name) for name in ("quantity", "n_lines", "n_orders"))
        )
