"""Join streamed order lines to streamed orders, regardless of arrival order or lateness.

A stream-stream join without a watermark would keep every line in state indefinitely, and put all lines of a
very large order in one partition. Each order arrives only once, so much less state is needed: the orders seen so
far, and the aggregates of lines that arrived before their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.numeric import id_bucket_start
from demandtide.operators.joins import filter_to_key_range
from demandtide.operators.sales import aggregate_lines
from demandtide.runtime import checkpointed
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import Warehouse


def read_order_events(inputs: Inputs, *line_columns: Column | str) -> DataFrame:
    """Union the order and line streams, flagged by ``is_order``, so they share micro-batches and a checkpoint."""
    orders = inputs.stream("shop_orders").selectExpr(
        "order_id", "order_date", "true as is_order"
    )
    lines = inputs.stream("order_lines").select(
        "order_id", "quantity", *line_columns, F.lit(False).alias("is_order")
    )
    return orders.unionByName(lines, allowMissingColumns=True)


def order_id_partition() -> Column:
    """Return the partition expression for per-order tables. IDs increase over time, so a batch hits few partitions."""
    return id_bucket_start("order_id", least_bits=20)


class OrderMatcher:
    """Emits each line exactly once, in the first batch by which both it and its order have arrived.

    Lines are aggregated by ``order_date`` and the line columns listed in ``by``.
    """

    def __init__(self, warehouse: Warehouse, name: str, by: Sequence[str] = ()) -> None:
        self._by = list(by)
        self._orders = warehouse.merge_table(
            f"{name}_orders", "order_id bigint, order_date date", order_id_partition()
        )
        # Batches alternate between two tables, so a retried batch reads the same state as its first attempt.
        self._waiting = [
            warehouse.table(f"{name}_waiting_lines_{index}") for index in range(2)
        ]

    def match(self, events: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """Return the new orders and newly matched lines for a batch from :func:`read_order_events`."""
        new_orders = events.filter("is_order").select("order_id", "order_date")
        new_lines = events.filter("not is_order")
        self._orders.upsert(new_orders, ["order_id"], batch)
        known_orders = filter_to_key_range(self._orders.read(), new_lines, "order_id")
        joined_lines = self._beside_orders(
            new_lines, known_orders.withColumn("is_known", F.lit(True))
        )
        if batch:
            retried_lines = self.waiting(batch - 1).join(
                new_orders.withColumn("is_known", F.lit(True)), "order_id", "left"
            )
            joined_lines = joined_lines.unionByName(retried_lines)

        grouped = joined_lines.groupBy(
            *self._by, "order_date", F.expr("if(is_known, null, order_id) as awaited")
        )
        totals = checkpointed(
            grouped.agg(
                F.sum("quantity").alias("quantity"), F.sum("n_lines").alias("n_lines")
            )
        )
        unmatched = totals.filter("awaited is not null").withColumn(
            "order_id", F.col("awaited")
        )
        self._waiting[batch % 2].replace(unmatched.drop("awaited", "order_date"))
        return new_orders, totals.filter("awaited is null").drop("awaited")

    def waiting(self, batch: int) -> DataFrame:
        """Return the aggregated lines still unmatched after ``batch``, which must be the latest batch."""
        return self._waiting[batch % 2].read()

    def _beside_orders(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        return aggregate_lines(lines, *dict.fromkeys(["order_id", *self._by])).join(
            orders, "order_id", "left"
        )
