"""Expand batches into orders and order lines.

A *batch* is a row that specifies ``n_orders`` orders on ``order_date``, each with
``lines_per_order`` lines of ``quantity`` units. It is identified by a unique ``key`` column: the
date in a demand plan, or the id of a queued request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.draws import RandomSampler
from demandtide.operators.pools import KeyPool
from demandtide.operators.spread import repeat_rows, add_running_total
from demandtide.runtime import run_concurrently

ORDER_ID_STEP = 2

# Inclusive bounds for the hour, minute and second of a line's entry time. Lines are entered in the morning.
ENTRY_TIME_RANGES = {"hour": (1, 11), "minute": (1, 59), "second": (1, 59)}


@dataclass(frozen=True)
class DimensionPools:
    """Client, agent and product key pools to sample from when generating orders."""

    clients: KeyPool
    agents: KeyPool
    products: KeyPool

    @classmethod
    def of(
        cls, clients_df: DataFrame, agents_df: DataFrame, products_df: DataFrame
    ) -> DimensionPools:
        pools = run_concurrently(
            clients_df.sparkSession,
            lambda: KeyPool.of(clients_df, "client_id"),
            lambda: KeyPool.of(agents_df, "agent_id"),
            lambda: KeyPool.of(products_df, "product_id"),
        )
        return cls(*pools)


def assign_id_ranges(
    batches_df: DataFrame, key: str, after_id: int
) -> tuple[DataFrame, int]:
    """Add each batch's ``first_id`` and ``last_id``, in ``key`` order; also return the last id used.

    Ids increment by 2 from ``after_id``. Empty batches consume no ids and get nulls.
    """
    cumulative_df, n_orders = add_running_total(
        batches_df, [key], F.col("n_orders"), "_orders_so_far"
    )
    last_id = F.when(
        F.col("n_orders") > 0, F.col("_orders_so_far") * ORDER_ID_STEP + after_id
    )
    first_id = last_id - (F.col("n_orders") - 1) * ORDER_ID_STEP
    ranges_df = cumulative_df.withColumns(
        {"first_id": first_id, "last_id": last_id}
    ).drop("_orders_so_far")
    return ranges_df, after_id + n_orders * ORDER_ID_STEP


def expand_orders(
    ranges_df: DataFrame, key: str, pools: DimensionPools, seed: int
) -> DataFrame:
    """Expand batches with id ranges into orders, each with its batch ``key`` and a sampled agent and client."""
    orders_df = repeat_rows(ranges_df, [key], F.col("n_orders"), "_nth", in_order=True)
    orders_df = orders_df.withColumn("order_id", _order_id(F.col("_nth") + 1))
    sampler = RandomSampler(seed, "order_id")
    assigned_df = pools.clients.draw(pools.agents.draw(orders_df, sampler), sampler)
    return assigned_df.select(
        *dict.fromkeys(["order_id", key, "order_date", "agent_id", "client_id"])
    )


def expand_lines(
    ranges_df: DataFrame,
    key: str,
    product_pool: KeyPool,
    seed: int,
    refill: bool = False,
) -> DataFrame:
    """Run :func:`generate_lines` on batches with id ranges and project to the order-line schema."""
    lines_df = generate_lines(ranges_df, key, product_pool, seed, refill)
    order_id = _order_id(F.col("order_no")).alias("order_id")
    return lines_df.select("product_id", order_id, "quantity", "line_ts")


def with_line_counts(
    batches_df: DataFrame, n_products: int, refill: bool = False
) -> DataFrame:
    """Add ``full_order``, the line count of a complete order, and ``n_lines``, the total for the batch.

    Products are sampled without replacement within a batch, so later orders are partial or empty
    once the catalogue is exhausted. With ``refill``, every order samples from the whole catalogue.
    """
    requested_lines = "greatest(n_orders, 0) * full_order"
    full_order = F.expr(f"greatest(least(lines_per_order, {n_products}), 0)")
    n_lines = F.expr(
        requested_lines if refill else f"least({requested_lines}, {n_products})"
    )
    return batches_df.withColumn("full_order", full_order).withColumn(
        "n_lines", n_lines
    )


def generate_lines(
    batches_df: DataFrame,
    key: str,
    product_pool: KeyPool,
    seed: int,
    refill: bool = False,
) -> DataFrame:
    """Generate one row per line, adding ``order_no`` and ``slot`` (both 1-based), ``product_id`` and ``line_ts``."""
    counts_df = with_line_counts(batches_df, product_pool.size, refill)
    lines_df = repeat_rows(counts_df, [key], F.col("n_lines"), "_nth", in_order=True)
    lines_df = lines_df.selectExpr(
        "*", "_nth div full_order + 1 as order_no", "_nth % full_order + 1 as slot"
    )
    if refill:
        assigned_df = product_pool.deal(
            lines_df, RandomSampler(seed, key, "order_no"), F.col("slot") - 1
        )
    else:
        assigned_df = product_pool.deal(
            lines_df, RandomSampler(seed, key), F.col("_nth")
        )
    line_ts = random_entry_timestamp(RandomSampler(seed, key, "_nth")).alias("line_ts")
    return assigned_df.select(
        *batches_df.columns, "order_no", "slot", "product_id", line_ts
    )


def random_entry_timestamp(
    sampler: RandomSampler, date_col: str = "order_date"
) -> Column:
    """Sample a whole-second ``timestamp_ntz`` on ``date_col``, uniformly within ``ENTRY_TIME_RANGES``."""
    hour, minute, second = (
        sampler.integer(part, *bounds) for part, bounds in ENTRY_TIME_RANGES.items()
    )
    since_midnight = ((hour * 60 + minute) * 60 + second).cast("interval second")
    return F.col(date_col).cast("timestamp_ntz") + since_midnight


def _order_id(order_no: Column) -> Column:
    return F.col("first_id") + (order_no - 1) * ORDER_ID_STEP
