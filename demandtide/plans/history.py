"""Jobs that build seasonal demand plans and generate synthetic sales history from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED
from demandtide.operators import batches, demand, sales
from demandtide.operators.batches import DimensionPools
from demandtide.operators.demand import DemandShape
from demandtide.runtime import checkpointed, run_concurrently
from demandtide.sources.inputs import SCHEMAS, Inputs
from demandtide.sources.warehouse import Warehouse

# Default year range and ID offset for the generated history. Order IDs start after START_ID.
FIRST_YEAR = 2020
LAST_YEAR = 2024
START_ID = 1_000_000_000


def sales_history_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    start_id: int = START_ID,
    seed: int = DEFAULT_SEED,
    shape: DemandShape = DemandShape(),
    curve: str = "standard",
    refill: bool = False,
) -> DataFrame:
    """Overwrite the job's order and line tables with synthetic seasonal history and return a daily summary.

    Clients, agents and products are read from ``data_dir``. Each product is sold at most once per
    day unless ``refill`` is set, in which case every order samples from the full catalog. Output is
    deterministic for a given seed on any cluster, so an interrupted job can safely be rerun.
    """
    years = range(first_year, last_year + 1)
    plan_df = demand.build_order_plan(
        demand.build_date_spine(spark, years), seed, shape, curve
    )
    warehouse = Warehouse(spark, output_dir)
    orders_df, lines_df = write_history(
        Inputs(spark, data_dir), warehouse, plan_df, start_id, seed, refill
    )
    order_totals_df = lines_df.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.max("quantity").alias("line_quantity"),
        F.sum("quantity").alias("quantity"),
    )
    return (
        orders_df.join(order_totals_df, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_orders"),
            F.min("order_id").alias("first_id"),
            F.max("order_id").alias("last_id"),
            F.expr("coalesce(sum(n_lines), 0) as n_lines"),
            F.max("line_quantity").alias("line_quantity"),
            F.expr("coalesce(sum(quantity), 0) as quantity"),
        )
    )


def store_demand_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    shape: DemandShape = DemandShape(),
) -> DataFrame:
    """Build a daily demand plan with random noise for each store, covering the calendar years of the orders."""
    inputs = Inputs(spark, data_dir)
    stores_df = inputs.read("sales_agents").select("store_id").dropna().distinct()
    spine_df = demand.build_date_spine_per_key(
        stores_df, sales.get_year_range(inputs.read("shop_orders"))
    )
    return demand.build_order_plan(spine_df, seed, shape, by=["store_id"])


def demand_curve_check(
    spark: SparkSession, data_dir: str, *, shape: DemandShape = DemandShape()
) -> DataFrame:
    """Compare actual daily order counts with the two noise-free demand curves.

    ``expected_orders`` is the standard curve scaled to the actual total, so a ``ratio`` far from 1
    indicates a date that the curve does not explain.
    """
    orders_df = (
        Inputs(spark, data_dir).read("shop_orders").filter("order_date is not null")
    )
    daily_counts_df = checkpointed(
        orders_df.groupBy("order_date").agg(F.count("*").alias("n_orders"))
    )
    spine_df = demand.add_seasonal_factors(
        demand.build_date_spine(spark, sales.get_year_range(daily_counts_df)), shape
    )
    comparison_df = spine_df.join(daily_counts_df, "order_date", "left").select(
        "order_date",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        demand.demand(shape).alias("standard_demand"),
        demand.demand(shape, "two_harmonic").alias("harmonic_demand"),
    )
    scale_factor = comparison_df.selectExpr(
        "try_divide(sum(n_orders), sum(standard_demand))"
    ).first()[0]
    scaled_df = comparison_df.withColumn(
        "expected_orders", F.col("standard_demand") * scale_factor
    )
    return scaled_df.withColumn("ratio", F.try_divide("n_orders", "expected_orders"))


def store_demand_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's demand curve to its actual orders, for use in calibrating synthetic history.

    The ``base_level``, ``yearly_amplitude`` and ``noise`` columns correspond to :class:`DemandShape` fields.
    """
    inputs = Inputs(spark, data_dir)
    orders_df = sales.get_store_orders(
        inputs.read("shop_orders"), inputs.read("sales_agents")
    )
    return demand.fit_demand_shape(orders_df, ["store_id"])


def key_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client, agent and product keys with the contiguous 1-based indexes the generator samples from."""
    pools = read_pools(Inputs(spark, data_dir))
    pools_by_name = {
        "client": pools.clients,
        "agent": pools.agents,
        "product": pools.products,
    }
    clients_df, agents_df, products_df = (
        pool.numbered.selectExpr(
            f"'{name}' as pool",
            f"{pool.key} as key_id",
            "idx",
            f"{pool.size}L as pool_size",
        )
        for name, pool in pools_by_name.items()
    )
    return clients_df.union(agents_df).union(products_df)


def read_pools(inputs: Inputs) -> DimensionPools:
    """Build indexed client, agent and product key pools from the input tables."""
    return DimensionPools.of(
        inputs.read("shop_clients"),
        inputs.read("sales_agents"),
        inputs.read("products"),
    )


def write_history(
    inputs: Inputs,
    warehouse: Warehouse,
    plan_df: DataFrame,
    start_id: int,
    seed: int,
    refill: bool = False,
) -> list[DataFrame]:
    """Generate orders and lines from the daily plan, overwrite both tables, and read them back.

    Table names match the input tables, so the warehouse can serve as another job's ``data_dir``.
    """
    batches_df = plan_df.selectExpr(
        "order_date", "n_orders", "lines_per_order", "line_quantity as quantity"
    )
    pools, (id_ranges_df, _) = run_concurrently(
        inputs.spark,
        lambda: read_pools(inputs),
        lambda: batches.assign_id_ranges(batches_df, "order_date", start_id),
    )
    orders_table = warehouse.table("shop_orders.parquet", SCHEMAS["shop_orders"])
    lines_table = warehouse.table("order_lines.parquet", SCHEMAS["order_lines"])
    return run_concurrently(
        inputs.spark,
        lambda: orders_table.replace(
            batches.expand_orders(id_ranges_df, "order_date", pools, seed)
        ),
        lambda: lines_table.replace(
            batches.expand_lines(
                id_ranges_df, "order_date", pools.products, seed, refill
            )
        ),
    )
