"""Jobs that validate queued day requests and generate orders from them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED
from demandtide.operators import batches
from demandtide.operators.batches import DimensionPools
from demandtide.operators.pools import KeyPool
from demandtide.operators.quality import split_by_status
from demandtide.operators.requests import flag_known_years, validate_requests
from demandtide.operators.sales import count_orders_by_year
from demandtide.plans.history import read_pools
from demandtide.runtime import checkpointed, run_concurrently
from demandtide.sources.inputs import SCHEMAS, Inputs
from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ORDER_SCHEMA = SCHEMAS["shop_orders"] + ", request_id bigint"
LEDGER_SCHEMA = "request_id bigint, first_id bigint, last_id bigint"


@dataclass(frozen=True)
class AppendResult:
    """The job's order and line tables after an append, and the last order id in use."""

    orders: DataFrame
    lines: DataFrame
    last_id: int


def order_batches_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append orders and lines for the queued requests, and return the job's orders.

    Ids continue from the maximum in ``shop_orders``. Invalid requests are written to
    ``skipped_requests`` with a reason, and requests processed by an earlier run are ignored.
    ``served_requests`` records each request's id range, and therefore the last id in use.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    validated_requests, pools, max_order_id = run_concurrently(
        spark,
        lambda: _read_validated_requests(inputs),
        lambda: read_pools(inputs),
        lambda: _get_max_order_id(inputs),
    )
    appended = append_requests(warehouse, validated_requests, pools, max_order_id, seed)
    logger.info("the last order id in use is %d", appended.last_id)
    # A product appears at most once per order, so the collected list is bounded by the catalogue size.
    order_totals = appended.lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
    )
    return appended.orders.join(order_totals, "order_id", "left").selectExpr(
        "order_id",
        "request_id",
        "order_date",
        "client_id",
        "agent_id",
        "coalesce(n_lines, 0) as n_lines",
        "coalesce(quantity, 0) as quantity",
        "coalesce(product_ids, array()) as product_ids",
    )


def order_batches_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the id range, line count and quantity of each valid request without writing any orders.

    ``n_empty_orders`` is positive for requests that exhaust the catalogue before their last order.
    """
    inputs = Inputs(spark, data_dir)
    validated_requests, n_products, max_order_id = run_concurrently(
        spark,
        lambda: _read_validated_requests(inputs),
        inputs.read("products").count,
        lambda: _get_max_order_id(inputs),
    )
    runnable, _ = split_by_status(validated_requests)
    id_ranges, _ = batches.assign_id_ranges(runnable, "request_id", max_order_id)
    return batches.with_line_counts(id_ranges, n_products).selectExpr(
        "request_id",
        "order_date",
        "n_orders",
        "first_id",
        "last_id",
        "n_lines",
        "n_lines * quantity as quantity",
        "n_orders - if(n_lines = 0, 0, (n_lines - 1) div full_order + 1) as n_empty_orders",
    )


def order_batches_full_pool(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Expand valid requests into timestamped lines, sampling each order's products from the full catalogue."""
    inputs = Inputs(spark, data_dir)
    validated_requests, products = run_concurrently(
        spark,
        lambda: _read_validated_requests(inputs),
        lambda: KeyPool.of(inputs.read("products"), "product_id"),
    )
    runnable, _ = split_by_status(validated_requests)
    lines = batches.generate_lines(runnable, "request_id", products, seed, refill=True)
    return lines.select(
        "request_id",
        "order_no",
        "slot",
        "order_date",
        "product_id",
        "quantity",
        "line_ts",
    )


def day_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request and return its status: ``ok`` or the rejection reason.

    Requests are written to the ``accepted`` or ``rejected`` part of ``checked_requests``.
    """
    validated_requests = validate_requests(Inputs(spark, data_dir).read("day_requests"))
    warehouse = Warehouse(spark, output_dir)
    tables = warehouse.table_pair(
        "checked_requests", F.expr("status = 'ok'"), "accepted", "rejected"
    )
    return tables.replace(validated_requests).select(
        "request_id", "status", "order_date"
    )


def known_year_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter requests to years that already have orders, and count kept and rejected requests per year.

    This guards against mistyped years. Every request with a valid date, regardless of its counts, is written to the
    ``kept`` or ``rejected`` part of ``requests_by_year``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    yearly_counts = checkpointed(count_orders_by_year(inputs.read("shop_orders")))
    dated_requests = validate_requests(inputs.read("day_requests")).filter(
        "order_date is not null"
    )
    tables = warehouse.table_pair(
        "requests_by_year", F.col("is_known_year"), "kept", "rejected"
    )
    return (
        tables.replace(flag_known_years(dated_requests, yearly_counts))
        .select("year", "is_known_year")
        .unionByName(yearly_counts, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            F.expr("coalesce(sum(n_orders), 0) as n_existing_orders"),
            F.expr("count_if(is_known_year) as n_kept"),
            F.expr("count_if(not is_known_year) as n_rejected"),
        )
    )


def append_requests(
    warehouse: Warehouse,
    validated_requests: DataFrame,
    pools: DimensionPools,
    after_id: int,
    seed: int,
) -> AppendResult:
    """Append orders and lines for all valid, unprocessed requests as one batch.

    The ledger of processed requests is written last and commits the batch. Until that commit, a
    retry reuses the batch number and overwrites any partial output.
    """
    orders = warehouse.append_table("requested_orders", ORDER_SCHEMA)
    lines = warehouse.append_table("requested_lines", SCHEMAS["order_lines"])
    ledger = warehouse.append_table("served_requests", LEDGER_SCHEMA)
    batch_id = ledger.next_batch()
    processed = ledger.read(before=batch_id)
    if batch_id:
        after_id = processed.agg(F.greatest(F.max("last_id"), F.lit(after_id))).first()[
            0
        ]

    runnable, skipped = split_by_status(validated_requests)
    pending = runnable.join(processed, "request_id", "left_anti")
    id_ranges, last_id = batches.assign_id_ranges(pending, "request_id", after_id)
    run_concurrently(
        warehouse.spark,
        lambda: lines.append(
            batches.expand_lines(id_ranges, "request_id", pools.products, seed),
            batch_id,
        ),
        lambda: orders.append(
            batches.expand_orders(id_ranges, "request_id", pools, seed), batch_id
        ),
        lambda: warehouse.table("skipped_requests").replace(skipped),
    )
    ledger.append(id_ranges, batch_id)
    return AppendResult(orders.read(), lines.read(), last_id)


def _read_validated_requests(inputs: Inputs) -> DataFrame:
    return checkpointed(validate_requests(inputs.read("day_requests")))


def _get_max_order_id(inputs: Inputs) -> int:
    return inputs.read("shop_orders").agg(F.max("order_id")).first()[0] or 0
