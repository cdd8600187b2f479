"""Data quality jobs that validate tables and settings before downstream use."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import year_month
from demandtide.models.settings import (
    MAX_NAME_LENGTH,
    MAX_VALUE_LENGTH,
    validate_settings,
)
from demandtide.operators import quality
from demandtide.operators.sales import aggregate_lines
from demandtide.runtime import map_concurrently, create_small_df
from demandtide.sources.guarded_tables import (
    ConstrainedTable,
    WriteRejectedError,
    TableConstraints,
    WriteReport,
)
from demandtide.sources.inputs import SCHEMAS, Inputs
from demandtide.sources.scratch import scratch_tables
from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TABLE_CONSTRAINTS = {
    "order_lines": TableConstraints(
        key=["order_id", "product_id"], not_null=["quantity"]
    ),
    "model_settings": TableConstraints(
        key=["set_name", "setting_name"],
        not_null=["setting_value"],
        max_length={"setting_name": MAX_NAME_LENGTH, "setting_value": MAX_VALUE_LENGTH},
    ),
    "products": TableConstraints(key=["product_id"], max_length={"description": 4000}),
}
WRITES_SCHEMA = (
    "table_name string, write_no int, n_offered bigint, n_null bigint, n_too_long bigint, n_repeated bigint, "
    "accepted boolean, n_stored bigint"
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, not-null and foreign key constraint on the shop's tables."""
    inputs = Inputs(spark, data_dir)
    orders, lines = inputs.sales()
    settings = inputs.read("model_settings")
    too_long = (F.length("setting_name") > MAX_NAME_LENGTH) | (
        F.length("setting_value") > MAX_VALUE_LENGTH
    )
    counts_by_table = {
        "order_lines": [
            quality.count_order_violations(orders, lines),
            quality.count_foreign_key_violations(
                lines, inputs.read("products"), "product_id", "unknown_product"
            ),
        ],
        "shop_orders": [
            quality.count_foreign_key_violations(
                orders, inputs.read("shop_clients"), "client_id", "unknown_client"
            ),
            quality.count_foreign_key_violations(
                orders, inputs.read("sales_agents"), "agent_id", "unknown_agent"
            ),
        ],
        "model_settings": [
            quality.key_violations(
                settings, ["set_name", "setting_name"], {"too_long": too_long}
            )
        ],
    }
    # The join of lines and orders also checks two shop_orders rules, so attribute those to that table.
    labelled_dfs = (
        df.selectExpr(
            f"if(rule in ('null_date', 'no_lines'), 'shop_orders', '{table}') as table_name",
            "*",
        )
        for table, count_dfs in counts_by_table.items()
        for df in count_dfs
    )
    return reduce(DataFrame.union, labelled_dfs)


def order_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one valid line per order and product, quarantine the rest, and count both by month.

    Every raw row is written to either the ``loaded`` or the ``quarantined`` part of ``checked_lines``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders, lines = inputs.sales()
    tables = warehouse.table_pair(
        "checked_lines", F.expr("outcome = 'loaded'"), "loaded", "quarantined"
    )
    stored_df = tables.replace(
        quality.validate_lines(lines, orders, inputs.read("products"))
    )
    totals = aggregate_lines(
        stored_df.withColumn("month", F.trunc("order_date", "month")),
        "outcome",
        "month",
    )
    return totals.select(
        "outcome", year_month("month").alias("year_month"), "n_lines", "quantity"
    )


def model_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each set of training settings into typed values, or report its validation error."""
    return validate_settings(Inputs(spark, data_dir).read("model_settings"))


def guarded_table_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order lines, settings and products into tables that enforce constraints, and report on every write.

    Each table starts empty under ``guarded/``. It is overwritten with the valid rows that have a unique key, and one
    valid row per duplicated key is appended. Two more writes then exercise the constraints: overwriting with the raw
    source, and repeating the append. A rejected write is logged and leaves the table unchanged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, Warehouse(spark, output_dir).path("guarded"))

    def load_table(name: str) -> list[tuple]:
        source_df = inputs.read(name)
        constraints = TABLE_CONSTRAINTS[name]
        table = ConstrainedTable.create(warehouse, name, SCHEMAS[name], constraints)
        grouped = source_df.filter(constraints.is_sound()).groupBy(*constraints.key)
        with scratch_tables(spark) as materialize:
            valid_df = materialize(
                grouped.agg(
                    F.min(F.struct("*")).alias("row"),
                    (F.count("*") > 1).alias("is_contested"),
                )
            )
            unique_df, deduped_df = (
                valid_df.filter(F.col("is_contested") == flag).select("row.*")
                for flag in (False, True)
            )
            # Materialize these rows: two writes use them, and computing them scans all valid rows.
            deduped_df = materialize(deduped_df)
            writes = zip(
                [table.replace, table.append] * 2,
                [unique_df, deduped_df, source_df, deduped_df],
            )
            outcomes, snapshots = zip(
                *[(_try_write(*write), table.read()) for write in writes]
            )
        n_stored = dict(_count_rows(snapshots).collect())
        return [
            (name, write_no, *outcome, n_stored[write_no])
            for write_no, outcome in enumerate(outcomes, 1)
        ]

    return create_small_df(
        spark,
        chain.from_iterable(map_concurrently(spark, load_table, TABLE_CONSTRAINTS)),
        WRITES_SCHEMA,
    )


def _try_write(
    write: Callable[[DataFrame], WriteReport], df: DataFrame
) -> tuple[int, int, int, int, bool]:
    try:
        report = write(df)
    except WriteRejectedError as error:
        logger.warning("%s", error)
        report = error.report
    return (
        report.n_offered,
        report.n_null,
        report.n_too_long,
        report.n_repeated,
        not report.broken,
    )


def _count_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return each DataFrame's 1-based index and row count, in a single query so Spark can reuse identical scans."""
    return reduce(
        DataFrame.union,
        (df.agg(F.lit(index), F.count("*")) for index, df in enumerate(dfs, 1)),
    )
