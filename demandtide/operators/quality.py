"""Checks for primary-key, not-null and foreign-key constraints, which Parquet doesn't enforce.

The counting functions return one ``(rule, n_rows)`` row per rule, with 0 for a rule without violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.operators.joins import (
    partitioned_join,
    sum_by_key,
    hot_keys,
    join_dimension,
)
from demandtide.runtime import is_broadcastable


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a table constraint."""


def key_violations(
    rows: DataFrame, key: Sequence[str], rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count duplicates (``repeated_key``, the rows beyond the first per key) and ``rules`` violations in one pass."""
    rules = rules or {}
    per_key = rows.groupBy(*key).agg(
        (F.count("*") - 1).alias("repeated_key"),
        *(F.count_if(is_violation).alias(rule) for rule, is_violation in rules.items()),
    )
    return _sum_violations_by_rule(
        per_key, {rule: F.col(rule) for rule in ["repeated_key", *rules]}
    )


def count_foreign_key_violations(
    children: DataFrame, parents: DataFrame, key: str, rule_name: str
) -> DataFrame:
    """Count the child rows whose non-null ``key`` has no matching parent, reported under ``rule_name``.

    Children are pre-aggregated per key, so a hot key cannot skew the join.
    """
    per_key = (
        children.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("n_children"))
    )
    return _sum_violations_by_rule(
        per_key.join(parents.select(key, F.lit(True).alias("known")), key, "left"),
        {rule_name: _orphan_count()},
    )


def count_order_violations(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count constraint violations in orders and their lines in a single pass.

    Lines are checked for ``repeated_key``, ``null_quantity`` and ``unknown_order``;
    orders for ``null_date`` and ``no_lines``.
    """
    line_counts = lines.selectExpr(
        "order_id", "product_id", "1L as n_lines", "bigint(quantity is null) as n_blank"
    )
    per_key = sum_by_key(line_counts, "order_id", "product_id")
    per_order = per_key.groupBy("order_id").agg(
        F.sum("n_lines").alias("n_children"),
        F.count("product_id").alias("n_products"),
        F.sum("n_blank").alias("n_blank"),
    )
    counts = {
        "repeated_key": F.col("n_children") - F.col("n_products"),
        "null_quantity": F.col("n_blank"),
        "unknown_order": _orphan_count(),
        "null_date": (F.col("known") & F.isnull("order_date")).cast("int"),
        "no_lines": F.isnull("n_children").cast("int"),
    }
    return _sum_violations_by_rule(
        partitioned_join(
            per_order, orders.withColumn("known", F.lit(True)), ["order_id"], "full"
        ),
        counts,
    )


def validate_primary_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`ConstraintError` unless ``key`` is non-null and unique."""
    counts = key_violations(rows, key, {f"null_{name}": F.isnull(name) for name in key})
    if violations := dict(counts.filter("n_rows > 0").collect()):
        raise ConstraintError(f"rows break the key {list(key)}: {violations}")


def split_by_status(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid (``status`` is ``ok``) and rejected DataFrames."""
    return validated.filter("status = 'ok'"), validated.filter("status != 'ok'")


def validate_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the order's ``order_date`` and a validation ``outcome`` to each raw line.

    The outcome is the first of ``unknown_order``, ``unknown_product`` and ``no_quantity`` that
    applies. The remaining lines are ranked per order and product by earliest timestamp (nulls last),
    then smallest quantity. The first is ``loaded`` and its duplicates are ``repeated_key``.
    """
    preference = [F.isnull("quantity"), F.asc_nulls_last("line_ts"), "quantity"]
    known_orders = orders.select(
        "order_id", "order_date", F.lit(True).alias("known_order")
    )
    known_products = products.select("product_id", F.lit(True).alias("known_product"))
    outcome = (
        F.when(F.isnull("known_order"), "unknown_order")
        .when(F.isnull("known_product"), "unknown_product")
        .when(F.isnull("quantity"), "no_quantity")
        .when(F.col("is_first"), "loaded")
        .otherwise("repeated_key")
    )
    key = ["order_id", "product_id"]
    hot_product_ids = (
        [] if is_broadcastable(known_products) else hot_keys(lines, "product_id")
    )

    def join_products(df: DataFrame) -> DataFrame:
        return join_dimension(df, known_products, "product_id", "left", hot_product_ids)

    # The ranking and the join with orders share one shuffle. Only hot orders need the costlier skew handling.
    hot_order_ids = hot_keys(lines, "order_id")
    is_hot_order = (
        F.coalesce(F.col("order_id").isin(hot_order_ids), F.isnull("order_id"))
        if hot_order_ids
        else F.lit(False)
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*preference))
    ranked = (
        join_products(lines.filter(~is_hot_order))
        .repartition("order_id")
        .withColumn("is_first", row_number == 1)
    )
    joined = ranked.join(known_orders, "order_id", "left")
    if hot_order_ids:
        ranked = flag_first(join_products(lines.filter(is_hot_order)), key, preference)
        joined = joined.unionByName(
            join_dimension(
                ranked,
                known_orders.filter(is_hot_order),
                "order_id",
                "left",
                hot_order_ids,
            )
        )
    return joined.select(*lines.columns, "order_date", outcome.alias("outcome"))


def flag_first(
    rows: DataFrame, key: Sequence[str], preference: Sequence[Column | str]
) -> DataFrame:
    """Keep all rows and set ``is_first`` on exactly one per key, the first when ordered by ``preference``.

    Rows are first ranked with their input partition ID as a salt, which spreads even exact duplicates
    across tasks. Only the top row from each partition then enters the key's final, single-task ranking.
    """

    def is_first_in_group(salt: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*key, salt).orderBy(*preference, "_heat")
            )
            == 1
        )

    second_stage_salt = F.when(F.col("_won_heat"), -1).otherwise(F.col("_heat"))
    return (
        rows.withColumn("_heat", F.spark_partition_id())
        .withColumn("_won_heat", is_first_in_group(F.col("_heat")))
        .withColumn(
            "is_first", F.col("_won_heat") & is_first_in_group(second_stage_salt)
        )
        .drop("_heat", "_won_heat")
    )


def _orphan_count() -> Column:
    return F.when(F.isnull("known"), F.col("n_children"))


def _sum_violations_by_rule(rows: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    sums = (
        F.coalesce(F.sum(count), F.lit(0)).alias(rule) for rule, count in counts.items()
    )
    return rows.agg(*sums).unpivot([], list(counts), "rule", "n_rows")
