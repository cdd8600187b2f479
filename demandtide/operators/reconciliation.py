"""Hierarchical forecast reconciliation across store-category, store, category and total (Hyndman et al., 2011)."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.operators.joins import null_safe_join
from demandtide.runtime import checkpointed, create_small_df
from demandtide.sources.scratch import Materializer, scratch_tables

logger = logging.getLogger(__name__)

SERIES_KEY = ["level", "store_id", "category"]

# Ordered by grouping ID in a cube over store and category.
LEVELS = ["pair", "store", "category", "all"]

_SOLVER_KEY = ["category", "order_date"]


def aggregate_hierarchy(pairs: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` per ``order_date`` at every hierarchy ``level``. Rolled-up columns are null."""
    grouping_sets = [
        ["order_date", *level_cols]
        for level_cols in (["store_id", "category"], ["store_id"], ["category"], [])
    ]
    level = F.lit(LEVELS)[F.grouping_id().cast("int")]
    grouped = pairs.groupingSets(grouping_sets, "order_date", "store_id", "category")
    return grouped.agg(level.alias("level"), F.sum(value_col).alias(value_col)).select(
        *SERIES_KEY, "order_date", value_col
    )


def reconcile(base_forecasts: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Add a ``prediction`` that is coherent across levels and minimizes the squared distance from ``base_prediction``.

    ``base_forecasts`` must have a finite value for every series of :func:`aggregate_hierarchy` on each of its days.
    At the optimum, each store-category pair gets one adjustment for its store and one, ``shift``, for its category.
    The store adjustment follows from the store's own rows, leaving one equation per category and day. These are solved
    until every prediction is within ``tolerance`` of the optimum. Scales to any number of stores and categories.
    """
    # Treat the category-level and overall forecasts as one additional store with negated values.
    is_margin = F.col("level").isin("category", "all")
    signed = F.when(is_margin, -1).otherwise(1) * F.col("base_prediction")
    signed = base_forecasts.select(
        "level",
        is_margin.alias("is_margin"),
        "store_id",
        *_SOLVER_KEY,
        signed.alias("value"),
    )
    totals = (
        signed.filter("level in ('store', 'all')")
        .withColumnRenamed("value", "total")
        .drop("level", "category")
    )
    components = signed.filter("level in ('pair', 'category')").drop("level")
    cells = checkpointed(
        null_safe_join(
            components, totals, ["is_margin", "store_id", "order_date"], "inner"
        )
    )
    with scratch_tables(base_forecasts.sparkSession) as materialize:
        adjustments = checkpointed(_solve_adjustments(cells, tolerance, materialize))
    with_adjustments = null_safe_join(
        cells.filter("not is_margin"), adjustments, _SOLVER_KEY, "inner"
    )
    reconciled = with_adjustments.withColumn(
        "prediction", _reconciled_value(F.col("value") - F.col("shift"), F.col("total"))
    )
    return null_safe_join(
        base_forecasts,
        aggregate_hierarchy(reconciled, "prediction"),
        [*SERIES_KEY, "order_date"],
        "inner",
    )


def _reconciled_value(value: Column, total: Column) -> Column:
    """Adjust ``value`` by splitting the discrepancy equally among a store-day's cells and their ``total``."""
    return value - (_over_store_day(F.sum(value)) - total) * _adjustment_weight()


def _adjustment_weight() -> Column:
    return 1 / (_over_store_day(F.count("*")) + 1)


def _over_store_day(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("is_margin", "store_id", "order_date"))


def _solve_adjustments(
    cells: DataFrame, tolerance: float, materialize: Materializer
) -> DataFrame:
    """Solve for the ``shift`` per category and day that makes its reconciled cells sum to zero.

    Uses matrix-free preconditioned conjugate gradients: multiplying by the category-by-category matrix is a join to
    the cells, a sum per store and a sum per category. All days are solved in parallel. In this variant
    (Chronopoulos and Gear, 1989), each iteration needs one matrix-vector product and collects three sums per day.
    """
    cell_terms = cells.select(
        *_SOLVER_KEY,
        _reconciled_value(F.col("value"), F.col("total")).alias("gap"),
        _adjustment_weight().alias("share"),
    )
    equations = cell_terms.groupBy(_SOLVER_KEY).agg(
        F.expr("sum(gap) as residual"), F.expr("sum(1 - share) as diagonal")
    )
    state = materialize(
        equations.withColumns(
            dict.fromkeys(["shift", "direction", "effect"], F.lit(0.0))
        )
    )
    last_steps = {}
    for iteration in count():
        state = materialize(
            _add_matrix_vector_product(
                state.withColumn("push", F.expr("residual / diagonal")), cells
            )
        )
        # With n categories no eigenvalue is below 1 / (n + 1), which bounds the combined error of all predictions.
        agg_exprs = (
            "sum(residual * push)",
            "sum(response * push)",
            "sqrt((count(*) + 1) * sum(residual * residual))",
        )
        per_day = state.groupBy("order_date").agg(*map(F.expr, agg_exprs)).collect()
        steps = []
        for day, gamma, delta, error_bound in per_day:
            if error_bound > tolerance:
                prev_gamma, prev_alpha = last_steps.get(day, (float("inf"), 1.0))
                beta = gamma / prev_gamma
                last_steps[day] = gamma, gamma / (delta - beta * gamma / prev_alpha)
                steps.append((day, last_steps[day][1], beta))
        if not steps:
            logger.info("the levels were reconciled in %d steps", iteration)
            return state.select(*_SOLVER_KEY, "shift")
        state = _apply_solver_step(
            state,
            create_small_df(
                cells.sparkSession,
                steps,
                "order_date date, length double, carry double",
            ),
        )


def _add_matrix_vector_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the preconditioned residual ``push``."""
    joined = null_safe_join(
        cells, state.select(*_SOLVER_KEY, "push"), _SOLVER_KEY, "inner"
    )
    cell_terms = joined.select(
        *_SOLVER_KEY, _reconciled_value(F.col("push"), F.lit(0.0)).alias("response")
    )
    combined = cell_terms.unionByName(state.drop("response"), allowMissingColumns=True)
    return combined.groupBy(_SOLVER_KEY).agg(
        *(F.sum(name).alias(name) for name in combined.drop(*_SOLVER_KEY).columns)
    )


def _apply_solver_step(state: DataFrame, steps: DataFrame) -> DataFrame:
    """Apply one conjugate gradient update per day, with ``length`` as alpha and ``carry`` as beta.

    Days missing from ``steps`` have converged and keep their current solution.
    """
    return (
        state.join(F.broadcast(steps), "order_date", "left")
        .fillna(0.0, ["length", "carry"])
        .withColumns(
            {
                "direction": F.expr("push + carry * direction"),
                "effect": F.expr("response + carry * effect"),
            }
        )
        .withColumns(
            {
                "shift": F.expr("shift + length * direction"),
                "residual": F.expr("residual - length * effect"),
            }
        )
        .drop("length", "carry")
    )
