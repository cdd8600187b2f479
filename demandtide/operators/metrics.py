"""Summary statistics for training targets and evaluation metrics for forecasts.

A *scored* DataFrame has an ``actual`` and a ``prediction`` in every row, usually for the date ``case_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.functions.dates import weekday
from demandtide.functions.numeric import is_finite
from demandtide.operators.joins import null_safe_join
from demandtide.operators.spread import get_top_n_per_group

TIE_TOLERANCE = 1e-6


def filter_valid_scores(prediction_log: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``case_id``, a non-null ``actual`` and a finite ``prediction``."""
    return prediction_log.filter("case_id is not null and actual is not null").filter(
        is_finite("prediction")
    )


def summarize_target(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each series' daily totals."""
    return daily.groupBy(*by).agg(
        F.count("*").alias("n_days"),
        F.avg("quantity").alias("mean_quantity"),
        F.stddev_samp("quantity").alias("stddev_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )


def to_scoring_schema(daily: DataFrame) -> DataFrame:
    """Rename the columns of a daily series to match the scoring schema."""
    return daily.withColumnsRenamed({"order_date": "case_id", "quantity": "actual"})


def attach_predictions(
    daily: DataFrame, scored: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``prediction`` onto the full daily series; unscored days get null."""
    predictions = scored.selectExpr(*by, "case_id as order_date", "prediction")
    return null_safe_join(daily, predictions, [*by, "order_date"], "left")


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and both definitions of R-squared in one pass.

    ``r2`` is 1 - SSE/SST: negative for a forecast worse than the mean, null for constant actuals.
    ``regr_r2`` is the squared correlation, which is invariant to bias and scale: null for a constant
    prediction, and otherwise 1 for constant actuals.
    """
    mse = "avg(pow(prediction - actual, 2))"
    regr_r2 = """case when min(prediction) = max(prediction) then null
                      when min(actual) = max(actual) then 1D
                      else try_divide(pow(covar_pop(actual, prediction), 2),
                                      var_pop(actual) * var_pop(prediction)) end"""
    r2 = f"if(min(actual) = max(actual), null, 1 - try_divide({mse}, var_pop(actual)))"
    return scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.expr("avg(abs(prediction - actual))").alias("mae"),
        F.expr(f"sqrt({mse})").alias("rmse"),
        F.expr(r2).alias("r2"),
        F.expr(regr_r2).alias("regr_r2"),
    )


def compute_error_sums(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute additive error sums per ``by`` group, which can be rolled up into metrics at any coarser grain."""
    return scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.expr("sum(prediction - actual) as error"),
        F.expr("sum(abs(prediction - actual)) as absolute_error"),
        F.expr("sum(pow(prediction - actual, 2)) as squared_error"),
        F.expr("sum(abs(double(actual))) as absolute_actual"),
    )


def compute_error_breakdown(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute error metrics per month and ISO weekday, per month, per weekday and overall; null marks a subtotal."""
    with_calendar = scored.withColumns(
        {"month": F.month("case_id"), "weekday": weekday("case_id")}
    )
    group_cols = [*by, "month", "weekday"]
    return (
        compute_error_sums(with_calendar, group_cols)
        .groupingSets(
            [group_cols, [*by, "month"], [*by, "weekday"], list(by)], *group_cols
        )
        .agg(
            F.expr("sum(n) as n"),
            F.expr("sum(error) / sum(n) as bias"),
            F.expr("sum(absolute_error) / sum(n) as mae"),
            F.expr("sqrt(sum(squared_error) / sum(n)) as rmse"),
            F.expr("try_divide(sum(absolute_error), sum(absolute_actual)) as wape"),
        )
    )


def compare_models(
    scored: DataFrame, by: Sequence[str], first_model: str, second_model: str
) -> DataFrame:
    """Compute each model's mean absolute error over the days that both scored, and pick the ``winner``.

    Days are weighted equally, regardless of how many times each was scored.
    """
    abs_error = F.expr("abs(prediction - actual)")
    model = F.col("model_name")
    model_maes = (
        scored.filter(model.isin(first_model, second_model))
        .groupBy(*by, "case_id")
        .agg(
            F.avg(F.when(model == first_model, abs_error)).alias("first"),
            F.avg(F.when(model == second_model, abs_error)).alias("second"),
        )
        .dropna(subset=["first", "second"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("first").alias("first"),
            F.avg("second").alias("second"),
        )
    )
    mae_diff = F.col("second") - F.col("first")
    winner = (
        F.when(F.abs(mae_diff) <= TIE_TOLERANCE, "tie")
        .when(mae_diff > 0, first_model)
        .otherwise(second_model)
    )
    renames = {"first": f"{first_model}_mae", "second": f"{second_model}_mae"}
    return model_maes.withColumn("winner", winner).withColumnsRenamed(renames)


def get_largest_error_days(
    scored: DataFrame, by: Sequence[str], n: int = 3
) -> DataFrame:
    """Return each group's ``n`` days with the largest ``abs_error``, keeping only the worst row per day."""
    worst_row = (
        "min(struct(-abs(prediction - actual) as rank, prediction, actual)) as worst"
    )
    daily_errors = (
        scored.groupBy(*by, "case_id")
        .agg(F.expr(worst_row))
        .selectExpr(
            *by,
            "case_id",
            "worst.actual",
            "worst.prediction",
            "abs(worst.rank) as abs_error",
        )
    )
    ranked = get_top_n_per_group(daily_errors, by, [F.desc("abs_error"), "case_id"], n)
    return ranked.select(
        *by, "position", "case_id", "actual", "prediction", "abs_error"
    )
