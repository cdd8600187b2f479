"""Forecasts with prediction intervals, calibrated on out-of-fold residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.operators.joins import null_safe_join

N_FOLDS = 4

# Sales are count data, so their standard deviation grows with the square root of the mean.
_RESIDUAL_SCALE_SQL = "sqrt(greatest(abs(prediction), 1D))"


def forecast_with_intervals(
    train_df: DataFrame,
    future_df: DataFrame,
    by: Sequence[str],
    config: Recipe,
    coverage: float = 0.8,
) -> DataFrame:
    """Add ``prediction``, ``lower_bound`` and ``upper_bound`` to the future dates of trained series.

    Training weeks are assigned to folds round-robin, and each fold is predicted from the others. The residual
    quantiles give each series its interval (cross-conformal prediction; Vovk, 2015). An extra
    fold holds out no data, so the final model is trained in the same pass.
    """
    fold_key = [*by, "fold"]
    holdout_fold = F.expr(f"int(pmod(floor(unix_date(order_date) / 7), {N_FOLDS}))")
    replicated_df = train_df.withColumn(
        "fold", F.expr(f"explode(sequence(0, {N_FOLDS}))")
    )
    model = CalendarModel.fit(
        replicated_df.filter(F.col("fold") != holdout_fold), config, fold_key
    )

    scaled_residual = F.expr(f"(quantity - prediction) / {_RESIDUAL_SCALE_SQL}")
    quantiles = F.percentile(
        scaled_residual, [(1 - coverage) / 2, (1 + coverage) / 2]
    ).alias("tails")
    quantiles_df = (
        model.score(train_df.withColumn("fold", holdout_fold))
        .groupBy(*by)
        .agg(quantiles)
    )
    return (
        model.score(
            null_safe_join(future_df, quantiles_df, by, "inner").withColumn(
                "fold", F.lit(N_FOLDS)
            )
        )
        .withColumn(
            "lower_bound",
            F.expr(f"prediction + least(tails[0], 0D) * {_RESIDUAL_SCALE_SQL}"),
        )
        .withColumn(
            "upper_bound",
            F.expr(f"prediction + greatest(tails[1], 0D) * {_RESIDUAL_SCALE_SQL}"),
        )
        .select(*future_df.columns, "prediction", "lower_bound", "upper_bound")
    )
