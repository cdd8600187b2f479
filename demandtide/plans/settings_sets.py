"""Train a forecast model for each stored settings set."""

from __future__ import annotations

import hashlib
import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import (
    CALENDAR_TRAINER,
    TreeSettings,
    validate_settings,
    collect_setting_pairs,
    find_invalid_settings,
)
from demandtide.operators.features import DEFAULT_CUTOFF, time_split
from demandtide.operators.sales import daily_totals
from demandtide.plans.tuning import DEFAULT_VALIDATION_START
from demandtide.runtime import (
    checkpointed,
    map_concurrently,
    run_concurrently,
    create_small_df,
)
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def settings_sets_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    validation_start: date = DEFAULT_VALIDATION_START,
    cutoff: date = DEFAULT_CUTOFF,
    patience: int = 50,
) -> DataFrame:
    """Train a daily forecast per settings set, early stopping on its ``eval_metric``, and return per-round errors.

    Each set's best round is saved under :func:`to_model_name`. The ``settings_problems`` table lists skipped
    sets and any ignored settings in the remaining sets. Dates on or after ``cutoff`` are excluded.
    If the training or validation split is empty, no metrics are returned and no models are saved.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    train_val, _ = time_split(daily_totals(*inputs.sales()), cutoff)
    train_val, (valid_sets, problems) = run_concurrently(
        spark,
        lambda: checkpointed(train_val),
        lambda: _validate_settings_sets(inputs.read("model_settings")),
    )
    report = create_small_df(
        spark, problems, "set_name string, skipped boolean, problem string"
    )
    warehouse.table("settings_problems").replace(report)

    configs = {
        (name, s.eval_metric): Recipe(s, patience=patience)
        for name, s in valid_sets.items()
    }
    set_keys = F.array(*(F.struct(*map(F.lit, key)) for key in configs))
    replicated = train_val.select(
        "*",
        F.inline(set_keys.cast("array<struct<set_name: string, eval_metric: string>>")),
    )
    train, validation = time_split(replicated, validation_start)
    models = CalendarModel.fit(
        train, configs, ["set_name", "eval_metric"], validation, keep_history=True
    )

    metrics = checkpointed(
        models.score_each_round(validation.filter("quantity is not null"))
        .withColumn("error", F.expr("prediction - quantity"))
        .groupBy(*models.by, "round_no", "is_best")
        .agg(
            F.expr("avg(abs(error)) as validation_mae"),
            F.expr("sqrt(avg(error * error)) as validation_rmse"),
        )
    )
    trained_keys = metrics.filter("is_best").select(*models.by).collect()
    store = ModelStore(warehouse)
    map_concurrently(
        spark,
        lambda key: store.save(to_model_name(key.set_name), models.of_series(*key)),
        trained_keys,
    )
    return metrics.select(
        "set_name",
        "round_no",
        "eval_metric",
        "validation_mae",
        "validation_rmse",
        "is_best",
    )


def to_model_name(set_name: str) -> str:
    """Return ``set-<name>``, or ``set.<hash>`` if the name is not a safe directory name."""
    if re.fullmatch("[a-z0-9_-]{1,100}", set_name):
        return f"set-{set_name}"
    return f"set.{hashlib.sha256(set_name.encode()).hexdigest()}"


def _validate_settings_sets(
    settings_df: DataFrame,
) -> tuple[dict[str, TreeSettings], list[tuple[str, bool, str]]]:
    """Return the settings of each valid set, and a ``(set_name, skipped, reason)`` tuple for each problem."""
    valid_sets = {}
    problems = []
    pairs = collect_setting_pairs(settings_df)
    for name, problem in (
        validate_settings(settings_df).select("set_name", "problem").collect()
    ):
        invalid_settings = find_invalid_settings(pairs[name], CALENDAR_TRAINER)
        if reason := problem or invalid_settings.get("eval_metric"):
            problems.append((name, True, reason))
        else:
            problems += [(name, False, reason) for reason in invalid_settings.values()]
            valid_sets[name] = TreeSettings().updated(
                pair for pair in pairs[name] if pair[0] not in invalid_settings
            )
    for name, skipped, reason in problems:
        logger.warning(
            "set %r is %s: %s", name, "skipped" if skipped else "used in part", reason
        )
    return valid_sets, problems
