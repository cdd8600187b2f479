"""Gradient-boosted trees for generic feature tables, with distributed training and MLlib scoring."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.evaluation import let
from demandtide.models.class_boosting import train_class_boosters
from demandtide.models.preparation import Preparation, feature_columns, feature_means
from demandtide.models.settings import (
    CLASSIFICATION_TRAINER,
    REGRESSION_TRAINER,
    TreeSettings,
)
from demandtide.runtime import (
    checkpointed,
    map_concurrently,
    get_shuffle_partitions,
    create_small_df,
)

logger = logging.getLogger(__name__)

CURVE_SCHEMA = "round_no int, frame string, loss double, is_best boolean"

# Maximum number of trees trained between residual checkpoints when early stopping is enabled.
BLOCK_ROUNDS = 20

# Each level of each tree runs as a Spark job, so the overhead of smaller tasks outweighs the parallelism.
MIN_ROWS_PER_TASK = 50_000

# An MLlib tree (JVM object) and its weight in the ensemble.
WeightedTree = tuple[Any, float]


@dataclass(frozen=True)
class TreeRegressor:
    """Gradient-boosted regressor with squared-error loss, bundled with its feature preprocessing."""

    target: str
    preparation: Preparation
    trees: GBTRegressionModel
    best_round: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        target: str,
        settings: TreeSettings,
        case_id: str | None = None,
        weight: str | None = None,
        validation: DataFrame | None = None,
        patience: int = 50,
        seed: int = 0,
        keep_history: bool = False,
    ) -> TreeRegressor:
        """Fit a regressor, using all columns except ``target``, ``case_id`` and ``weight`` as features.

        With ``validation`` data, training stops early once ``settings.eval_metric`` has not improved for
        ``patience`` rounds. The model is truncated to its best round unless ``keep_history`` is set.
        """
        REGRESSION_TRAINER.require(settings)
        labelled_df = train.filter(F.isnotnull(target))
        feature_cols = feature_columns(train, target, case_id, weight)
        n_rows, *means = labelled_df.agg(
            F.count("*"), *feature_means(feature_cols)
        ).first()
        imputer = Preparation(dict(zip(feature_cols, means)))
        train_df = labelled_df.select(
            imputer.vector().alias("_features"),
            F.col(target).cast("double").alias("label"),
            (F.col(weight) if weight else F.lit(1.0)).alias("weight"),
        )
        train_df = _materialize_training_data(train_df, n_rows)
        if validation is None or validation.filter(F.isnotnull(target)).isEmpty():
            return cls(
                target,
                imputer,
                _build_regressor(settings, seed).fit(train_df),
                settings.num_round,
            )
        validation_df = checkpointed(
            _prepare_validation_data(validation, target, imputer)
        )
        trees, best = _fit_with_early_stopping(
            train_df, validation_df, settings, patience, seed
        )
        return cls(
            target,
            imputer,
            _build_ensemble(trees if keep_history else trees[:best]),
            best,
        )

    def cut_after(self, n_rounds: int) -> TreeRegressor:
        """Return a copy of the model truncated to its first ``n_rounds`` trees."""
        trees = _build_ensemble(_get_weighted_trees(self.trees)[:n_rounds])
        return replace(self, trees=trees, best_round=min(self.best_round, n_rounds))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.trees.transform(
            rows.withColumn("_features", self.preparation.vector())
        ).drop("_features")

    def losses(self, rows: DataFrame, metric: str = "rmse") -> list[float]:
        """Compute the ``mae`` or ``rmse`` after each round in one pass; empty if there are no labelled rows."""
        eval_df = _prepare_validation_data(rows, self.target, self.preparation)
        return [] if eval_df.isEmpty() else _compute_losses(self.trees, eval_df, metric)

    def learning_curve(
        self, datasets: Mapping[str, DataFrame], metric: str = "rmse", every: int = 100
    ) -> DataFrame:
        """Return ``(round_no, frame, loss, is_best)`` for the first, best, last and each ``every``-th round."""
        required_rounds = (1, self.best_round, self.trees.getNumTrees)
        points = [
            (round_no, name, loss, round_no == self.best_round)
            for name, df in datasets.items()
            for round_no, loss in enumerate(self.losses(df, metric), 1)
            if round_no % every == 0 or round_no in required_rounds
        ]
        spark = next(iter(datasets.values())).sparkSession
        return create_small_df(spark, points, CURVE_SCHEMA)

    def write(self, folder: str) -> dict[str, Any]:
        self.trees.save(f"{folder}/trees")
        return {
            "target": self.target,
            "means": self.preparation.means,
            "best_round": self.best_round,
        }

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, details: dict[str, Any]
    ) -> TreeRegressor:
        trees = GBTRegressionModel.load(f"{folder}/trees")
        best = details.get("best_round", trees.getNumTrees)
        return cls(details["target"], Preparation(details["means"]), trees, best)


@dataclass(frozen=True)
class TreeClassifier:
    """One-vs-rest gradient-boosted classifier that predicts the class with the highest margin.

    PySpark's own ``OneVsRest`` scores through Python UDFs; here scoring stays in the JVM.
    """

    classes: list
    class_type: str
    preparation: Preparation
    boosters: list[GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: TreeSettings = TreeSettings(),
        target: str = "target",
        case_id: str = "case_id",
        seed: int = 0,
    ) -> TreeClassifier:
        """Fit on rows with a non-null ``target``, using all other columns except ``case_id`` as features."""
        CLASSIFICATION_TRAINER.require(settings)
        labelled_df = df.filter(F.isnotnull(target))
        feature_cols = feature_columns(df, target, case_id)
        summary_df = labelled_df.agg(
            F.count("*"),
            F.sort_array(F.collect_set(target)),
            *feature_means(feature_cols),
        )
        n_rows, classes, *means = summary_df.first()
        _require_training_rows(n_rows)
        imputer = Preparation(dict(zip(feature_cols, means)))
        logger.info("training one booster for each of %d classes", len(classes))
        class_type = dict(df.dtypes)[target]
        label = (
            F.array_position(F.lit(classes).cast(f"array<{class_type}>"), F.col(target))
            - 1
        )
        train_df = labelled_df.select(
            imputer.values().alias("features"), label.alias("label")
        )
        boosters = train_class_boosters(train_df, n_rows, len(classes), settings, seed)
        for booster in boosters:
            booster._set(**_to_mllib_params(settings, seed))._transfer_params_to_java()
        return cls(classes, class_type, imputer, boosters)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, always one of the training classes. Ties resolve to the lowest class."""
        best_position = F.expr("int(array_position(_margins, array_max(_margins)))")
        prediction = (
            F.element_at(F.lit(self.classes), best_position)
            .cast(self.class_type)
            .alias("prediction")
        )
        return self._with_margins(rows).select(*rows.columns, prediction)

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``class_label``, with ``probability`` and ``is_predicted``.

        Each booster's raw probability is ``sigmoid(2 * margin)``. Probabilities are normalized to sum
        to 1, and ties resolve to the lowest class.
        """

        def to_class_structs(probs: Column) -> Column:
            best_index = F.array_position(probs, F.array_max(probs)) - 1
            labels = F.lit(self.classes).cast(f"array<{self.class_type}>")
            return F.transform(
                probs,
                lambda prob, index: F.struct(labels[index], prob, index == best_index),
            )

        def normalize(raw_probs: Column) -> Column:
            total = F.aggregate(raw_probs, F.lit(0.0), lambda acc, prob: acc + prob)
            return let(
                total, lambda total: F.transform(raw_probs, lambda prob: prob / total)
            )

        raw_probs = F.transform("_margins", lambda margin: 1 / (1 + F.exp(-2 * margin)))
        class_cols = F.inline(let(let(raw_probs, normalize), to_class_structs)).alias(
            "class_label", "probability", "is_predicted"
        )
        return self._with_margins(rows).select(*rows.columns, class_cols)

    def write(self, folder: str) -> dict[str, Any]:
        map_concurrently(
            SparkSession.active(),
            lambda index: self.boosters[index].save(f"{folder}/class-{index}"),
            range(len(self.classes)),
        )
        return {
            "classes": self.classes,
            "class_type": self.class_type,
            "means": self.preparation.means,
        }

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, details: dict[str, Any]
    ) -> TreeClassifier:
        paths = [f"{folder}/class-{index}" for index in range(len(details["classes"]))]
        boosters = map_concurrently(spark, GBTClassificationModel.load, paths)
        return cls(
            details["classes"],
            details["class_type"],
            Preparation(details["means"]),
            boosters,
        )

    def _with_margins(self, rows: DataFrame) -> DataFrame:
        scored_df = rows.withColumn("_features", self.preparation.vector())
        margins = []
        for index, booster in enumerate(self.boosters):
            margin_col = f"_margin_{index}"
            disabled_outputs = {booster.probabilityCol: "", booster.predictionCol: ""}
            scored_df = booster.transform(
                scored_df, {booster.rawPredictionCol: margin_col, **disabled_outputs}
            )
            margins.append(vector_to_array(F.col(margin_col))[1])
        return scored_df.withColumn("_margins", F.array(*margins))


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest loss, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            break
    return best_index + 1


def _fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: TreeSettings,
    patience: int,
    seed: int,
) -> tuple[list[WeightedTree], int]:
    """Fit with early stopping and return the trees and the best round. No tree is trained past the stopping round.

    MLlib has no warm start, so boosting resumes from the residuals of the existing trees. Each block contains only
    rounds that must run regardless of their losses, and is evaluated in a single pass over the validation set.
    """
    trees, block, losses = [], [], []
    while n_remaining := min(
        best_round(losses, patience) + patience, settings.num_round
    ) - len(trees):
        if block:
            residual_dfs = [
                _compute_residuals(df, block) for df in (train_df, validation_df)
            ]
            (train_df, validation_df), block = (
                map_concurrently(train_df.sparkSession, checkpointed, residual_dfs),
                [],
            )
        for _ in range(min(n_remaining, BLOCK_ROUNDS)):
            block.append(
                _fit_next_tree(
                    _compute_residuals(train_df, block),
                    len(trees) + len(block),
                    settings,
                    seed,
                )
            )
        trees += block
        losses += _compute_losses(
            _build_ensemble(block), validation_df, settings.eval_metric
        )
        logger.info(
            "round %d: validation %s %.6g", len(trees), settings.eval_metric, losses[-1]
        )
    return trees, best_round(losses, patience)


def _fit_next_tree(
    residuals_df: DataFrame, tree_index: int, settings: TreeSettings, seed: int
) -> WeightedTree:
    """Fit the next tree as a single MLlib fit would: the first on the full target, the rest on twice the residual."""
    label_scale, weight = (2.0, settings.eta / 2) if tree_index else (1.0, 1.0)
    booster = _build_regressor(
        replace(settings, num_round=1), seed + tree_index * (settings.subsample < 1)
    )
    ((tree, _),) = _get_weighted_trees(
        booster.fit(residuals_df.withColumn("label", label_scale * F.col("label")))
    )
    return tree, weight


def _compute_residuals(df: DataFrame, trees: Sequence[WeightedTree]) -> DataFrame:
    if not trees:
        return df
    return (
        _build_ensemble(trees)
        .transform(df)
        .withColumn("label", F.expr("label - prediction"))
        .drop("prediction")
    )


def _build_regressor(settings: TreeSettings, seed: int) -> GBTRegressor:
    # MLlib fits twice the residual, so halve the step size to get the configured learning rate.
    return GBTRegressor(
        weightCol="weight",
        **_to_mllib_params(replace(settings, eta=settings.eta / 2), seed),
    )


def _get_weighted_trees(model: GBTRegressionModel) -> list[WeightedTree]:
    return list(zip(model._java_obj.trees(), model._java_obj.treeWeights()))


def _build_ensemble(trees: Sequence[WeightedTree]) -> GBTRegressionModel:
    """Build a model from weighted trees using MLlib's JVM constructor, which PySpark does not expose."""
    gateway = SparkSession.active().sparkContext._gateway
    mllib = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(mllib.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, (tree, weight) in enumerate(trees):
        java_trees[index], weights[index] = tree, weight
    model = mllib.GBTRegressionModel(
        f"gbt_{uuid.uuid4().hex}", java_trees, weights, java_trees[0].numFeatures()
    )
    return GBTRegressionModel(model.setFeaturesCol("_features")).setFeaturesCol(
        "_features"
    )


def _prepare_validation_data(
    rows: DataFrame, target: str, imputer: Preparation
) -> DataFrame:
    label = F.col(target).cast("double").alias("label")
    weight = F.lit(1.0).alias("weight")
    return rows.filter(F.isnotnull(target)).select(
        imputer.vector().alias("_features"), label, weight
    )


def _compute_losses(
    trees: GBTRegressionModel, eval_df: DataFrame, metric: str
) -> list[float]:
    mean_losses = trees.evaluateEachIteration(
        eval_df, {"mae": "absolute", "rmse": "squared"}[metric]
    )
    return [math.sqrt(loss) if metric == "rmse" else loss for loss in mean_losses]


def _require_training_rows(n_rows: int) -> None:
    if not n_rows:
        raise ValueError("there are no training rows with a target")


def _materialize_training_data(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly and checkpoint to shared storage, so that losing an executor only requires a reread."""
    _require_training_rows(n_rows)
    n_partitions = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
        get_shuffle_partitions(train_df.sparkSession),
    )
    return checkpointed(train_df.repartition(n_partitions))


def _to_mllib_params(settings: TreeSettings, seed: int) -> dict[str, Any]:
    return {
        "featuresCol": "_features",
        "maxIter": settings.num_round,
        "maxDepth": settings.max_depth,
        "stepSize": settings.eta,
        "subsamplingRate": settings.subsample,
        "minInstancesPerNode": max(1, math.ceil(settings.min_child_weight)),
        "minInfoGain": settings.gamma,
        "seed": seed,
    }
