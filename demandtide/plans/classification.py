"""Jobs that preprocess, classify and cross-validate labelled cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED, RandomSampler
from demandtide.models.preparation import Preparation, feature_columns
from demandtide.models.settings import (
    CLASSIFICATION_TRAINER,
    TreeSettings,
    load_tree_settings,
)
from demandtide.models.trees import TreeClassifier
from demandtide.models.validation import cross_validate
from demandtide.runtime import create_small_df, ensure_min_parallelism
from demandtide.sources.inputs import CASE_FEATURES, SCHEMAS, Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse

SMOKE_TEST_NUM_CLASSES = 5
PROBABILITY_SCHEMA = "case_id bigint, class_label int, target int, probability double, is_predicted boolean"


def case_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each case's features, imputing missing values with the means of the labelled cases.

    The imputer is saved as the model ``case_preparation`` so that new cases are imputed consistently.
    """
    cases = Inputs(spark, data_dir).read("labelled_cases")
    feature_cols = feature_columns(cases, "case_id", "target")
    imputer = Preparation.fit(cases.filter("target is not null"), feature_cols)
    ModelStore(Warehouse(spark, output_dir)).save("case_preparation", imputer)
    features = imputer.values().alias("features")
    n_filled = imputer.n_filled().alias("n_filled")
    return cases.select("case_id", features, n_filled, "target")


def case_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    set_name: str = "classifier",
    model_name: str = "case_classifier",
    retrain: bool = True,
) -> DataFrame:
    """Train a classifier with the ``set_name`` settings, save it, and score every case with the saved model.

    If ``retrain`` is false, nothing is trained or saved, and the model must already exist.
    """
    inputs = Inputs(spark, data_dir)
    store = ModelStore(Warehouse(spark, output_dir))
    if retrain:
        _train_classifier(inputs, store, set_name, model_name)
    scored_df = store.load(model_name, TreeClassifier).score(
        ensure_min_parallelism(inputs.read("labelled_cases"), "case_id")
    )
    return scored_df.select("case_id", "target", "prediction")


def case_class_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    set_name: str = "classifier",
    model_name: str = "case_classifier",
    retrain: bool = True,
) -> DataFrame:
    """Predict class probabilities for every case, so that low-confidence predictions can be identified.

    Trains, saves and loads the same model as ``case_classifier``; if ``retrain`` is false, only loads it.
    Returns an empty DataFrame when retraining with no labelled cases, since there are no classes.
    """
    inputs = Inputs(spark, data_dir)
    store = ModelStore(Warehouse(spark, output_dir))
    cases = inputs.read("labelled_cases")
    if retrain:
        if cases.filter("target is not null").isEmpty():
            return create_small_df(spark, [], PROBABILITY_SCHEMA)
        _train_classifier(inputs, store, set_name, model_name)
    probabilities = store.load(model_name, TreeClassifier).probabilities(
        ensure_min_parallelism(cases, "case_id")
    )
    return probabilities.select(
        "case_id", "class_label", "target", "probability", "is_predicted"
    )


def classifier_smoke_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    model_name: str = "smoke_classifier",
) -> DataFrame:
    """Smoke test full-scale training on the cluster, using a synthetic dataset the size of the real one.

    The labels are independent of the features, so the accuracy is not meaningful.
    """
    warehouse = Warehouse(spark, output_dir)
    n_cases = Inputs(spark, data_dir).read("labelled_cases").count()
    cases = warehouse.table("smoke_cases", SCHEMAS["labelled_cases"]).replace(
        generate_random_cases(spark, n_cases, seed)
    )
    if not n_cases:
        return cases.withColumn("prediction", F.col("target"))
    model = TreeClassifier.fit(cases, seed=seed)
    ModelStore(warehouse).save(model_name, model)
    return model.score(cases)


def classifier_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = 3,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold prediction for each labelled case.

    Writes metrics to the ``confusion_counts`` and ``fold_accuracy`` tables. Uses the standard
    classifier's settings by default.
    """
    warehouse = Warehouse(spark, output_dir)
    predictions = cross_validate(
        Inputs(spark, data_dir).read("labelled_cases"), settings, n_folds, seed
    )
    schema = "case_id bigint, target int, fold int, prediction int"
    predictions = warehouse.table("held_out_predictions", schema).replace(predictions)
    n_cases = F.count("*").alias("n_cases")
    accuracy = F.expr("avg(int(prediction = target)) as accuracy")
    warehouse.replace_all(
        confusion_counts=predictions.groupBy("target", "prediction").agg(n_cases),
        fold_accuracy=predictions.groupBy("fold").agg(n_cases, accuracy),
    )
    return predictions


def generate_random_cases(
    spark: SparkSession,
    n_cases: int,
    seed: int,
    n_classes: int = SMOKE_TEST_NUM_CLASSES,
) -> DataFrame:
    """Generate cases with IDs 1 to ``n_cases``, uniform random features and round-robin class labels."""
    sampler = RandomSampler(seed, "case_id")
    features = (sampler.uniform(name).alias(name) for name in CASE_FEATURES)
    target = (F.col("case_id") % n_classes).cast("int").alias("target")
    return (
        spark.range(1, n_cases + 1).toDF("case_id").select("case_id", *features, target)
    )


def _train_classifier(
    inputs: Inputs, store: ModelStore, set_name: str, model_name: str
) -> None:
    settings = load_tree_settings(
        inputs.read("model_settings"), set_name, trainer=CLASSIFICATION_TRAINER
    )
    store.save(model_name, TreeClassifier.fit(inputs.read("labelled_cases"), settings))
