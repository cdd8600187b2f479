"""Tests for the classification jobs and their underlying MLlib models."""

import math

import pytest
from pyspark.sql import functions as F

from demandtide.models.preparation import Preparation
from demandtide.models.settings import SettingsError, TreeSettings
from demandtide.models.trees import TreeClassifier
from demandtide.models.validation import assign_folds
from demandtide.plans import classification
from demandtide.sources.inputs import CASE_FEATURES, Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from tests.support import frame, query, to_sorted_tuples

TINY_TREE_SETTINGS = TreeSettings(num_round=2, max_depth=2, eta=0.5)


def test_classifier_meets_accuracy_threshold_on_labelled_cases(spark, sample_dir):
    result_df = classification.case_classifier(spark, sample_dir)
    expected = query(sample_dir, "select case_id, target from labelled_cases")
    assert to_sorted_tuples(result_df.drop("prediction")) == to_sorted_tuples(expected)
    cases = frame(result_df)
    labelled = cases.dropna(subset="target")
    assert set(cases.prediction) == set(labelled.target)
    assert (labelled.prediction == labelled.target).mean() >= 0.8


def test_classifier_handles_arbitrary_labels_and_missing_features(
    spark, odd_dir, output_dir
):
    cases = frame(classification.case_classifier(spark, odd_dir, output_dir))
    assert len(cases) == 200 and set(cases.prediction) == {-3, 0, 7}
    booster = (
        ModelStore(Warehouse(spark, output_dir))
        .load("case_classifier", TreeClassifier)
        .boosters[0]
    )
    # The settings set defines two learning rates, so that setting falls back to its default.
    assert (booster.getNumTrees, booster.getMaxDepth(), booster.getStepSize()) == (
        2,
        2,
        0.3,
    )


def test_classifier_handles_string_labels_and_single_class(spark):
    cases_df = spark.range(40).selectExpr(
        "id as case_id", "id % 2 as parity", "if(id % 2 = 0, 'even', 'odd') as kind"
    )
    scored_df = TreeClassifier.fit(cases_df, TINY_TREE_SETTINGS, target="kind").score(
        cases_df
    )
    assert scored_df.filter("prediction != kind").isEmpty()
    scored_df = TreeClassifier.fit(
        cases_df.filter("kind = 'odd'"), TINY_TREE_SETTINGS, target="kind"
    ).score(cases_df)
    assert to_sorted_tuples(scored_df.select("prediction").distinct()) == [("odd",)]


def test_probabilities_sum_to_one_and_are_roughly_calibrated(spark, sample_dir):
    rows = frame(classification.case_class_probabilities(spark, sample_dir))
    probs = rows.pivot(index="case_id", columns="class_label", values="probability")
    assert probs.sum(axis=1).sub(1).abs().max() < 1e-9 and probs.gt(0).all(axis=None)
    assert (
        rows[rows.is_predicted].set_index("case_id").class_label.to_dict()
        == probs.idxmax(axis=1).to_dict()
    )
    true_class_rows = rows[rows.class_label == rows.target]
    assert (
        true_class_rows.is_predicted.mean() >= 0.8
        and -true_class_rows.probability.map(math.log).mean() <= 0.6
    )
    class_frequencies = true_class_rows.class_label.value_counts(normalize=True)
    assert (
        probs.loc[true_class_rows.case_id].mean() - class_frequencies
    ).abs().max() <= 0.05


def test_classifier_rejects_unsupported_depth_and_empty_training_data(spark):
    cases_df = spark.range(20).selectExpr(
        "id as case_id", "id as feature", "id as target"
    )
    with pytest.raises(SettingsError, match="max_depth"):
        TreeClassifier.fit(cases_df, TreeSettings(max_depth=40))
    with pytest.raises(ValueError, match="no training rows"):
        TreeClassifier.fit(cases_df.filter("id < 0"), TINY_TREE_SETTINGS)


def test_saved_imputer_reproduces_prepared_features(spark, odd_dir, output_dir):
    prepared_df = classification.case_preparation(spark, odd_dir, output_dir)
    imputer = ModelStore(Warehouse(spark, output_dir)).load(
        "case_preparation", Preparation
    )
    imputed_df = (
        Inputs(spark, odd_dir)
        .read("labelled_cases")
        .select("case_id", imputer.values())
    )
    assert to_sorted_tuples(imputed_df) == to_sorted_tuples(
        prepared_df.select("case_id", "features")
    )


def test_smoke_run_trains_on_synthetic_cases_matching_input_row_count(
    spark, small_dir, output_dir
):
    cases = frame(classification.classifier_smoke_run(spark, small_dir, output_dir))
    features = cases[list(CASE_FEATURES)]
    assert (
        sorted(cases.case_id) == list(range(1, 1001))
        and (cases.target == cases.case_id % 5).all()
    )
    assert ((features >= 0) & (features < 1)).all(axis=None)
    assert (features.mean() - 0.5).abs().max() <= 2 / math.sqrt(len(cases))
    assert (features.corr().abs() > 0.15).sum().sum() == len(CASE_FEATURES)
    assert cases.prediction.isin(range(5)).all()
    assert ModelStore(Warehouse(spark, output_dir)).exists("smoke_classifier")


def test_cross_validation_is_accurate_without_data_leakage(
    spark, sample_dir, output_dir
):
    cases = frame(
        classification.classifier_cross_validation(spark, sample_dir, output_dir)
    )
    labelled = frame(query(sample_dir, "from labelled_cases where target is not null"))
    assert sorted(cases.case_id) == sorted(labelled.case_id)
    is_correct = cases.prediction == cases.target
    assert 0.75 <= is_correct.mean() <= 0.97

    warehouse = Warehouse(spark, output_dir)
    counts = (
        frame(warehouse.table("confusion_counts").read())
        .set_index(["target", "prediction"])
        .n_cases
    )
    assert counts.to_dict() == cases.groupby(["target", "prediction"]).size().to_dict()
    accuracy = frame(warehouse.table("fold_accuracy").read()).set_index("fold").accuracy
    assert accuracy.to_dict() == pytest.approx(
        is_correct.groupby(cases.fold).mean().to_dict()
    )


def test_folds_are_stratified_and_independent_of_partitioning(spark):
    cases_df = spark.range(1000).selectExpr(
        "id as case_id", "int(sqrt(id % 30)) as target"
    )
    folds_df = assign_folds(cases_df, 3, seed=1)
    fold_sizes = frame(folds_df).groupby(["target", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [1, 2, 3]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    assert to_sorted_tuples(
        assign_folds(cases_df.repartition(5, F.rand(3)), 3, seed=1)
    ) == to_sorted_tuples(folds_df)
    assert to_sorted_tuples(assign_folds(cases_df, 3, seed=2)) != to_sorted_tuples(
        folds_df
    )


@pytest.mark.parametrize(
    "job",
    [
        classification.classifier_smoke_run,
        classification.classifier_cross_validation,
        classification.case_class_probabilities,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
