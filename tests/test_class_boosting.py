"""Test that boosting trains all classes in shared passes and produces the same per-class trees as MLlib."""

import uuid

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from demandtide.models import class_boosting
from demandtide.models.settings import TreeSettings
from demandtide.models.trees import TreeClassifier
from tests.support import assert_same_rows, sql_conf

SETTINGS = TreeSettings(num_round=3, max_depth=3, min_child_weight=20)


def make_noisy_cases(spark, n_classes):
    feature_exprs = (
        "pmod(xxhash64(id, 1), 1000) / 1000 as fine",
        "pmod(xxhash64(id, 2), 8) / 8 as coarse",
        "1 as constant",
    )
    target_expr = (
        f"int((fine + coarse + pmod(xxhash64(case_id), 100) / 100) * {n_classes} / 3)"
    )
    return (
        spark.range(0, 1500, 1, 1)
        .selectExpr("id as case_id", *feature_exprs)
        .withColumn("target", F.expr(target_expr))
    )


def test_spark_job_count_is_independent_of_class_count(spark):
    def count_jobs(n_classes):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            TreeClassifier.fit(
                make_noisy_cases(spark, n_classes),
                TreeSettings(num_round=2, max_depth=1),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(6) == count_jobs(2) > 0


def test_booster_matches_mllib_gbt_classifier(spark):
    cases = make_noisy_cases(spark, 3)
    model = TreeClassifier.fit(cases, SETTINGS)
    train_df = cases.select(
        model.preparation.vector().alias("_features"),
        F.expr("double(target = 1) as label"),
    )
    estimator = GBTClassifier(
        featuresCol="_features",
        maxIter=3,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=20,
    )
    actual = model.boosters[1]
    expected = estimator.fit(train_df)

    def predict_margins(booster):
        return [row.rawPrediction[1] for row in booster.transform(train_df).collect()]

    assert predict_margins(actual) == pytest.approx(predict_margins(expected), abs=1e-9)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_probabilities_are_invariant_to_batching_partitioning_and_checkpointing(
    spark, monkeypatch
):
    cases = make_noisy_cases(spark, 3)
    expected = TreeClassifier.fit(cases, SETTINGS).probabilities(cases)
    for name, value in {
        "MIN_TASK_CASES": 300,
        "MAX_PASS_BINS": 700,
        "MERGE_WIDTH": 2,
        "CHECKPOINT_ROUNDS": 1,
    }.items():
        monkeypatch.setattr(class_boosting, name, value)
    with sql_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 128}):
        assert_same_rows(
            TreeClassifier.fit(cases, SETTINGS).probabilities(cases), expected
        )
