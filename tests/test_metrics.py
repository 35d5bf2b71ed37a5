import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col

from aisleseat.operators.metrics import (
    calibration,
    confusion_counts,
    confusion_matrix,
    measure_list,
)
from aisleseat.operators.reports import classification_report
from aisleseat.operators.roc import roc_auc
from tests import brute_force
from tests.support import assert_same_rows


def _make_confusion_counts(spark, pairs):
    return confusion_counts(
        spark.createDataFrame(pairs, "truth int, guess int"), "truth", "guess"
    )


def test_metrics_match_spark_ml(spark):
    rng = random.Random(5)
    pairs = [(float(rng.randrange(4)), float(rng.randrange(1, 5))) for _ in range(200)]
    scored = spark.createDataFrame(pairs, "label double, prediction double")
    metric_rows = measure_list(
        confusion_counts(scored, "label", "prediction")
    ).collect()
    actual = {(row.metric, row.label): row.value for row in metric_rows}
    assert {label for _, label in actual} == {0, 1, 2, 3, None}
    for (metric, label), ml_metric in {
        ("accuracy", None): "accuracy",
        ("weighted_precision", None): "weightedPrecision",
        ("weighted_recall", None): "weightedRecall",
        ("weighted_f1", None): "f1",
        ("weighted_fpr", None): "weightedFalsePositiveRate",
        ("precision", 0): "precisionByLabel",
        ("recall", 1): "recallByLabel",
        ("fpr", 2): "falsePositiveRateByLabel",
        ("f1", 3): "fMeasureByLabel",
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=ml_metric, metricLabel=label or 0
        )
        assert actual[metric, label] == pytest.approx(evaluator.evaluate(scored))


def test_report_shows_nan_false_positive_rate_for_single_true_class(spark):
    matrix = confusion_matrix(
        _make_confusion_counts(spark, [(0, 0), (0, 0), (0, 10), (None, 0)])
    )
    assert [row.line for row in sorted(classification_report(matrix).collect())] == [
        "Confusion Matrix:",
        "2 1",
        "0 0",
        "Accuracy = 0.666667",
        "Precision(0) : 1.000000",
        "Recall(0) : 0.666667",
        "FPR(0): NaN",
        "F1-Score(0): 0.800000",
        "Weighted precision: 1.000000",
        "Weighted recall: 0.666667",
        "Weighted F1 score: 0.800000",
        "Weighted false positive rate: NaN",
    ]


def test_roc_auc_is_exact_across_score_ranges_and_ties(spark, as_if_large):
    rng = random.Random(8)
    groups = {
        "tied": [
            (rng.choice([0.0, -0.0, 0.5, 1.0]), rng.random() < 0.4) for _ in range(300)
        ],
        "smooth": [(rng.gauss(n % 2, 1), n % 2 == 1) for n in range(900)],
        "one kind": [(0.3, True), (0.4, True)],
        None: [(0.9, True), (0.6, False), (0.6, True), (0.3, True), (0.1, False)],
    }
    df = spark.createDataFrame(
        [(group, *row) for group, scored in groups.items() for row in scored],
        "group string, score double, hit boolean",
    )
    auc_rows = (
        roc_auc(df, col("score"), col("hit"), ["group"])
        .select("group", "auc")
        .collect()
    )
    expected = {name: brute_force.auc(scored) for name, scored in groups.items()}
    assert dict(auc_rows) == pytest.approx(expected)
    assert dict(auc_rows)[None] == 0.75


def test_calibration_accumulates_from_highest_confidence_band(spark):
    rows = [(1.0, 0, 0), (0.8, 0, 0), (0.75, 0, 1), (0.3, 0, 1)]
    scored = spark.createDataFrame(rows, "probability double, label int, predicted int")
    expected = [(0.75, 3, 0.85, 2 / 3, 0.75, 2 / 3), (0.25, 1, 0.3, 0.0, 1.0, 0.5)]
    assert_same_rows(calibration(scored, bands=4).collect(), expected)


def test_confusion_matrix_rejects_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr("aisleseat.operators.metrics.MAX_MATRIX_CLASSES", 5)
    scored = spark.range(3).selectExpr("id AS truth", "id + 3 AS guess")
    with pytest.raises(ValueError, match="at most 5 classes"):
        confusion_matrix(confusion_counts(scored, "truth", "guess"))
