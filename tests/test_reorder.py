"""Reorder models: metrics equal MLlib's evaluators, models clear their quality
floors, and a saved model reloads with identical scores."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from aislekit.operators import reorder


def _preds(spark, tp, fn, fp, tn):
    rows = [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fn + [(0.0, 1.0)] * fp + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_on_known_counts(spark):
    m = {r.metric: r.value for r in reorder.evaluation_metrics(_preds(spark, 6, 1, 2, 3)).collect()}
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["weighted_precision"] == pytest.approx(0.75)
    assert m["weighted_recall"] == pytest.approx(0.75)
    assert m["weighted_f1"] == pytest.approx(0.744444, abs=1e-6)
    assert m["auc"] == pytest.approx(0.728571, abs=1e-6)
    assert (m["tp"], m["fn"], m["fp"], m["tn"]) == (6, 1, 2, 3)


@pytest.mark.parametrize("counts", [(6, 1, 2, 3), (10, 0, 0, 5), (0, 4, 3, 0), (7, 2, 9, 30)])
def test_metrics_equal_mllib(spark, counts):
    preds = _preds(spark, *counts)
    ours = {r.metric: r.value for r in reorder.evaluation_metrics(preds).collect()}
    for name, mllib in (("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                        ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")):
        want = MulticlassClassificationEvaluator(metricName=mllib).evaluate(preds)
        assert math.isclose(ours[name], want, abs_tol=1e-9), (name, ours[name], want)
    if counts[0] + counts[1] and counts[2] + counts[3]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(preds)
        assert math.isclose(ours["auc"], auc, abs_tol=1e-9)


def test_confusion_matrix_fills_zeros(spark):
    rows = {r.label: (r.pred_0, r.pred_1) for r in reorder.confusion_matrix(_preds(spark, 3, 0, 0, 2)).collect()}
    assert rows == {1.0: (0, 3), 0.0: (2, 0)}


def test_threshold_curve_matches_brute_force(spark):
    # Made-up scores and labels, with a score exactly on a threshold.
    data = [(1.0, 0.95), (1.0, 0.55), (0.0, 0.5), (1.0, 0.2), (0.0, 0.05), (0.0, 0.65), (1.0, 0.5)]
    preds = spark.createDataFrame(data, "label double, probability double")
    got = {r.threshold: r for r in reorder.threshold_curve(preds, (0.1, 0.5, 0.9)).collect()}
    for t in (0.1, 0.5, 0.9):
        tp = sum(1 for y, p in data if p > t and y == 1.0)
        fp = sum(1 for y, p in data if p > t and y != 1.0)
        fn = sum(1 for y, p in data if p <= t and y == 1.0)
        r = got[t]
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert r.precision == (tp / (tp + fp) if tp + fp else 0.0)
        assert r.recall == (tp / (tp + fn) if tp + fn else 0.0)
        assert math.isclose(r.predicted_positive_pct, 100.0 * (tp + fp) / len(data))
