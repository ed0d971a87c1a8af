"""Metrics on a hand-made confusion matrix: TP 3, FN 1, FP 2, TN 4."""

import pytest

from reelscore.operators import evaluation as ev


@pytest.fixture()
def preds(spark):
    rows = [("m", 1, 1)] * 3 + [("m", 1, 0)] + [("m", 0, 1)] * 2 + [("m", 0, 0)] * 4
    return spark.createDataFrame(rows, "model string, label int, prediction int")


def test_class_one_metrics(preds):
    m = ev.metrics(preds).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.7, 0.6, 0.75, 2 / 3))


def test_report_has_per_class_and_averages(preds):
    rows = {r.row_label: r for r in ev.classification_report(preds).collect()}
    assert rows["Not Liked"].f1 == pytest.approx(0.727273, abs=1e-6)
    assert rows["weighted avg"].f1 == pytest.approx(0.703030, abs=1e-6)
    assert rows["accuracy"].precision is None and rows["accuracy"].support == 10


def test_confusion_keeps_zero_cells(spark):
    preds = spark.createDataFrame([("m", 1, 1)], "model string, label int, prediction int")
    cells = {(r.actual, r.predicted): r.n for r in ev.confusion_counts(preds).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_zero_denominators_score_zero(spark):
    preds = spark.createDataFrame([("m", 0, 0)], "model string, label int, prediction int")
    m = ev.metrics(preds).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_best_model_first_listed_wins_tie(spark):
    comp = spark.createDataFrame([("b", 2, 0.5), ("a", 1, 0.5)], "model string, position int, f1 double")
    assert ev.best_model(comp).first().model == "a"
