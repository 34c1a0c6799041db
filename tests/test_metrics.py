import pytest

from mailsift.operators import metrics


def report(spark, labels, preds):
    df = spark.createDataFrame(list(zip(labels, preds)), "label int, prediction int")
    return {r["row_name"]: r for r in metrics.classification_report(df).collect()}


def test_report_golden(spark):
    r = report(spark, [0, 0, 0, 1, 1], [0, 1, 1, 1, 1])
    assert r["0"]["precision"] == pytest.approx(1) and r["0"]["recall"] == pytest.approx(1 / 3)
    assert r["0"]["f1"] == pytest.approx(0.5) and r["0"]["support"] == 3
    assert r["1"]["precision"] == pytest.approx(0.5) and r["1"]["f1"] == pytest.approx(2 / 3)
    assert r["macro avg"]["precision"] == pytest.approx(0.75) and r["macro avg"]["f1"] == pytest.approx(0.583333, abs=1e-6)
    assert r["weighted avg"]["precision"] == pytest.approx(0.8) and r["weighted avg"]["f1"] == pytest.approx(0.566667, abs=1e-6)
    assert all(row["accuracy"] == pytest.approx(0.6) for row in r.values())


def test_report_zero_denominators(spark):
    r = report(spark, [0, 0, 1], [0, 0, 0])
    assert (r["1"]["precision"], r["1"]["recall"], r["1"]["f1"]) == (0.0, 0.0, 0.0)


def test_agreement(spark):
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1], [1, 0, 0, 0, 0])), "label int, cluster int")
    row = metrics.agreement(df).first()
    assert row["raw"] == pytest.approx(0.4) and row["aligned"] == pytest.approx(0.6) and row["n"] == 5
