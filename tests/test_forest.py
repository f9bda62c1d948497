"""The forest: whole trees, first splits over many tasks, and storage."""

import numpy as np
import pytest

from strideflow.models import classifiers as clf


@pytest.fixture(scope="module")
def cells(spark):
    """Two classes that a line through two features parts; the third feature is constant."""
    rows = spark.range(1024).selectExpr("double(id % 32) a", "double(id div 32) b", "0D c")
    return rows.selectExpr("*", "double(a + b > 31) _label_index", "3L n")


def test_the_forest_takes_every_row(spark, monkeypatch):
    """Rows beyond the sample that gives the bins still count."""
    monkeypatch.setattr(clf, "BIN_ROWS", 500)
    rows = spark.range(4000).selectExpr("id window_id", "double(id % 40) x", "int(id % 40 >= 20) label")
    model = clf.fit_random_forest(rows, [0, 1], channels=["x"], trees=3)
    packs = spark.read.parquet(model.stages[1].subtrees.inputFiles()[0].rsplit("/", 2)[0] + "/rows")
    assert sum(np.frombuffer(r["n"], np.int64).sum() for r in packs.collect()) == 4000
    assert clf.predict(model, rows).where("prediction <> label").count() <= 100
