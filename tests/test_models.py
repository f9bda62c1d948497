"""Classifiers: optimality against brute-force solvers, accuracy floors, storage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideflow.config import CHANNELS
from strideflow.models import classifiers as clf
from strideflow.models.features import class_labels, valid_rows
from strideflow.operators.sampling import stratified_split
from strideflow.plans import stages
from strideflow.sources import tables as tb


def smo(X, y, C=1.0, tol=1e-9, max_iter=200000):
    """Dual solve of 0.5|w|^2 + C sum hinge with a free intercept (maximal violating pair)."""
    n = len(y)
    a = np.zeros(n)
    Q = (y[:, None] * y[None, :]) * (X @ X.T)
    G = -np.ones(n)
    for _ in range(max_iter):
        up = ((y > 0) & (a < C)) | ((y < 0) & (a > 0))
        lo = ((y > 0) & (a > 0)) | ((y < 0) & (a < C))
        v = -y * G
        i = np.where(up)[0][np.argmax(v[up])]
        j = np.where(lo)[0][np.argmin(v[lo])]
        if v[i] - v[j] < tol:
            break
        quad = max(Q[i, i] + Q[j, j] - 2 * y[i] * y[j] * Q[i, j], 1e-12)
        s = y[i] * a[i] + y[j] * a[j]
        ai = np.clip(a[i] + y[i] * (v[i] - v[j]) / quad, 0, C)
        aj = (s - y[i] * ai) * y[j]
        if aj < 0 or aj > C:
            aj = np.clip(aj, 0, C)
            ai = (s - y[j] * aj) * y[i]
        G += Q[:, i] * (ai - a[i]) + Q[:, j] * (aj - a[j])
        a[i], a[j] = ai, aj
    w = (a * y) @ X
    f = X @ w
    cands = y - f
    hinge = [np.maximum(0, 1 - y * (f + b)).sum() for b in cands]
    return w, 0.5 * w @ w + C * min(hinge)


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return valid_rows(tb.read_feature_windows(spark, sf001)).cache()


@pytest.fixture(scope="module")
def sides(spark, valid):
    split = stratified_split(valid.select("window_id", "label"))
    joined = valid.join(split.select("window_id", "split"), "window_id").cache()
    return (joined.where(F.col("split") == "train").drop("split"),
            joined.where(F.col("split") == "test").drop("split"))


def accuracy(df):
    return df.where(F.col("prediction") == F.col("label")).count() / df.count()


def test_logistic_regression_is_at_the_optimum(valid):
    labels = class_labels(valid)
    model = clf.fit_logistic_regression(valid, labels)
    rows = clf.logistic_coefficients(model, labels)
    W = np.array([r["coefficients"] for r in rows])
    b = np.array([r["intercept"] for r in rows])
    pdf = valid.toPandas()
    X = pdf[list(CHANNELS)].to_numpy()
    Y = np.eye(len(labels))[[labels.index(v) for v in pdf["label"]]]
    Z = X @ W.T + b
    P = np.exp(Z - Z.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    grad_w = W + (P - Y).T @ X
    grad_b = (P - Y).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 * max(1.0, np.abs(W).max())
    assert np.abs(grad_b).max() < 1e-3
    assert np.allclose(W.sum(axis=0), 0, atol=1e-8) and abs(b.sum()) < 1e-9


def test_svm_pairs_match_brute_force(valid):
    model = clf.svm_stage(clf.fit_linear_svm(valid))
    pdf = valid.toPandas()
    for row in model.pair_table():
        sub = pdf[pdf["label"].isin([row["label_a"], row["label_b"]])]
        X = sub[list(CHANNELS)].to_numpy()
        y = np.where(sub["label"] == row["label_a"], 1.0, -1.0)
        w, obj = smo(X, y)
        got = np.array(row["weights"])
        assert np.linalg.norm(got - w) <= 1e-2 * np.linalg.norm(w)
        assert abs(row["objective"] - obj) <= 1e-2 * obj


def test_accuracy_floors_and_label_codes(sides):
    train, test = sides
    labels = class_labels(train)
    n = train.count()
    for name in ("random_forest", "logistic_regression", "svm"):
        model = clf.fit_named(name, train, labels, n_rows=n)
        if name == "random_forest":     # no tree is cut off at Spark's greatest depth
            assert max(tree.depth for tree in model.stages[1].trees) < 30
        scored = clf.predict(model, test)
        assert {r[0] for r in scored.select("prediction").distinct().collect()} <= set(labels)
        assert accuracy(scored) >= 0.85, name


def test_svm_probabilities_are_a_distribution(sides):
    train, test = sides
    model = clf.fit_linear_svm(train, calibrate=True, probability="p")
    out = clf.predict(model, test).toPandas()
    P = np.stack(out["p"].to_numpy())
    assert P.shape[1] == 3
    assert ((P >= 0) & (P <= 1)).all() and np.abs(P.sum(axis=1) - 1).max() < 1e-9
    idx = {1: 0, 6: 1, 7: 2}
    nll = -np.mean(np.log(P[np.arange(len(P)), out["label"].map(idx)]))
    assert nll <= 0.6


def test_train_stage_skips_a_failed_model(spark, sf001):
    from strideflow.workspace import new_run_dir
    features = tb.read_feature_windows(spark, sf001)
    specs = spark.createDataFrame([("logistic_regression", 0, "linear"),
                                   ("no_such_model", 1, "none")],
                                  "model string, model_order int, family string")
    res = stages.train(spark, features, specs, new_run_dir(spark, "train-test"))
    assert [r[0] for r in res.summary] == ["logistic_regression"]
    assert "no_such_model" in res.failures
    assert res.left_out == 5          # 4 rows with a NaN channel, 1 with a null label


def test_bounded_rows_do_not_depend_on_partitioning(spark):
    rows = spark.range(20_000).selectExpr("id AS window_id", "cast(id % 3 AS int) AS label")
    few = {r["window_id"] for r in clf.bounded_rows(rows.repartition(3), 20_000, 4000).collect()}
    assert few == {r["window_id"] for r in clf.bounded_rows(rows.repartition(7), 20_000, 4000).collect()}
    assert 3700 < len(few) < 4300


def test_scoring_does_not_gather_rows_in_the_driver(sides):
    train, test = sides
    for name in ("random_forest", "svm"):
        model = clf.fit_named(name, train, class_labels(train))
        plan = clf.predict(model, test.select("window_id", *CHANNELS, "label"))._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join Inner, (" in line]
        assert len(joins) == (name == "random_forest") and all("strategy=merge" in line for line in joins)


def test_saving_models_leaves_no_rows_cached(spark, sf001):
    from strideflow.plans import catalog
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    rows = catalog.save_and_load_models(spark, sf001).collect()
    assert len(rows) == 3 and all(r["stored"] and r["loaded"] and r["same_predictions"] for r in rows)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before
