"""Models that fail alone, fits that ignore how their input is dealt out, and odd files."""

import random

import pytest
from pyspark.sql import functions as F

from strideflow.models.classifiers import fit_random_forest, predict
from strideflow.operators.windows import aggregate_windows
from strideflow.plans import runner, stages
from strideflow.sources.tables import read_model_specs
from strideflow.workspace import new_run_dir

CHANNELS = ("back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z")


@pytest.fixture(scope="module")
def features(spark):
    draw = random.Random(1)
    rows = [(i, *[draw.gauss(i % 3, 1.0) for _ in CHANNELS], (1, 6, 7)[i % 3]) for i in range(600)]
    return spark.createDataFrame(rows, "window_id long, " + ", ".join(f"{c} double" for c in CHANNELS) + ", label int")


def test_forest_does_not_depend_on_partitioning(spark, features):
    got = []
    for parts in (1, 7):
        model = fit_random_forest(features.repartition(parts), [1, 6, 7], trees=8, n_rows=600)
        got.append({r.window_id: r.prediction for r in predict(model, features).collect()})
    assert got[0] == got[1]


def test_window_step_is_a_hash_aggregate(spark, features):
    windows = aggregate_windows(features.withColumn("window", F.floor(F.col("window_id") / 20)), ["window"])
    assert "SortAggregate" not in windows._jdf.queryExecution().executedPlan().toString()


def test_a_model_that_cannot_score_is_left_out_and_tried_again(spark, features, sf0001, monkeypatch):
    specs = read_model_specs(spark, sf0001).where("model <> 'svm'")
    out = new_run_dir(spark, "isolation")
    whole = stages.predict

    def failing(model, rows, *args):
        if len(model.stages) == 3 and "RandomForest" in type(model.stages[1]).__name__:
            raise RuntimeError("cannot score")
        return whole(model, rows, *args)

    monkeypatch.setattr(stages, "predict", failing)
    trained = stages.train(spark, features, specs, f"{out}/train")
    assert [row[0] for row in trained.summary] == ["logistic_regression"] and set(trained.failures) == {"random_forest"}
    metrics = {(r.run, r.metric): r.value for r in spark.read.json(f"{out}/train/run_metrics").collect()}
    assert metrics["training_logistic_regression", "train_size"] == 420
    evaluated = stages.evaluate(spark, features, specs, trained.split_path, trained.models_dir, f"{out}/evaluate")
    assert [r.model for r in evaluated.summary.collect()] == ["logistic_regression"]
    assert set(evaluated.failures) == {"random_forest"}
    assert runner._digest("x", []) != runner._digest("x", ["random_forest"])
