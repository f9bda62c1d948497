"""Stages run in order, stop at the first failure and rerun only what changed."""

import dataclasses
import threading

import pytest
from pyspark.sql import functions as F

from strideflow.functions.metrics import Evaluation
from strideflow.plans import runner
from strideflow.plans.stages import Params, for_each_model
from strideflow.sources import tables as tb
from strideflow.workspace import new_run_dir


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return (tb.read_recording_files(spark, sf0001), tb.read_samples(spark, sf0001),
            tb.read_model_specs(spark, sf0001))


def test_a_failed_stage_stops_the_run_and_is_not_recorded(spark, inputs):
    files, samples, specs = inputs
    absent = files.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    root = new_run_dir(spark, "runner-fail")
    with pytest.raises(runner.StageFailed) as err:
        runner.run_stages(spark, absent, samples, specs, root)
    assert err.value.stage == "preprocess"
    assert runner.latest_manifest(spark, root, "preprocess") is None
    assert runner.latest_manifest(spark, root, "train") is None


def test_changed_model_parameters_rerun_train_and_evaluate(spark, inputs):
    files, samples, specs = inputs
    root = new_run_dir(spark, "runner-change")
    lr_only = specs.where(F.col("model") == "logistic_regression")
    first, out1 = runner.run_stages(spark, files, samples, lr_only, root)
    assert first == [("preprocess", "ran"), ("train", "ran"), ("evaluate", "ran")]
    again, _ = runner.run_stages(spark, files, samples, lr_only, root)
    assert again == [("preprocess", "skipped"), ("train", "skipped"), ("evaluate", "skipped")]
    base = Params()
    models = dict(base.models)
    models["logistic_regression"] = {"C": 0.5, "max_iter": 1000}
    changed, out2 = runner.run_stages(spark, files, samples, lr_only, root,
                                      dataclasses.replace(base, models=models))
    assert changed == [("preprocess", "skipped"), ("train", "ran"), ("evaluate", "ran")]
    summary = runner.evaluation_summary(spark, out2).collect()
    assert [r["model"] for r in summary] == ["logistic_regression"] and summary[0]["best"]


def test_models_are_worked_on_side_by_side_and_a_failed_one_is_reported(spark):
    both = threading.Barrier(2, timeout=60)

    def work(name):
        both.wait()  # breaks unless the other one runs as well
        return 1 // (name != "b")

    done, failures = for_each_model(spark, ["b", "a"], work)
    assert done == {"a": 1} and list(failures) == ["b"] and "ZeroDivisionError" in failures["b"]


def test_metric_tables_read_stored_counts_and_not_the_predictions(spark, tmp_path):
    spark.createDataFrame([("a", 1, 6, 6), ("a", 2, 7, 6), ("a", 2, 7, 6)], "model string, window_id long, label int, prediction int") \
        .write.parquet(f"{tmp_path}/predictions")
    evaluation = Evaluation(spark.read.parquet(f"{tmp_path}/predictions"))
    evaluation.store_counts(f"{tmp_path}/counts")
    read = evaluation.class_report().inputFiles()
    assert read and all("/counts/" in f for f in read)
    assert [tuple(r) for r in evaluation.accuracy().collect()] == [("a", 1, 2, 0.5)]
