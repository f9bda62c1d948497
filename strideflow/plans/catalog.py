"""Ready-made jobs over a data folder, one per question the library answers.

Each function takes a SparkSession and a folder holding the stored tables
(``recording_files``, ``samples``, ``feature_windows``, ``scored_windows``,
``model_specs`` as Parquet) and returns a DataFrame. Jobs that store outputs
write them into a fresh folder below the session's shared folder.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import SELECTED_LABELS, WINDOW_SIZE
from strideflow.functions.metrics import Evaluation
from strideflow.models import classifiers as clf
from strideflow.models.features import assemble_features as assemble
from strideflow.models.features import class_labels, invalid_rows, valid_rows
from strideflow.models.store import load_models, save_model
from strideflow.operators import profile, sampling
from strideflow.operators.windows import (filter_labels as keep_labels, window_features as
                                          cut_windows, window_features_per_group)
from strideflow.plans import runner, stages
from strideflow.sources import recordings as rec
from strideflow.sources import tables as tb
from strideflow.sources.feature_table import (read_feature_csv, write_feature_csv,
                                              write_json_records)
from strideflow.workspace import new_run_dir

log = logging.getLogger(__name__)


def _recordings(spark: SparkSession, data_dir: str):
    files = tb.read_recording_files(spark, data_dir)
    samples = tb.read_samples(spark, data_dir)
    return files, samples, files.count()


def _windows(spark, data_dir, size=WINDOW_SIZE, count_files=False) -> DataFrame:
    files, samples, listed = _recordings(spark, data_dir)
    lines = rec.ordered_lines(files, samples, listed_files=listed,
                              first_flag="first_of_file" if count_files else None)
    return cut_windows(lines, size=size, count_files=count_files)


def _subject_windows(spark, data_dir, size=WINDOW_SIZE) -> DataFrame:
    files, samples, listed = _recordings(spark, data_dir)
    lines = rec.ordered_lines(files, samples, listed_files=listed, partition_by=("subject_id",))
    return window_features_per_group(lines, ["subject_id"], size=size)


def _features(spark, data_dir) -> DataFrame:
    return tb.read_feature_windows(spark, data_dir)


def _evaluation(spark, data_dir, with_specs=False) -> Evaluation:
    specs = tb.read_model_specs(spark, data_dir) if with_specs else None
    return Evaluation(tb.read_scored_windows(spark, data_dir), specs)


# Recordings

def _quarantine(spark: SparkSession, skipped: DataFrame) -> str:
    """Write the list of skipped files into a new folder and log how many there are."""
    path = f"{new_run_dir(spark, 'quarantine')}/skipped_files"
    write_json_records(skipped, path)
    n = spark.read.schema(SKIPPED_SCHEMA).json(path).count()
    log.info("%d listed recording files skipped; list at %s", n, path)
    return path


SKIPPED_SCHEMA = ("file_id long, file_name string, list_pos long, reason string, "
                  "first_bad_line long, bad_lines long")


def scan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sample lines of the loadable recording files."""
    samples = tb.read_samples(spark, data_dir)
    checked = rec.CheckedFiles(tb.read_recording_files(spark, data_dir), samples)
    checked.require_loaded()
    _quarantine(spark, checked.skipped())
    return rec.scan_recordings(checked, samples)


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list, written as JSON records and read back."""
    checked = rec.CheckedFiles(tb.read_recording_files(spark, data_dir), tb.read_samples(spark, data_dir))
    return spark.read.schema(SKIPPED_SCHEMA).json(_quarantine(spark, checked.skipped()))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.header_check(tb.read_recording_files(spark, data_dir))


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    files, samples, _ = _recordings(spark, data_dir)
    return rec.file_line_counts(files, samples)


def sample_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    files, samples, listed = _recordings(spark, data_dir)
    lines = rec.ordered_lines(files, samples, listed_files=listed, columns=())
    return lines.select("file_id", "line_no", "ordinal")


# Windows

def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windows(spark, data_dir, count_files=True)


def window_features_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return _subject_windows(spark, data_dir)


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_labels(_windows(spark, data_dir), SELECTED_LABELS)


def subject_label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.subject_label_windows(_subject_windows(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each preprocessing step, from one stored window table."""
    samples = tb.read_samples(spark, data_dir)
    checked = rec.CheckedFiles(tb.read_recording_files(spark, data_dir), samples)
    folder = new_run_dir(spark, "stage_counts")
    stages.windows_with_rows(checked, samples, WINDOW_SIZE).write.parquet(f"{folder}/windows")
    stored = spark.read.parquet(f"{folder}/windows")
    sizes = stored.agg(F.sum("rows").alias("lines"),
                       F.sum((F.col("rows") == WINDOW_SIZE).cast("long")).alias("w")).first()
    complete = stored.where(F.col("rows") == WINDOW_SIZE)
    per_label = {r["label"]: r["n"] for r in keep_labels(complete).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    k = len(per_label)
    m = min(per_label.values()) if per_label else 0
    rows = [("files_listed", checked.listed), ("files_loaded", checked.loaded_count),
            ("lines", int(sizes["lines"] or 0)), ("windows", int(sizes["w"] or 0)),
            ("filtered", sum(per_label.values())), ("balanced", k * m)]
    split = profile.split_sizes(k * m, k, m)
    if split is not None:
        rows += [("train", split[0]), ("test", split[1])]
    return profile.count_rows(spark, rows)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    files, samples, listed = _recordings(spark, data_dir)
    lines = rec.ordered_lines(files, samples, listed_files=listed)
    windows = cut_windows(lines)
    return profile.class_distribution(lines, windows)


# Feature table and sampling

def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature_windows as headed CSV into a new folder and read it back."""
    path = f"{new_run_dir(spark, 'feature_table')}/features"
    write_feature_csv(_features(spark, data_dir), path)
    return read_feature_csv(spark, path)


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample(_features(spark, data_dir)).select("window_id", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(_features(spark, data_dir)).select("window_id", "label")
    path = f"{new_run_dir(spark, 'split')}/split"
    sampling.stratified_split(valid).write.parquet(path)
    return spark.read.parquet(path)


def approx_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.approx_undersample(_features(spark, data_dir)).select("window_id", "label")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(_features(spark, data_dir)).select("window_id", "label")
    return sampling.approx_stratified_split(valid)


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_labels(valid_rows(_features(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    log.info("%d feature rows left out for a null label or a null or NaN channel",
             invalid_rows(features).count())
    valid = valid_rows(features)
    return assemble(valid, class_labels(valid))


def count_left_out(spark: SparkSession, data_dir: str) -> int:
    """Feature rows left out of training for a null label or channel."""
    return invalid_rows(_features(spark, data_dir)).count()


# Metrics over the scored-window log

def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).accuracy()


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).class_report()


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).report_averages()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).confusion_matrix()


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).confusion_matrix_wide()


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, with_specs=True).model_comparison()


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, with_specs=True).best_model()


def misclassified_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir).misclassified()


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, with_specs=True).run_metrics()


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per model and return the records read back."""
    report = _evaluation(spark, data_dir).evaluation_report()
    path = f"{new_run_dir(spark, 'evaluation_report')}/evaluation_report"
    report.coalesce(1).write.json(path)
    return spark.read.schema(report.schema).json(path)


# Models

def _train_test(spark, data_dir):
    features = _features(spark, data_dir)
    valid = valid_rows(features)
    split = sampling.stratified_split(valid.select("window_id", "label"))
    path = f"{new_run_dir(spark, 'split')}/split"
    split.write.parquet(path)
    return stages.split_sides(spark, features, path)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = clf.fit_random_forest(train, class_labels(train), n_rows=train.count())
    return clf.predict(model, test).select("window_id", "label", "prediction")


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(_features(spark, data_dir))
    labels = class_labels(valid)
    model = clf.fit_logistic_regression(valid, labels)
    rows = clf.logistic_coefficients(model, labels)
    return spark.createDataFrame(
        [(r["label"], r["coefficients"], r["intercept"]) for r in rows],
        "label int, coefficients array<double>, intercept double")


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(_features(spark, data_dir))
    model = clf.svm_stage(clf.fit_linear_svm(valid))
    return spark.createDataFrame(
        [(r["label_a"], r["label_b"], r["weights"], r["intercept"], r["objective"])
         for r in model.pair_table()],
        "label_a int, label_b int, weights array<double>, intercept double, objective double")


def svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = clf.fit_linear_svm(train, calibrate=True, probability="probabilities")
    return clf.predict(model, test).select("window_id", "label", "prediction", "probabilities")


def _fit_all(spark, data_dir):
    specs = tb.read_model_specs(spark, data_dir)
    train, test = _train_test(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = train.count()
        labels = class_labels(train)
        names = stages.model_names(specs)
        models = {name: clf.fit_named(name, train, labels, n_rows=n) for name in names}
    finally:
        train.unpersist()
    return models, test


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every model, stored one model after the other."""
    models, test = _fit_all(spark, data_dir)
    folder = new_run_dir(spark, "predict")
    out = None
    for name, model in models.items():
        part = stages.stored_predictions(name, model, test, folder)
        out = part if out is None else out.unionByName(part)
    return out


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models, test = _fit_all(spark, data_dir)
    specs = tb.read_model_specs(spark, data_dir)
    folder = new_run_dir(spark, "models")
    root = f"{folder}/models"
    stored = {}
    for name, model in models.items():
        try:
            save_model(spark, model, root, name)
            stored[name] = True
        except Exception:  # reported as not stored
            stored[name] = False
    names = stages.model_names(specs)
    loaded, _ = load_models(spark, root, names)
    rows = []
    for name in names:
        same = None
        if name in loaded and name in models:
            a, b = (stages.stored_predictions(name, by_name[name], test, f"{folder}/{kind}")
                    .select("window_id", F.col("prediction").alias(column))
                    for kind, by_name, column in (("fitted", models, "a"), ("loaded", loaded, "b")))
            diff = a.join(b.hint("merge"), "window_id", "full").where(
                ~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
            same = diff == 0
        rows.append((name, stored.get(name, False), name in loaded, same))
    return spark.createDataFrame(
        rows, "model string, stored boolean, loaded boolean, same_predictions boolean")


# Stages

def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "train")
    res = stages.train(spark, _features(spark, data_dir), tb.read_model_specs(spark, data_dir),
                       folder)
    return spark.read.schema("model string, accuracy double, model_path string, "
                             "train_rows long, test_rows long").json(
        f"{folder}/training_summary")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    specs = tb.read_model_specs(spark, data_dir)
    folder = new_run_dir(spark, "evaluate")
    trained = stages.train(spark, features, specs, f"{folder}/train")
    res = stages.evaluate(spark, features, specs, trained.split_path, trained.models_dir,
                          f"{folder}/evaluate")
    return res.summary


def preprocess_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    files, samples, _ = _recordings(spark, data_dir)
    folder = new_run_dir(spark, "preprocess")
    res = stages.preprocess(spark, files, samples, folder)
    return read_feature_csv(spark, res.features_path)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    files, samples, _ = _recordings(spark, data_dir)
    specs = tb.read_model_specs(spark, data_dir)
    _, outputs = runner.run_stages(spark, files, samples, specs, new_run_dir(spark, "run"))
    return runner.evaluation_summary(spark, outputs)


def rerun_changed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped before evaluation, then restarted: only evaluation runs again."""
    files, samples, _ = _recordings(spark, data_dir)
    specs = tb.read_model_specs(spark, data_dir)
    root = new_run_dir(spark, "run")
    runner.run_stages(spark, files, samples, specs, root, stages=("preprocess", "train"))
    actions, _ = runner.run_stages(spark, files, samples, specs, root)
    return spark.createDataFrame(actions, "stage string, action string")


# Arriving data

def upsert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arrival date's sample rows into a new keyed sample table."""
    from strideflow.streaming.incremental import upsert_by_date
    from strideflow.streaming.store import KeyedTable
    samples = tb.read_samples(spark, data_dir)
    folder = new_run_dir(spark, "samples")
    table = KeyedTable(spark, f"{folder}/samples", ["file_id", "line_no"])
    return upsert_by_date(spark, samples, table, staging=f"{folder}/arrivals")


def incremental_window_features(spark: SparkSession, data_dir: str,
                                batches: int = 3) -> DataFrame:
    """Build the window table in list_pos batches, each extending the stored one."""
    from strideflow.streaming.incremental import IncrementalWindows, list_pos_bounds
    files, samples, _ = _recordings(spark, data_dir)
    inc = IncrementalWindows(spark, new_run_dir(spark, "incremental_windows"))
    for low, high in list_pos_bounds(files, batches):
        inc.apply(files, samples, low, high)
    return inc.table()
