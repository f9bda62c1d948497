"""The three stages: preprocess, train and evaluate.

Each stage reads its inputs, writes every output into its own folder and
returns small summaries. Stages share only stored tables: the feature table
(headed CSV), the train/test split (Parquet), the models and the reports.
Writing the windows and the split cuts the lineage, so a lost executor costs a
recomputation of one stage's last step, not of the whole run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow import config
from strideflow.functions.metrics import Evaluation
from strideflow.models.classifiers import fit_named, predict
from strideflow.models.features import class_labels, invalid_rows, valid_rows
from strideflow.models.store import load_models, save_model
from strideflow.operators import profile
from strideflow.operators.sampling import stratified_split, undersample
from strideflow.operators.windows import aggregate_windows, filter_labels, window_index
from strideflow.sources import recordings as rec
from strideflow.sources.feature_table import (read_feature_csv, write_feature_csv,
                                              write_json_records)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Params:
    """Parameters of a run; the defaults are the activity-recognition settings."""

    window_size: int = config.WINDOW_SIZE
    selected_labels: tuple[int, ...] = config.SELECTED_LABELS
    undersampling: bool = config.UNDERSAMPLE
    undersampling_seed: int = config.UNDERSAMPLE_SEED
    test_size: float = config.TEST_SIZE
    split_seed: int = config.SPLIT_SEED
    models: dict = field(default_factory=lambda: {
        "random_forest": {"trees": config.FOREST_TREES, "seed": config.FOREST_SEED},
        "logistic_regression": {"C": config.LOGISTIC_C, "max_iter": config.LOGISTIC_MAX_ITER},
        "svm": {"C": config.SVM_C, "kernel": "linear"}})

    def as_dict(self) -> dict:
        d = asdict(self)
        d["selected_labels"] = list(self.selected_labels)
        return d


@dataclass
class PreprocessResult:
    features_path: str
    windows_path: str
    counts: dict
    class_counts: list
    metrics_path: str


def windows_with_rows(files: rec.CheckedFiles, samples: DataFrame, size: int) -> DataFrame:
    """Complete and partial windows with the number of their lines, in all and by label."""
    keyed = rec.ordered_lines(files, samples).withColumn("window_id", window_index("ordinal", size))
    return aggregate_windows(keyed, ["window_id"], size=size, keep_partial=True, label_lines=True)


def _by_label(df: DataFrame) -> list[tuple[int | None, int]]:
    """(label, sum of n) pairs, one per class."""
    return [(r["label"], int(r["n"])) for r in df.groupBy("label").agg(F.sum("n").alias("n")).orderBy("label").collect()]


def preprocess(spark: SparkSession, files: DataFrame, samples: DataFrame, out_dir: str,
               params: Params = Params()) -> PreprocessResult:
    """Load the good files, cut windows, keep the selected labels, balance, write."""
    checked = rec.CheckedFiles(files, samples)
    loaded = checked.require_loaded()
    write_json_records(checked.skipped(), f"{out_dir}/skipped_files")

    # All windows with their line counts, written once: later steps read this.
    windows_with_rows(checked, samples, params.window_size).write.parquet(f"{out_dir}/windows")
    stored = spark.read.parquet(f"{out_dir}/windows")
    windows = stored.where(F.col("rows") == params.window_size).drop("rows", "label_lines")
    filtered = filter_labels(windows, params.selected_labels)
    balanced = undersample(filtered, seed=params.undersampling_seed,
                           enabled=params.undersampling)
    write_feature_csv(balanced, f"{out_dir}/features")

    features = read_feature_csv(spark, f"{out_dir}/features")
    one = F.lit(1).alias("n")
    per_stage = {"lines": _by_label(stored.select(F.inline("label_lines"))),
                 "windows": _by_label(windows.select("label", one))}
    per_stage["filtered"] = [(k, n) for k, n in per_stage["windows"] if k in params.selected_labels]
    per_stage["balanced"] = _by_label(features.select("label", one))
    counts = {"files_listed": checked.listed, "files_loaded": loaded,
              **{stage: sum(n for _, n in rows) for stage, rows in per_stage.items()}}
    class_rows = [(stage, k, n) for stage, rows in per_stage.items() for k, n in rows]
    metrics = [("data_preprocessing", "raw_data_size", float(counts["lines"])),
               ("data_preprocessing", "processed_data_size", float(counts["balanced"]))]
    metrics += [("data_preprocessing", f"class_{lab}_count", float(n)) for lab, n in per_stage["balanced"]]
    write_json_records(profile.count_rows(spark, list(counts.items())), f"{out_dir}/stage_counts")
    write_json_records(spark.createDataFrame(class_rows, "stage string, label int, n long"),
                       f"{out_dir}/class_counts")
    write_json_records(spark.createDataFrame(metrics, "run string, metric string, value double"),
                       f"{out_dir}/run_metrics")
    return PreprocessResult(f"{out_dir}/features", f"{out_dir}/windows", counts, class_rows, f"{out_dir}/run_metrics")


@dataclass
class TrainResult:
    summary: list
    split_path: str
    models_dir: str
    failures: dict
    left_out: int
    metrics_path: str


class AllModelsFailed(RuntimeError):
    """No model of the list could be fitted or loaded."""


def split_table(spark: SparkSession, features: DataFrame, out_dir: str,
                params: Params = Params()) -> tuple[str, int]:
    """Write the train/test split of the valid rows; return its path and rows left out."""
    left_out = invalid_rows(features).count()
    valid = valid_rows(features)
    split = stratified_split(valid.select("window_id", "label"), test_size=params.test_size,
                             seed=params.split_seed)
    split.write.parquet(f"{out_dir}/split")
    return f"{out_dir}/split", left_out


def split_sides(spark: SparkSession, features: DataFrame, split_path: str):
    split = spark.read.parquet(split_path).select("window_id", "split")
    # Both sides grow with the windows: a merge join keeps them out of the driver's memory.
    rows = valid_rows(features).join(split.hint("merge"), "window_id")
    return rows.where(F.col("split") == "train").drop("split"), \
        rows.where(F.col("split") == "test").drop("split")


def model_names(specs: DataFrame) -> list[str]:
    """Listed models in list order (one row per model)."""
    return [r["model"] for r in specs.orderBy("model_order").select("model").collect()]


def for_each_model(spark: SparkSession, names: Sequence[str], work: Callable[[str], Any]) -> tuple[dict, dict]:
    """Run ``work`` on several models at a time, so that the short jobs of one fill the gaps of
    another; (results by name, reason by name for those that failed), in the order of the names."""
    def attempt(name: str) -> tuple[Any, str | None]:
        try:
            return work(name), None
        except Exception as exc:  # one failed model does not stop the others
            log.warning("model %s failed: %s", name, exc)
            return None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(config.PARALLEL_FITS) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(attempt), name) for name in names]
        ended = dict(zip(names, [run.result() for run in runs]))
    return ({name: result for name, (result, reason) in ended.items() if reason is None},
            {name: reason for name, (_, reason) in ended.items() if reason is not None})


def stored_predictions(name: str, model, test_rows: DataFrame, out_dir: str) -> DataFrame:
    """Score the test side with one model and store the result, so that a model that cannot
    score fails here and not with the others."""
    path = f"{out_dir}/predictions/{name}"
    predict(model, test_rows).select(F.lit(name).alias("model"), "window_id", "label", "prediction") \
        .write.parquet(path)
    return test_rows.sparkSession.read.parquet(path)


def train(spark: SparkSession, features: DataFrame, specs: DataFrame, out_dir: str,
          params: Params = Params()) -> TrainResult:
    """Split, fit every listed model on the train side, store it, summarise."""
    # The split, the training side and the test side all read the features.
    features = features.select("window_id", *config.CHANNELS, "label").persist(StorageLevel.MEMORY_AND_DISK)
    kept = [features]
    models_dir = f"{out_dir}/models"
    try:
        split_path, left_out = split_table(spark, features, out_dir, params)
        train_rows, test_rows = (side.persist(StorageLevel.MEMORY_AND_DISK)
                                 for side in split_sides(spark, features, split_path))
        kept += [train_rows, test_rows]
        n_train, n_test = train_rows.count(), test_rows.count()
        labels = class_labels(train_rows)

        def fit_and_score(name: str) -> tuple[str, DataFrame]:
            model = fit_named(name, train_rows, labels, n_rows=n_train, settings=params.models.get(name))
            return save_model(spark, model, models_dir, name), stored_predictions(name, model, test_rows, out_dir)

        done, failures = for_each_model(spark, model_names(specs), fit_and_score)
    finally:
        for df in kept:
            df.unpersist()
    if not done:
        raise AllModelsFailed(f"every model failed: {failures}")
    paths = {name: path for name, (path, _) in done.items()}
    evaluation = Evaluation(reduce(DataFrame.unionByName, [df for _, df in done.values()]), specs)
    evaluation.store_counts(f"{out_dir}/confusion_counts")
    acc = {r["model"]: r["accuracy"] for r in evaluation.accuracy().collect()}
    summary = [(name, float(acc.get(name, float("nan"))), paths[name], n_train, n_test)
               for name in paths]
    table = spark.createDataFrame(
        summary, "model string, accuracy double, model_path string, train_rows long, "
                 "test_rows long")
    write_json_records(table, f"{out_dir}/training_summary")
    sizes = spark.createDataFrame([(f"training_{name}", "train_size", float(n_train)) for name in paths],
                                  "run string, metric string, value double")
    write_json_records(evaluation.run_metrics().unionByName(sizes), f"{out_dir}/run_metrics")
    counts = [("left_out", left_out), ("train_rows", n_train), ("test_rows", n_test)]
    write_json_records(profile.count_rows(spark, counts), f"{out_dir}/row_counts")
    return TrainResult(summary, split_path, models_dir, failures, left_out, f"{out_dir}/run_metrics")


@dataclass
class EvaluateResult:
    summary: DataFrame
    report_path: str
    failures: dict


def evaluate(spark: SparkSession, features: DataFrame, specs: DataFrame, split_path: str,
             models_dir: str, out_dir: str) -> EvaluateResult:
    """Score the stored test side with every loadable stored model and report."""
    names = model_names(specs)
    models, failures = load_models(spark, models_dir, names)
    if not models:
        raise AllModelsFailed(f"no stored model could be loaded: {failures}")
    _, test_rows = split_sides(spark, features, split_path)
    test_rows = test_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored, unscored = for_each_model(spark, [n for n in names if n in models], lambda name: stored_predictions(
            name, models[name], test_rows, out_dir))
    finally:
        test_rows.unpersist()
    failures |= unscored
    if not scored:
        raise AllModelsFailed(f"no stored model could score: {failures}")
    ev = Evaluation(reduce(DataFrame.unionByName, scored.values()), specs)
    ev.store_counts(f"{out_dir}/confusion_counts")
    write_json_records(ev.evaluation_report(), f"{out_dir}/evaluation_report")
    write_json_records(ev.run_metrics(), f"{out_dir}/run_metrics")
    summary = ev.summary()
    write_json_records(summary, f"{out_dir}/evaluation_summary")
    return EvaluateResult(spark.read.json(f"{out_dir}/evaluation_summary",
                                          schema=SUMMARY_SCHEMA),
                          f"{out_dir}/evaluation_report", failures)


SUMMARY_SCHEMA = ("model string, accuracy double, macro_f1 double, weighted_f1 double, "
                  "test_rows long, best boolean")
