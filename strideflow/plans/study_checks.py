"""Jobs around a study: late uploads, model comparison, splits by person, and withdrawals."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import CHANNELS, SELECTED_LABELS
from strideflow.operators.dropouts import dropouts
from strideflow.operators.windows import label_purity
from strideflow.plans import catalog
from strideflow.sources import recordings, tables
from strideflow.sources.study_store import StudyStore
from strideflow.workspace import new_run_dir

log = logging.getLogger(__name__)

#: Data lines that are uploaded together.
CHUNK_LINES = 2000


def file_arrival_lag(spark: SparkSession, data_dir: str, late_after: str = "1 hour") -> DataFrame:
    """Per listed file: its upload chunks, the last arrival, its delay after the file's landing,
    and how many chunks came late. Repeated deliveries are exact copies and change nothing."""
    chunks = tables.read_samples(spark, data_dir) \
        .groupBy("file_id", F.floor((F.col("line_no") - 1) / CHUNK_LINES).alias("chunk")) \
        .agg(F.max("received_at").alias("arrived"))
    files = tables.read_recording_files(spark, data_dir).select("file_id", "landed_at")
    late = F.col("arrived") > F.col("landed_at") + F.expr(f"INTERVAL {late_after}")
    return files.join(chunks, "file_id", "left").groupBy("file_id").agg(
        F.count("chunk").alias("chunks"), F.max("arrived").alias("last_received_at"),
        (F.timestamp_diff("MICROSECOND", F.max("landed_at"), F.max("arrived")) / 1e6).alias("lag_seconds"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_chunks"))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch in which one sensor delivered no values. Window means hide these, as they
    skip missing values. Lines of unreadable files are included."""
    return dropouts(tables.read_samples(spark, data_dir))


def window_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window of 20 lines: how far its lines agree on the activity. The share of windows
    that straddle a change is logged."""
    files = tables.read_recording_files(spark, data_dir)
    lines = recordings.ordered_lines(files, tables.read_samples(spark, data_dir), columns=["label"],
                                     listed_files=files.count())
    path = new_run_dir(spark, "window-purity")
    label_purity(lines).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    mixed, n = windows.agg(F.count_if(F.col("n_labels") > 1), F.count("*")).first()
    log.info("%d of %d windows (%.1f%%) have more than one label", mixed, n, 100 * mixed / max(n, 1))
    return windows


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of listed models: on the windows both scored, which of them is right, and
    McNemar's z for the difference (null if they never differ)."""
    specs = tables.read_model_specs(spark, data_dir).select("model", "model_order")
    scored = tables.read_scored_windows(spark, data_dir).distinct() \
        .where("label IS NOT NULL AND prediction IS NOT NULL") \
        .select("model", "window_id", (F.col("label") == F.col("prediction")).alias("right"))
    a, b = (specs.select(F.col("model").alias(f"model_{x}"), F.col("model_order").alias(f"order_{x}")) for x in "ab")
    pairs = a.join(b, F.col("order_a") < F.col("order_b")).select("model_a", "model_b")
    first, second = (scored.select(F.col("model").alias(f"model_{x}"), "window_id", F.col("right").alias(x)) for x in "ab")
    both = first.join(second, "window_id").groupBy("model_a", "model_b").agg(
        F.count_if(F.col("a") & F.col("b")).alias("both_right"), F.count_if(F.col("a") & ~F.col("b")).alias("only_a_right"),
        F.count_if(~F.col("a") & F.col("b")).alias("only_b_right"), F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong"))
    differ = F.col("only_a_right") + F.col("only_b_right")
    return pairs.join(both, ["model_a", "model_b"], "left").fillna(0) \
        .withColumn("z", F.when(differ > 0, (F.col("only_a_right") - F.col("only_b_right")) / F.sqrt(differ)))


def subject_holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Every labelled window with its side, all windows of a person on one side, so that test
    scores describe unseen people. The split is stored and read back."""
    path = new_run_dir(spark, "subject-split")
    valid = F.col("label").isin(*SELECTED_LABELS)
    for channel in CHANNELS:
        valid &= F.col(channel).isNotNull()
    catalog.window_features_per_subject(spark, data_dir).where(valid) \
        .select("subject_id", "window_no", "label").write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    subjects = windows.select("subject_id").distinct()
    n = subjects.count()
    if n < 2:
        raise ValueError(f"a split by person needs 2 people at least, not {n}")
    test = subjects.orderBy(F.xxhash64("subject_id", F.lit(seed)), "subject_id").limit(math.ceil(test_share * n)) \
        .withColumn("is_test", F.lit(True))
    windows.join(test, "subject_id", "left") \
        .select("subject_id", "window_no", "label", F.when(F.col("is_test"), "test").otherwise("train").alias("split")) \
        .write.parquet(f"{path}/split")
    return spark.read.parquet(f"{path}/split")


def withdraw_subject(spark: SparkSession, data_dir: str, subject_id: int | None = None) -> DataFrame:
    """Store the recordings and their windows, then remove one person from every stored table.

    Without a subject_id it is the person with the most stored lines, the smallest id on a tie.
    Later deliveries of that person are refused.
    """
    contents = {"recording_files": (tables.read_recording_files(spark, data_dir), ["file_id"]),
                "samples": (tables.read_samples(spark, data_dir), ["file_id", "line_no"]),
                "windows": (catalog.window_features_per_subject(spark, data_dir), ["subject_id", "window_no"])}
    store = StudyStore(spark, new_run_dir(spark, "study"), {
        name: (keys, ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)) for name, (df, keys) in contents.items()})
    for name, (df, _) in contents.items():
        store.deliver(name, df)
    if subject_id is None:
        lines = store.tables["samples"].rows().groupBy("subject_id").count()
        subject_id = lines.orderBy(F.desc("count"), "subject_id").first()["subject_id"]
    return spark.createDataFrame(store.withdraw(subject_id), "table_name string, rows_before long, removed long, rows_after long")
