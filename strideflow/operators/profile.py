"""Row counts and class counts along the preprocessing steps."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideflow.config import SELECTED_LABELS, TEST_SIZE


def count_rows(spark: SparkSession, counts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(s, int(n)) for s, n in counts], "stage string, n long")


def class_distribution(lines: DataFrame, windows: DataFrame,
                       labels: Sequence[int] = SELECTED_LABELS) -> DataFrame:
    """(stage, label, n) for lines, windows, filtered and balanced windows."""
    by_line = lines.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "stage", F.lit("lines"))
    by_window = windows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "stage", F.lit("windows"))
    filtered = by_window.where(F.col("label").isin(list(labels))).withColumn(
        "stage", F.lit("filtered"))
    # The filtered table has one row per selected label.
    smallest = F.min("n").over(Window.partitionBy())
    balanced = filtered.select("label", smallest.alias("n"), F.lit("balanced").alias("stage"))
    out = by_line.unionByName(by_window).unionByName(filtered).unionByName(balanced)
    return out.where(F.col("n") > 0).select("stage", F.col("label").cast("int"),
                                            F.col("n").cast("long"))


def split_sizes(balanced: int, k: int, smallest: int,
                test_size: float = TEST_SIZE) -> tuple[int, int] | None:
    """(train, test) of a stratified split, or None when it cannot be made."""
    if k == 0 or smallest < 2:
        return None
    test = math.ceil(test_size * balanced)
    train = balanced - test
    if test < k or train < k:
        return None
    return train, test


def distinct_labels(valid: DataFrame, label: str = "label") -> DataFrame:
    """(label, label_index, n): labels in ascending numeric order, 0-based."""
    counts = valid.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class.
    order = Window.orderBy(label)
    return counts.select(F.col(label).cast("int").alias("label"),
                         (F.row_number().over(order) - 1).cast("int").alias("label_index"),
                         F.col("n").cast("long"))


def subject_label_windows(windows: DataFrame) -> DataFrame:
    """(subject_id, label, windows, share) from per-subject windows."""
    counts = windows.groupBy("subject_id", "label").agg(F.count(F.lit(1)).alias("windows"))
    total = F.sum("windows").over(Window.partitionBy("subject_id"))
    return counts.select("subject_id", F.col("label").cast("int"),
                         F.col("windows").cast("long"),
                         (F.col("windows") / total).alias("share"))
