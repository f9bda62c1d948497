"""Readers for the stored tables, with the columns each job relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import CHANNELS

SAMPLE_COLUMNS = ("subject_id", "file_id", "line_no", "timestamp", *CHANNELS,
                  "label", "surplus", "received_at")
FILE_COLUMNS = ("file_id", "subject_id", "file_name", "list_pos", "header",
                "n_bytes", "landed_at")
FEATURE_COLUMNS = ("window_id", *CHANNELS, "label")
SCORED_COLUMNS = ("model", "window_id", "label", "prediction", "scored_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines, bound by column name to the fixed sample schema."""
    df = read_table(spark, data_dir, "samples")
    return df.select(
        F.col("subject_id").cast("long"), F.col("file_id").cast("long"),
        F.col("line_no").cast("long"), F.col("timestamp").cast("string"),
        *[F.col(c).cast("double") for c in CHANNELS],
        F.col("label").cast("int"), F.col("surplus").cast("string"),
        F.col("received_at"))


def read_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "recording_files")
    return df.select(
        F.col("file_id").cast("long"), F.col("subject_id").cast("long"),
        F.col("file_name").cast("string"), F.col("list_pos").cast("long"),
        F.col("header").cast("array<string>"), F.col("n_bytes").cast("long"),
        F.col("landed_at"))


def read_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "feature_windows")
    return df.select(F.col("window_id").cast("long"),
                     *[F.col(c).cast("double") for c in CHANNELS],
                     F.col("label").cast("int"))


def read_scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "scored_windows")
    return df.select(F.col("model").cast("string"), F.col("window_id").cast("long"),
                     F.col("label").cast("int"), F.col("prediction").cast("int"),
                     F.col("scored_at"))


def read_model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "model_specs")
    return df.select(F.col("model").cast("string"), F.col("model_order").cast("int"),
                     F.col("family").cast("string"))


def read_clock_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "clock_blocks")
    return df.select(F.col("file_id").cast("long"), F.col("first_line").cast("long"), F.col("started_at"))


def read_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "label_codes")
    return df.select(F.col("label").cast("int"), F.col("activity").cast("string"))
