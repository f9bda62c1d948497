"""Jobs by the time at which lines were recorded: windows of equal time, episodes, days.

The clock blocks of the loggers give every line a time that is comparable across files.
Line counts alone would ignore pauses of the logger and the time between recordings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import CHANNELS, LINE_MICROS
from strideflow.operators.clock import micros_since_epoch, time_of_micros, with_recorded_at
from strideflow.operators.episodes import join_chunks, runs_in_chunks
from strideflow.operators.windows import aggregate_windows
from strideflow.sources import recordings, tables
from strideflow.workspace import new_run_dir


def timed_lines(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """Distinct lines of the loaded files with ``recorded_at``."""
    files, samples = tables.read_recording_files(spark, data_dir), tables.read_samples(spark, data_dir)
    lines = recordings.loaded_lines(files, samples, columns=columns, listed_files=files.count())
    return with_recorded_at(lines.drop("list_pos"), tables.read_clock_blocks(spark, data_dir), n_rows=samples.count())


def time_window_features(spark: SparkSession, data_dir: str, seconds: float = 0.4) -> DataFrame:
    """Per person and window of equal time: channel means and majority label.

    Windows start at whole multiples of their length. One that lacks lines, because the
    logger paused or the recording began or ended in it, is left out.
    """
    micros = round(seconds * 1_000_000)
    lines = timed_lines(spark, data_dir, [*CHANNELS, "label"]).withColumn(
        "_window", F.floor(micros_since_epoch("recorded_at") / micros).cast("long"))
    windows = aggregate_windows(lines, ["subject_id", "_window"], keep_partial=True)
    return windows.where(F.col("rows") >= -(-micros // LINE_MICROS)).select(
        "subject_id", time_of_micros(F.col("_window") * micros).alias("window_start"), F.col("rows").alias("n_lines"),
        *CHANNELS, "label")


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stretch of one activity in each recording, with its start and duration."""
    path = f"{new_run_dir(spark, 'episodes')}/runs"
    runs_in_chunks(timed_lines(spark, data_dir, ["label"])).write.parquet(path)
    span = F.timestamp_diff("MICROSECOND", F.col("first.recorded_at"), F.col("last.recorded_at"))
    return join_chunks(spark.read.parquet(path)).select(
        "file_id", F.col("first.line_no").alias("first_line"), F.col("last.line_no").alias("last_line"), "label", "lines",
        F.col("first.recorded_at").alias("started_at"), ((span + LINE_MICROS) / 1e6).alias("seconds"))


def daily_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per person, calendar day and activity; late uploads count on the day of recording."""
    counts = timed_lines(spark, data_dir, ["label"]) \
        .groupBy("subject_id", F.col("recorded_at").cast("date").alias("day"), "label").agg(F.count("*").alias("lines"))
    names = tables.read_label_codes(spark, data_dir)
    return counts.join(names, "label", "left").select(
        "subject_id", "day", "label", "activity", (F.col("lines") * LINE_MICROS / 1e6).alias("seconds"))
