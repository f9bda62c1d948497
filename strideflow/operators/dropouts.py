"""Stretches of a recording in which a sensor delivered no values.

Runs are found within chunks of line numbers first. Only runs that touch a chunk's border can
go on in the next one; these few per file are merged in a second step, so a sensor that is
silent through a long file does not put that file into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.config import CHANNELS
from strideflow.functions.expressions import is_missing

SENSORS = ("back", "thigh")
CHUNK_LINES = 1 << 20


def _silent(sensor: str) -> Column:
    """Whether all channels of the sensor are null or NaN."""
    return reduce(and_, [is_missing(c) for c in CHANNELS if c.startswith(f"{sensor}_")])


def dropouts(samples: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per file, sensor and longest run of consecutive lines without a value:
    first_line, last_line and lines. Repeated lines count once; a missing line ends a run."""
    silent = samples.select(
        "file_id", "line_no", F.floor(F.col("line_no") / chunk_lines).alias("_chunk"),
        F.explode(F.array_compact(F.array(*[F.when(_silent(s), F.lit(s)) for s in SENSORS]))).alias("sensor"))
    in_chunk = Window.partitionBy("file_id", "sensor", "_chunk").orderBy("line_no")
    runs = silent.withColumn("_run", F.col("line_no") - F.dense_rank().over(in_chunk)) \
        .groupBy("file_id", "sensor", "_chunk", "_run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))

    at_border = (F.col("first_line") % chunk_lines == 0) | ((F.col("last_line") + 1) % chunk_lines == 0)
    keys = ["file_id", "sensor", "_part"]
    in_part = Window.partitionBy(*keys).orderBy("first_line")
    begins = ~(F.lag("last_line").over(in_part) + 1).eqNullSafe(F.col("first_line"))
    return runs.withColumn("_part", F.when(~at_border, F.col("_chunk"))) \
        .withColumn("_begins", begins.cast("long")) \
        .withColumn("_run", F.sum("_begins").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(*keys, "_run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")) \
        .select("file_id", "sensor", "first_line", "last_line", (F.col("last_line") - F.col("first_line") + 1).alias("lines"))
