"""When each line of a recording was taken, from the start times of the logger's blocks.

A line belongs to the last clock block that starts at or before it, and lies a fixed step
per line behind that block's start. This is an as-of join. Lines and blocks are put into one
table and shuffled once by file and chunk of line numbers; within a chunk, sorted by line,
the last block start is carried forward. A file with a large share of all lines spreads over
as many tasks as it has chunks.

A block may reach into later chunks. One row per chunk and file tells which block is running
where a chunk begins, and that block enters the chunk as a row at its first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.config import CLOCK_CHUNK, LINE_MICROS, ORDINAL_TASK_ROWS

_CHUNK, _IS_LINE, _BLOCK = "_clk_chunk", "_clk_is_line", "_clk_block"


def chunk_of(line: str, size: int) -> Column:
    return F.floor(F.col(line) / F.lit(size)).cast("long")


def blocks_by_chunk(lines: DataFrame, blocks: DataFrame, chunk_lines: int) -> DataFrame:
    """The blocks within each chunk and the one running at its start, as (file_id, chunk,
    line_no, block). Only chunks and blocks are sorted here, not lines."""
    own = blocks.select("file_id", chunk_of("first_line", chunk_lines).alias(_CHUNK), F.col("first_line").alias("line_no"),
                        F.struct("first_line", "started_at").alias(_BLOCK))
    last = own.groupBy("file_id", _CHUNK).agg(F.max(_BLOCK).alias(_BLOCK))
    chunks = lines.select("file_id", chunk_of("line_no", chunk_lines).alias(_CHUNK)).distinct() \
        .join(last, ["file_id", _CHUNK], "full")
    before = Window.partitionBy("file_id").orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    running = chunks.select("file_id", _CHUNK, (F.col(_CHUNK) * chunk_lines).alias("line_no"),
                            F.last(_BLOCK, ignorenulls=True).over(before).alias(_BLOCK))
    return own.unionByName(running.where(F.col(_BLOCK).isNotNull()))


def with_recorded_at(lines: DataFrame, blocks: DataFrame, *, name: str = "recorded_at",
                     line_micros: int = LINE_MICROS, chunk_lines: int = CLOCK_CHUNK,
                     n_rows: int | None = None) -> DataFrame:
    """Distinct lines with the time at which each was recorded, in ``name``.

    ``lines`` needs file_id and line_no, ``blocks`` file_id, first_line and started_at.
    Repeated lines and blocks count once. Lines without a block are left out. The rows
    come out sorted by file_id, chunk and line_no within their tasks, chunk being kept as
    ``_clk_chunk`` for steps that go on in the same order. Given ``n_rows``, about how many
    lines there are, the number of tasks grows with them, so that the memory of a task does not.
    """
    events = lines.withColumns({_CHUNK: chunk_of("line_no", chunk_lines), _IS_LINE: F.lit(True)}).unionByName(
        blocks_by_chunk(lines, blocks, chunk_lines).withColumn(_IS_LINE, F.lit(False)), allowMissingColumns=True)
    if n_rows is not None:
        tasks = max(lines.sparkSession.sparkContext.defaultParallelism, n_rows // ORDINAL_TASK_ROWS + 1)
        events = events.repartition(tasks, "file_id", _CHUNK)
    in_order = Window.partitionBy("file_id", _CHUNK).orderBy("line_no", _IS_LINE, F.col(_BLOCK).asc_nulls_last())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumns({
        _BLOCK: F.last(_BLOCK, ignorenulls=True).over(so_far),
        "_clk_repeat": F.coalesce(F.lag(F.when(F.col(_IS_LINE), F.col("line_no"))).over(in_order) == F.col("line_no"), F.lit(False))})
    found = carried.where(F.col(_IS_LINE) & F.col(_BLOCK).isNotNull() & ~F.col("_clk_repeat"))
    offset = (F.col("line_no") - F.col(f"{_BLOCK}.first_line")) * line_micros
    return found.withColumn(name, F.timestamp_add("MICROSECOND", offset, F.col(f"{_BLOCK}.started_at"))) \
        .drop(_IS_LINE, _BLOCK, "_clk_repeat")


def micros_since_epoch(time: str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the same clock, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def time_of_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
