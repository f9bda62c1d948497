"""Unbroken stretches of one label in a recording.

Runs are found within chunks of line numbers first, in the order in which the recording clock
leaves the lines. Only the first and last run of each chunk can continue in a neighbouring
one; these few rows per file are merged in a second step. So neither a long file nor a long
episode has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK, _RUN = "_clk_chunk", "_run"


def _same(label: str, window) -> Column:
    """Whether the previous row of the window has the same label (null equals null)."""
    return F.lag(label).over(window).eqNullSafe(F.col(label))


def _merged(table: DataFrame, keys: list[str]) -> DataFrame:
    return table.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.first("label").alias("label"),
        F.sum("lines").alias("lines"))


def runs_in_chunks(lines: DataFrame) -> DataFrame:
    """Runs of equal labels within each chunk: first and last (line_no, recorded_at), label,
    lines, and whether the run touches the chunk's border."""
    in_order = Window.partitionBy("file_id", _CHUNK).orderBy("line_no")
    # In a chunk's first row there is no previous one; lag's null must not pass for a null label.
    begins = (F.row_number().over(in_order) == 1) | ~_same("label", in_order)
    numbered = lines.withColumn("_begins", begins.cast("long")).withColumn(
        _RUN, F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    place = F.struct("line_no", "recorded_at")
    runs = _merged(numbered.select("file_id", _CHUNK, _RUN, "label", place.alias("first"), place.alias("last"),
                                   F.lit(1).cast("long").alias("lines")), ["file_id", _CHUNK, _RUN])
    last_run = F.max(_RUN).over(Window.partitionBy("file_id", _CHUNK))
    return runs.withColumn("at_border", (F.col(_RUN) == 1) | (F.col(_RUN) == last_run))


def join_chunks(runs: DataFrame) -> DataFrame:
    """Merge runs that go on across chunk borders: (file_id, first, last, label, lines).

    ``runs`` is read twice, so it should be a stored table.
    """
    in_file = Window.partitionBy("file_id").orderBy(_CHUNK, _RUN)
    new_chunk = ~F.lag(_CHUNK).over(in_file).eqNullSafe(F.col(_CHUNK))
    goes_on = (F.row_number().over(in_file) > 1) & new_chunk & _same("label", in_file)
    borders = runs.where("at_border").withColumn("_begins", (~goes_on).cast("long")).withColumn(
        "_episode", F.sum("_begins").over(in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    columns = ["file_id", "first", "last", "label", "lines"]
    return runs.where("NOT at_border").select(columns).unionByName(
        _merged(borders, ["file_id", "_episode"]).select(columns))
