"""Per-file windows maintained from a stream of sample lines.

Window ``w`` of a file holds its lines ``20w+1 .. 20w+20``, so a window is
known from its own lines and never waits for other files. The stream is grouped by file
and stretch of lines. Spark keeps, per group, the lines of windows that are not complete yet
and a mark for every complete one, so repeats and late copies change nothing. A window is
sent on when its last line arrives, and each micro-batch's windows are merged into the stored
tables. Files seen with a surplus field are recorded, and their windows are withheld when the
window table is read.

The state lives in the stream's checkpoint. A batch that is replayed after a restart starts
from the same state as its first attempt, and the keyed merges add nothing twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from strideflow.config import CHANNELS, WINDOW_SIZE
from strideflow.functions.expressions import all_present
from strideflow.models.classifiers import predict
from strideflow.streaming.store import KeyedTable

WINDOW_SCHEMA = ("file_id bigint, window_no bigint, back_x double, back_y double, "
                 "back_z double, thigh_x double, thigh_y double, thigh_z double, label int")
PREDICTION_SCHEMA = "file_id bigint, window_no bigint, label int, prediction int"
#: Windows of a file whose state is kept together.
STRETCH = 5000
_LINE = ["line_no", *CHANNELS, "label"]


def majority(labels: np.ndarray) -> float:
    """The most frequent label that is not missing, the smallest on a tie."""
    values, counts = np.unique(labels[~np.isnan(labels)], return_counts=True)
    return values[counts.argmax()] if len(values) else np.nan


def complete_windows(size: int):
    """The state function: takes a group's new lines, returns the windows that they complete.

    A row without window_no says that the file has a malformed line.
    """
    def run(key, batches, state):
        file_id, stretch = int(key[0]), int(key[1])
        first = stretch * STRETCH
        done, waiting = np.zeros(STRETCH, bool), np.zeros((0, len(_LINE)))
        if state.exists:
            marks, kept = state.get
            done = np.frombuffer(marks, bool).copy()
            waiting = np.frombuffer(kept, float).reshape(-1, len(_LINE))
        parts, malformed = [waiting], False
        for lines in batches:
            parts.append(lines[_LINE].to_numpy(float, na_value=np.nan))
            malformed |= bool(lines["surplus"].notna().any())
        lines = np.concatenate(parts)
        lines = lines[np.unique(lines[:, 0], return_index=True)[1]]
        window = (lines[:, 0].astype(np.int64) - 1) // size - first
        new = ~done[window]
        lines, window = lines[new], window[new]
        full = np.bincount(window, minlength=STRETCH) == size
        complete = lines[full[window]].reshape(-1, size, len(_LINE))
        done |= full
        state.update((done.tobytes(), lines[~full[window]].tobytes()))

        values = complete[:, :, 1:-1]
        known = (~np.isnan(values)).sum(axis=1)
        means = np.where(known > 0, np.nansum(values, axis=1) / np.maximum(known, 1), np.nan)
        out = pd.DataFrame(means, columns=list(CHANNELS))
        out["label"] = [majority(labels) for labels in complete[:, :, -1]]
        out.insert(0, "window_no", np.flatnonzero(full) + first)
        if malformed:
            out = pd.concat([out, pd.DataFrame({"window_no": [None]})], ignore_index=True)
        out.insert(0, "file_id", file_id)
        yield out.astype({"window_no": "Int64", "label": "Int32"})

    return run


def completed(stream: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """The stream of windows completed by a stream of sample lines."""
    stretch = F.floor((F.col("line_no") - 1) / F.lit(size * STRETCH)).cast("long").alias("stretch")
    lines = stream.select("file_id", stretch, *_LINE, "surplus")
    return lines.groupBy("file_id", "stretch").applyInPandasWithState(
        complete_windows(size), WINDOW_SCHEMA, "done binary, waiting binary", "append", GroupStateTimeout.NoTimeout)


class WindowTables:
    """The stored tables behind the stream: bad files, windows, predictions."""

    def __init__(self, spark: SparkSession, root: str):
        self.bad = KeyedTable(spark, f"{root}/bad_files", ["file_id"])
        self.windows = KeyedTable(spark, f"{root}/windows", ["file_id", "window_no"])
        self.predictions = KeyedTable(spark, f"{root}/predictions", ["file_id", "window_no"])

    def merge(self, found: DataFrame, model: PipelineModel | None = None) -> None:
        """Store one micro-batch of complete windows, and predictions if there is a model."""
        found = found.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.bad.merge(found.where("window_no IS NULL").select("file_id"))
            windows = found.where("window_no IS NOT NULL")
            self.windows.merge(windows)
            if model is not None:
                self.predictions.merge(predict(model, windows.where(all_present(CHANNELS)))
                                       .select("file_id", "window_no", "label", "prediction"))
        finally:
            found.unpersist()

    def _visible(self, df: DataFrame, files: DataFrame) -> DataFrame:
        landed = files.where(F.col("landed_at").isNotNull()).select("file_id")
        out = df.join(landed, "file_id", "left_semi")
        bad = self.bad.read()
        if bad is not None:
            out = out.join(bad.select("file_id"), "file_id", "left_anti")
        return out

    def window_table(self, files: DataFrame) -> DataFrame:
        """Complete windows of files that arrived and were never found malformed."""
        return self._visible(self.windows.rows(WINDOW_SCHEMA), files).select(
            "file_id", "window_no", *CHANNELS, "label")

    def prediction_table(self, files: DataFrame) -> DataFrame:
        return self._visible(self.predictions.rows(PREDICTION_SCHEMA), files).select(
            "file_id", "window_no", "label", "prediction")


def start(stream: DataFrame, tables: WindowTables, checkpoint: str, *,
          model_path: str | None = None, available_now: bool = True):
    """Start the stream into ``tables``; with a model path, score complete windows.

    The model is loaded once, when the query starts.
    """
    model = PipelineModel.load(model_path) if model_path else None

    def each(batch: DataFrame, batch_id: int) -> None:
        tables.merge(batch, model)

    writer = completed(stream).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Stream sample rows into a keyed table, each key written once."""

    def each(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
