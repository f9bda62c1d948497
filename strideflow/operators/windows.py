"""Count windows: fixed blocks of consecutive lines, reduced to one feature row.

Window ``w`` holds positions ``size*w .. size*w + size - 1`` of an ordinal, so
windows are defined by row count, not by time. A window is kept only when
complete. Each channel mean skips null (and NaN, already turned to null) and
is null if nothing remains; the label is the most frequent non-null label of
the window, the smallest on a tie.

Both reductions are hash aggregates with map-side partial aggregation: first
per (window, label), giving the label counts and channel partial sums, then per
window. The rows of a window share an ordering block, so the partial step
already cuts the data that crosses the network by about ``size`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.config import CHANNELS, SELECTED_LABELS, WINDOW_SIZE


def window_index(ordinal: str, size: int) -> Column:
    return F.floor(F.col(ordinal) / F.lit(size)).cast("long")


def majority_label(label: str, count: str) -> Column:
    """Most frequent label over (label, count) rows; the smallest wins a tie."""
    # One long orders by count and then by label, which keeps the step a hash aggregate.
    return F.max_by(F.col(label), F.col(count) * (1 << 32) - F.col(label).cast("long"))


def aggregate_windows(df: DataFrame, keys: Sequence[str], *, size: int = WINDOW_SIZE,
                      channels: Sequence[str] = CHANNELS, label: str = "label",
                      extra_sums: Sequence[str] = (), keep_partial: bool = False,
                      label_lines: bool = False) -> DataFrame:
    """Reduce rows that carry window ``keys`` to one row per complete window.

    Channel values must already be null where missing. ``extra_sums`` are
    integer columns summed per window (returned under the same names). With
    ``keep_partial`` incomplete windows stay, and ``rows`` counts each window's
    lines. With ``label_lines`` a column of that name holds (label, n) for every
    label in the window, so that lines can be counted by label from the windows.
    """
    keys = list(keys)
    per_label = df.groupBy(*keys, label).agg(
        F.count(F.lit(1)).alias("_w_n"),
        *[F.sum(c).alias(f"_w_s_{c}") for c in channels],
        *[F.count(c).alias(f"_w_k_{c}") for c in channels],
        *[F.sum(c).alias(f"_w_x_{c}") for c in extra_sums])
    per_window = per_label.groupBy(*keys).agg(
        F.sum("_w_n").alias("_w_rows"),
        *[F.try_divide(F.sum(f"_w_s_{c}"), F.sum(f"_w_k_{c}")).alias(c) for c in channels],
        majority_label(label, "_w_n").alias(label),
        *[F.sum(f"_w_x_{c}").alias(c) for c in extra_sums],
        *([F.collect_list(F.struct(label, F.col("_w_n").alias("n"))).alias("label_lines")] if label_lines else []))
    if keep_partial:
        return per_window.withColumnRenamed("_w_rows", "rows")
    return per_window.where(F.col("_w_rows") == size).drop("_w_rows")


def window_features(lines: DataFrame, *, size: int = WINDOW_SIZE, ordinal: str = "ordinal",
                    channels: Sequence[str] = CHANNELS, label: str = "label",
                    count_files: bool = False, first_of_file: str = "first_of_file",
                    window_col: str = "window_id") -> DataFrame:
    """Windows over one global ordinal; windows may span files and subjects.

    With ``count_files`` the lines must carry ``first_of_file`` and the result
    has ``n_files``: one for the window's first line, plus one for every file
    that starts later inside the window (files are contiguous in the order).
    """
    keyed = lines.withColumn(window_col, window_index(ordinal, size))
    extra = []
    if count_files:
        starts = F.when(F.col(first_of_file) & (F.col(ordinal) % size != 0), 1).otherwise(0)
        keyed = keyed.withColumn("_w_file_starts", starts)
        extra = ["_w_file_starts"]
    out = aggregate_windows(keyed, [window_col], size=size, channels=channels, label=label,
                            extra_sums=extra)
    cols = [window_col, *channels, label]
    if count_files:
        out = out.withColumn("n_files", (F.col("_w_file_starts") + 1).cast("int"))
        cols.append("n_files")
    return out.select(*cols)


def window_features_per_group(lines: DataFrame, group: Sequence[str], *,
                              size: int = WINDOW_SIZE, ordinal: str = "ordinal",
                              channels: Sequence[str] = CHANNELS, label: str = "label",
                              window_col: str = "window_no") -> DataFrame:
    """Windows cut within each group's own ordinal, such as per subject."""
    keyed = lines.withColumn(window_col, window_index(ordinal, size))
    out = aggregate_windows(keyed, [*group, window_col], size=size, channels=channels,
                            label=label)
    return out.select(*group, window_col, *channels, label)


def label_purity(lines: DataFrame, *, size: int = WINDOW_SIZE, ordinal: str = "ordinal",
                 label: str = "label") -> DataFrame:
    """Per complete window: its majority label, that label's share of the lines (0 without
    any label) and how many labels the window has. Lines without a label count in the share."""
    per_label = lines.groupBy(window_index(ordinal, size).alias("window_id"), label).agg(
        F.count(F.lit(1)).alias("_w_n"))
    labelled = F.when(F.col(label).isNotNull(), F.col("_w_n"))
    return per_label.groupBy("window_id").agg(
        F.sum("_w_n").alias("_w_rows"), majority_label(label, "_w_n").alias(label),
        (F.coalesce(F.max(labelled), F.lit(0)) / size).alias("purity"),
        F.count(label).cast("int").alias("n_labels")).where(F.col("_w_rows") == size).drop("_w_rows")


def filter_labels(windows: DataFrame, labels: Sequence[int] = SELECTED_LABELS,
                  label: str = "label") -> DataFrame:
    """Keep windows whose majority label is selected; null labels are dropped."""
    return windows.where(F.col(label).isin(list(labels)))
