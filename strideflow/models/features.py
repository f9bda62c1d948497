"""Feature rows for the classifiers: valid rows, feature vectors, class index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.config import CHANNELS
from strideflow.functions.expressions import all_present


def valid_rows(df: DataFrame, channels: Sequence[str] = CHANNELS,
               label: str = "label") -> DataFrame:
    """Rows with a label and no null or NaN channel; the estimators reject the rest."""
    return df.where(F.col(label).isNotNull() & all_present(channels))


def invalid_rows(df: DataFrame, channels: Sequence[str] = CHANNELS,
                 label: str = "label") -> DataFrame:
    return df.where(~(F.col(label).isNotNull() & all_present(channels)))


def class_labels(valid: DataFrame, label: str = "label") -> list[int]:
    """The distinct labels in ascending numeric order (one value per class)."""
    rows = valid.select(label).distinct().collect()
    return sorted(int(r[0]) for r in rows)


def label_index(labels: Sequence[int], label: str = "label") -> Column:
    """0-based position of the label in the sorted class list, as a double."""
    arr = F.array(*[F.lit(int(v)) for v in labels])
    return (F.array_position(arr, F.col(label)) - 1).cast("double")


def decode_label(labels: Sequence[int], index: Column) -> Column:
    arr = F.array(*[F.lit(int(v)) for v in labels])
    return F.element_at(arr, index.cast("int") + 1).cast("int")


def assemble_features(valid: DataFrame, labels: Sequence[int],
                      channels: Sequence[str] = CHANNELS, key: str = "window_id",
                      label: str = "label") -> DataFrame:
    """(key, features array<double>, label, label_index) per valid row."""
    return valid.select(
        key, F.array(*[F.col(c).cast("double") for c in channels]).alias("features"),
        F.col(label).cast("int").alias("label"),
        label_index(labels, label).cast("int").alias("label_index"))
