"""Small tables built in the tests, with the stored schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

SAMPLES = ("subject_id long, file_id long, line_no long, timestamp string, back_x double, "
           "back_y double, back_z double, thigh_x double, thigh_y double, thigh_z double, "
           "label int, surplus string, received_at timestamp")
FILES = ("file_id long, subject_id long, file_name string, list_pos long, header array<string>, "
         "n_bytes long, landed_at timestamp")
HEADER = ["timestamp", "back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z", "label"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def files_df(spark, rows):
    """rows: (file_id, subject_id, list_pos, landed) tuples."""
    data = [(f, s, f"{f}.csv", p, HEADER if landed else None, 100 if landed else None,
             T0 if landed else None) for f, s, p, landed in rows]
    return spark.createDataFrame(data, FILES)


def samples_df(spark, rows):
    """rows: (subject_id, file_id, line_no, x, label[, surplus]); x goes to back_x."""
    data = []
    for r in rows:
        s, f, n, x, lab = r[:5]
        surplus = r[5] if len(r) > 5 else None
        data.append((s, f, n, str(n - 1), x, 0.0, 0.0, 0.0, 0.0, 0.0, lab, surplus,
                     T0 + dt.timedelta(seconds=n)))
    return spark.createDataFrame(data, SAMPLES)


def nan():
    return float("nan")


def one_channel(df):
    return df.select(*[c for c in df.columns if c not in ("back_y", "back_z", "thigh_x",
                                                            "thigh_y", "thigh_z")])


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def with_column_order(df, cols):
    return df.select(*[F.col(c) for c in cols])
