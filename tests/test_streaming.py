"""Keyed merges, daily upserts, incremental windows and streamed windows."""

import math

from strideflow.operators.windows import window_features
from strideflow.streaming import windows as sw
from strideflow.workspace import new_run_dir


def close_rows(a, b, key):
    left = {tuple(r[k] for k in key): r for r in a.collect()}
    right = {tuple(r[k] for k in key): r for r in b.collect()}
    assert left.keys() == right.keys()
    for k, row in left.items():
        for c in row.asDict():
            x, y = row[c], right[k][c]
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12,
                                                                 abs_tol=1e-15), (k, c)
            else:
                assert x == y, (k, c)


def test_repeated_and_late_lines_complete_each_window_once(spark):
    """Lines made up for the test: two windows of one file, in pieces, with repeats and late copies."""
    folder = new_run_dir(spark, "pieces-test")
    tables = sw.WindowTables(spark, f"{folder}/tables")
    files = spark.createDataFrame([(7, "2024-01-01")], "file_id long, landed_at string")

    def arrive(numbers, surplus=None):
        """Land lines and run the stream from its checkpoint; the windows so far."""
        spark.createDataFrame([(7, n, 1.0, 1.0, None, 1.0, 1.0, float(n), None if n < 15 else 6, surplus) for n in numbers],
                              "file_id long, line_no long, back_x double, back_y double, back_z double, "
                              "thigh_x double, thigh_y double, thigh_z double, label int, surplus string") \
            .write.mode("append").parquet(f"{folder}/landing")
        stream = spark.readStream.schema(spark.read.parquet(f"{folder}/landing").schema).parquet(f"{folder}/landing")
        sw.run_to_end(sw.start(stream, tables, f"{folder}/checkpoint"))
        return {r["window_no"]: (r["thigh_z"], r["back_z"], r["label"]) for r in tables.window_table(files).collect()}

    assert arrive(range(1, 16)) == {}
    assert arrive([*range(10, 31), *range(10, 31)]) == {0: (10.5, None, 6)}
    assert arrive([*range(1, 21), 3, 40]) == {0: (10.5, None, 6)}   # copies of a complete window
    assert arrive(range(31, 40)) == {0: (10.5, None, 6), 1: (30.5, None, 6)}
    assert tables.windows.rows().count() == 2
    assert arrive([41], surplus="x") == {}      # the file turns out to be malformed
