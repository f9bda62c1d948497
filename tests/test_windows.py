"""Count windows and the ordinal on small inputs with known answers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from builders import files_df, nan, samples_df
from strideflow.operators.ordering import with_ordinal
from strideflow.operators.windows import (filter_labels, label_purity, window_features,
                                          window_features_per_group)
from strideflow.sources import recordings as rec


def two_files(spark):
    files = files_df(spark, [(10, 1, 0, True), (20, 2, 1, True)])
    a = [(1, 10, i + 1, float(x), lab) for i, (x, lab) in
         enumerate(zip([1, 2, 3, 4, 5, 6], [7, 7, 1, 1, 6, 6]))]
    b = [(2, 20, i + 1, x, lab) for i, (x, lab) in
         enumerate(zip([7.0, nan(), 9.0, 10.0, 11.0, 12.0, 13.0], [6, 2, 2, 2, 2, 1, 7]))]
    return files, samples_df(spark, a + b)


def test_windows_span_files_skip_nan_and_break_ties_low(spark):
    files, samples = two_files(spark)
    lines = rec.ordered_lines(files, samples, first_flag="first_of_file")
    got = window_features(lines, size=4, channels=["back_x"], count_files=True)
    rows = {r["window_id"]: r for r in got.collect()}
    assert sorted(rows) == [0, 1, 2]            # the partial last window is dropped
    assert rows[0]["back_x"] == 2.5 and rows[0]["label"] == 1      # tie 7/1 -> 1
    assert rows[1]["back_x"] == 6.0 and rows[1]["label"] == 6      # NaN skipped
    assert rows[1]["n_files"] == 2 and rows[0]["n_files"] == 1
    assert rows[2]["back_x"] == 10.5 and rows[2]["label"] == 2
    kept = filter_labels(got, [1, 6, 7]).select("window_id").collect()
    assert sorted(r[0] for r in kept) == [0, 1]


def test_label_purity_counts_unlabelled_lines(spark):
    labels = [7, 7, 1, 1] + [6, 6, 6, None] + [None] * 4 + [2, 2, 2, 2] + [1]
    lines = spark.createDataFrame(list(enumerate(labels)), "ordinal long, label int")
    got = {r["window_id"]: (r["label"], r["purity"], r["n_labels"]) for r in label_purity(lines, size=4).collect()}
    assert got == {0: (1, 0.5, 2), 1: (6, 0.75, 1), 2: (None, 0.0, 0), 3: (2, 1.0, 1)}


def test_windows_per_subject(spark):
    files, samples = two_files(spark)
    lines = rec.ordered_lines(files, samples, partition_by=("subject_id",))
    got = window_features_per_group(lines, ["subject_id"], size=4, channels=["back_x"])
    rows = {(r["subject_id"], r["window_no"]): r for r in got.collect()}
    assert set(rows) == {(1, 0), (2, 0)}
    assert rows[(1, 0)]["back_x"] == 2.5 and rows[(1, 0)]["label"] == 1
    assert math.isclose(rows[(2, 0)]["back_x"], 26 / 3) and rows[(2, 0)]["label"] == 2


def test_filtering_after_windowing_differs_from_before(spark):
    files, samples = two_files(spark)
    lines = rec.ordered_lines(files, samples)
    after = filter_labels(window_features(lines, size=4, channels=["back_x"]), [1, 6, 7])
    w1 = [r for r in after.collect() if r["window_id"] == 1][0]
    # Filtering lines first would give window 1 = lines 5, 6, 7, 12: mean 7.5.
    assert w1["back_x"] == 6.0


def test_all_null_window_has_null_mean_and_label(spark):
    files = files_df(spark, [(1, 1, 0, True)])
    samples = samples_df(spark, [(1, 1, i, None, None) for i in range(1, 5)])
    got = window_features(rec.ordered_lines(files, samples), size=4, channels=["back_x"])
    row = got.collect()[0]
    assert row["back_x"] is None and row["label"] is None


def test_copies_count_once_and_bad_files_are_skipped(spark):
    files = files_df(spark, [(1, 1, 0, True), (2, 1, 1, False), (3, 1, 2, True)])
    good = [(1, 1, i, float(i), 1) for i in range(1, 9)]
    copies = good[2:5]                                      # delivered twice
    bad = [(1, 3, i, float(i), 1) for i in range(1, 5)] + [(1, 3, 5, 1.0, 1, "extra field")]
    samples = samples_df(spark, good + copies + bad)
    lines = rec.ordered_lines(files, samples)
    assert lines.count() == 8
    skipped = {r["file_id"]: r for r in rec.CheckedFiles(files, samples).skipped().collect()}
    assert skipped[2]["reason"] == "absent" and skipped[2]["bad_lines"] == 0
    assert skipped[3]["reason"] == "malformed" and skipped[3]["first_bad_line"] == 5
    assert 1 not in skipped


def test_no_loaded_file_is_an_error(spark):
    files = files_df(spark, [(1, 1, 0, False)])
    samples = samples_df(spark, [(1, 2, 1, 1.0, 1, "x")])
    with pytest.raises(rec.NoFileLoaded):
        rec.CheckedFiles(files, samples).require_loaded()


@pytest.mark.parametrize("block", [3, 1 << 22])
def test_ordinal_matches_brute_force_with_gaps_and_copies(spark, block):
    rnd = random.Random(7)
    rows, expected = [], []
    for major in range(5):
        lines = sorted(rnd.sample(range(1, 60), rnd.randint(0, 25)))
        for n in lines:
            rows.append((major, n))
            if rnd.random() < 0.2:
                rows.append((major, n))                     # a copy
            expected.append((major, n))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "major long, minor long").repartition(7)
    got = with_ordinal(df, "major", "minor", distinct=True, block_size=block,
                       first_flag="first")
    got_rows = sorted((r["major"], r["minor"], r["ordinal"], r["first"]) for r in got.collect())
    want = [(m, n, i, i == 0 or expected[i - 1][0] != m) for i, (m, n) in enumerate(expected)]
    assert got_rows == sorted(want)


def test_ordinal_per_group_restarts(spark):
    rows = [(g, m, n) for g in (1, 2) for m in range(3) for n in range(1, 4)]
    df = spark.createDataFrame([(g, g * 10 + m, n) for g, m, n in rows],
                               "g long, major long, minor long")
    got = with_ordinal(df, "major", "minor", partition_by=("g",), block_size=2)
    per_group = {}
    for r in got.collect():
        per_group.setdefault(r["g"], []).append(r["ordinal"])
    assert all(sorted(v) == list(range(9)) for v in per_group.values())


def test_results_do_not_depend_on_storage_order(spark, sf0001):
    from strideflow.sources import tables as tb
    files = tb.read_recording_files(spark, sf0001)
    samples = tb.read_samples(spark, sf0001)
    base = window_features(rec.ordered_lines(files, samples))
    shuffled = samples.orderBy(F.rand(3)).repartition(5)
    other = window_features(rec.ordered_lines(files, shuffled))
    a = {r["window_id"]: r for r in base.collect()}
    b = {r["window_id"]: r for r in other.collect()}
    assert a.keys() == b.keys()
    for k, row in a.items():
        assert row["label"] == b[k]["label"]
        for c in ("back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z"):
            x, y = row[c], b[k][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-15)


def test_a_long_file_is_numbered_by_several_tasks(spark):
    lines = spark.range(300_000).selectExpr("id div 1000000 AS major", "id AS minor")
    got = with_ordinal(lines, "major", "minor", distinct=True, n_rows=3_000_000)
    assert got.where("ordinal <> minor").count() == 0
    per_task = got.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 200_000 and per_task[1] == 300_000
