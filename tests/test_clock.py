"""The recording clock and episodes, with chunks so small that blocks and runs cross many."""

import datetime as dt
import random
from itertools import groupby

import pytest

from strideflow.operators.clock import with_recorded_at
from strideflow.operators.episodes import join_chunks, runs_in_chunks

T0 = dt.datetime(2026, 3, 1, 23, 59, 58)
STEP = dt.timedelta(milliseconds=20)


def recording(draw):
    """Lines with gaps and repeats of three files, and their clock blocks; one starts late."""
    lines, blocks = [], []
    for file_id in (1, 2, 3):
        label = 1
        for line_no in range(1, draw.choice([5, 90, 400])):
            label = draw.choice([1, 6, None]) if draw.random() < 0.04 else label
            if draw.random() < 0.93:
                lines += [(file_id, line_no, label)] * draw.choice([1, 1, 1, 2])
        starts = {4 if file_id == 3 else 1} | {draw.randint(5, 400) for _ in range(draw.randint(0, 5))}
        blocks += [(file_id, n, T0 + n * 2 * STEP) for n in sorted(starts)] * 2
    draw.shuffle(lines)
    return lines, blocks


def expected_times(lines, blocks):
    out = {}
    for file_id, line_no, label in lines:
        before = [b for b in blocks if b[0] == file_id and b[1] <= line_no]
        if before:
            _, first, started = max(before)
            out[file_id, line_no] = (started + (line_no - first) * STEP, label)
    return out


@pytest.mark.parametrize("chunk_lines", [7, 64, 1 << 20])
def test_times_and_episodes_equal_brute_force(spark, tmp_path, chunk_lines):
    lines, blocks = recording(random.Random(chunk_lines))
    timed = with_recorded_at(
        spark.createDataFrame(lines, "file_id long, line_no long, label int").repartition(5),
        spark.createDataFrame(blocks, "file_id long, first_line long, started_at timestamp_ntz"), chunk_lines=chunk_lines)
    times = expected_times(lines, blocks)
    rows = timed.collect()
    assert len(rows) == len(times)
    assert {(r.file_id, r.line_no): (r.recorded_at, r.label) for r in rows} == times

    runs_in_chunks(timed).write.parquet(f"{tmp_path}/runs")
    got = sorted((r.file_id, r.first.line_no, r.last.line_no, r.label, r.lines, r.first.recorded_at, r.last.recorded_at)
                 for r in join_chunks(spark.read.parquet(f"{tmp_path}/runs")).collect())
    expected = []
    for (file_id, label), run in groupby(sorted(times), key=lambda k: (k[0], times[k][1])):
        run = list(run)
        expected.append((file_id, run[0][1], run[-1][1], label, len(run), times[run[0]][0], times[run[-1]][0]))
    assert got == expected


def test_lines_are_shuffled_once(spark):
    lines = spark.createDataFrame([(1, 1, 1)], "file_id long, line_no long, label int")
    blocks = spark.createDataFrame([(1, 1, T0)], "file_id long, first_line long, started_at timestamp_ntz")
    plan = runs_in_chunks(with_recorded_at(lines, blocks))._jdf.queryExecution().executedPlan().toString()
    # The lines with their blocks; the chunk table (distinct, its join, its order) does not carry lines.
    assert plan.count("Exchange hashpartitioning(file_id#") <= 5
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan


def test_tasks_grow_with_the_lines(spark):
    lines = spark.createDataFrame([(1, 1, 1)], "file_id long, line_no long, label int")
    blocks = spark.createDataFrame([(1, 1, T0)], "file_id long, first_line long, started_at timestamp_ntz")
    timed = with_recorded_at(lines, blocks, n_rows=30_000_000)
    assert timed.rdd.getNumPartitions() > 100
    assert [r.recorded_at for r in timed.collect()] == [T0]
