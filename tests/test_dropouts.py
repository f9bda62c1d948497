"""Sensor dropouts, with chunks so small that runs cross many."""

import random

import pytest

from strideflow.operators.dropouts import dropouts

NAN = float("nan")
SCHEMA = "file_id long, line_no long, back_x double, back_y double, back_z double, thigh_x double, thigh_y double, thigh_z double"


@pytest.mark.parametrize("chunk_lines", [1, 7, 1 << 20])
def test_dropouts_equal_brute_force(spark, chunk_lines):
    draw = random.Random(chunk_lines)
    rows, silent = [], {"back": set(), "thigh": set()}
    for file_id in (1, 2):
        state = {"back": False, "thigh": False}
        for line_no in range(1, 300):
            state = {s: on ^ (draw.random() < 0.1) for s, on in state.items()}
            cells = [draw.choice([None, NAN]) if state[s] else draw.choice([0.5, 1.0] if c == 0 else [None, NAN, 0.5])
                     for s in ("back", "thigh") for c in range(3)]
            if draw.random() < 0.95:
                rows += [(file_id, line_no, *cells)] * draw.choice([1, 1, 2])
                for s in state:
                    if state[s]:
                        silent[s].add((file_id, line_no))
    draw.shuffle(rows)
    expected = []
    for sensor, lines in silent.items():
        for file_id, first in lines:
            if (file_id, first - 1) not in lines:
                last = first
                while (file_id, last + 1) in lines:
                    last += 1
                expected.append((file_id, sensor, first, last, last - first + 1))
    got = dropouts(spark.createDataFrame(rows, SCHEMA).repartition(3), chunk_lines).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert dropouts(spark.createDataFrame([], SCHEMA)).count() == 0
