"""The distance between two distributions against a direct computation."""

import random

import pytest

from strideflow.operators.drift import distribution_distance

SCHEMA = "label int, x double, y double"


def sides(draw, n):
    """Values with many ties, missing ones, and a label that only one side has."""
    nan = float("nan")
    return [[(draw.choice([1, 6, None, 9 if side else 1]), draw.choice([draw.randint(-5, 5) / 2, 0.25, nan, None]), 1.0)
             for _ in range(n)] for side in (0, 1)]


def direct(stored, new):
    out = {}
    for label in {r[0] for r in stored} & {r[0] for r in new} - {None}:
        for i, channel in ((1, "x"), (2, "y")):
            a, b = ([r[i] for r in rows if r[0] == label and r[i] is not None and r[i] == r[i]] for rows in (stored, new))
            if a and b:
                far = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
                out[label, channel] = (len(a), len(b), sum(a) / len(a), sum(b) / len(b), far)
    return out


@pytest.mark.parametrize("ranges", [1, 7])
def test_equals_the_direct_computation(spark, tmp_path, ranges):
    stored, new = sides(random.Random(ranges), 300)
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (stored, new)]

    def measure(a, b, name):
        rows = distribution_distance(a, b, ["x", "y"], f"{tmp_path}/{name}", ranges=ranges).collect()
        return {(r.label, r.channel): tuple(r)[2:] for r in rows}

    got, expected = measure(*frames, "a"), direct(stored, new)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-12)
    assert {k: v[4] for k, v in measure(*frames[::-1], "b").items()} == pytest.approx({k: v[4] for k, v in got.items()})
    assert {v[4] for v in measure(frames[0], frames[0], "c").values()} == {0.0}
