"""Vector codes against a version in plain Python integers."""

import hashlib
import math
import random

import pytest

from strideflow.llm.vector_codes import embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def floats(draw, n):
    return [draw.randint(-2000, 2000) / 4096 + draw.choice([0, 1e-5]) for _ in range(n)]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same computation, one part at a time."""
    import numpy as np
    kept = sorted((k, [math.floor(4096 * float(np.float32(x))) for x in v], lab) for k, v, lab in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], books[p])[0], []).append(v[p])
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    out = {}
    for (key, _, lab), v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out[key] = ("".join(f"{c:02x}" for c, _ in found), sum(d for _, d in found), lab)
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    totals = {}
    for _, error, lab in out.values():
        totals[lab] = totals.get(lab, 0) + error
    return {k: (code, error, totals[lab], digest) for k, (code, error, lab) in out.items()}


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in embedding_codes(spark, str(folder)).collect()}


@pytest.mark.parametrize("n", [5, 400])
def test_equals_the_plain_version(spark, tmp_path, n):
    draw = random.Random(n)
    rows = [(i * 3, floats(draw, 16), draw.choice([1, 1, 1, 2, None])) for i in range(n)]
    rows += [(10_000 + i, rows[0][1], 1) for i in range(n // 2)]  # one very common vector
    nan, inf = float("nan"), float("inf")
    broken = [(-1, None, 1), (-2, [], 1), (-3, [nan] * 16, 1), (-4, [inf] * 16, 1), (-5, [None] * 16, 1), (-6, [0.5] * 3, 1)]
    got = run(spark, tmp_path, [(*r, "old") for r in rows + broken])
    assert got == plain_codes(rows)


def test_table_without_usable_vectors(spark, tmp_path):
    assert run(spark, tmp_path, [(1, None, 1, "old")]) == {}
