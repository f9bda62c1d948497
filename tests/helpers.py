"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("recording_files", "samples", "feature_windows", "scored_windows", "label_codes",
          "model_specs", "clock_blocks")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, (int, float))
                 else (1, round(float(x), 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    cols = spark_df.columns
    a = sorted(rows_of_spark(spark_df), key=_key)
    b = sorted(rows_of_duck(con, sql, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the reference"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
