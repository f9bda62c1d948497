"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/NAME.sql`` file computes what the job of the same name returns,
over the stored tables registered as views under their own names. The tests
run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("strideflow.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
