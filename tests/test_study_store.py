"""Removing a person from stored tables, also after a run that was cut off."""

import os

import pytest

from strideflow.plans import study_checks
from strideflow.sources.study_store import StudyStore

TABLES = {"files": (["file_id"], "subject_id long, file_id long"),
          "lines": (["file_id", "line_no"], "subject_id long, file_id long, line_no long")}
FILES = [(s, 10 * s) for s in range(1, 41)] + [(None, 999)]
LINES = [(s, 10 * s, n) for s in range(1, 41) for n in range(5)]


@pytest.fixture
def store(spark, tmp_path):
    store = StudyStore(spark, f"{tmp_path}/study", TABLES)
    deliver(spark, store)
    return store


def deliver(spark, store):
    store.deliver("files", spark.createDataFrame(FILES, TABLES["files"][1]))
    store.deliver("lines", spark.createDataFrame(LINES * 2, TABLES["lines"][1]))


def rows(store, name):
    return sorted(map(tuple, store.tables[name].rows().collect()), key=str)


def test_removed_people_stay_out(spark, store):
    assert store.withdraw(7) == [("files", 41, 1, 40), ("lines", 200, 5, 195)]
    assert store.withdraw(7) == [("files", 40, 0, 40), ("lines", 195, 0, 195)]
    deliver(spark, store)
    assert rows(store, "files") == sorted([r for r in FILES if r[0] != 7], key=str)
    assert rows(store, "lines") == sorted([r for r in LINES if r[0] != 7], key=str)
    # Nothing of the person is left on disk, not even in replaced folders.
    for table in store.tables.values():
        assert not any(os.path.exists(path.removeprefix("file:")) for path in table.replaced())


def test_a_run_cut_off_loses_nothing(spark, store, monkeypatch):
    monkeypatch.setattr(type(store.tables["lines"]), "_switch", lambda *_: (_ for _ in ()).throw(OSError("cut off")))
    with pytest.raises(OSError):
        store.withdraw(3)
    monkeypatch.undo()
    assert len(rows(store, "files")) == 41 and len(rows(store, "lines")) == 200
    again = StudyStore(spark, store.path, TABLES)
    assert [r[2] for r in again.withdraw(3)] == [1, 5]
    deliver(spark, again)
    assert len(rows(again, "files")) == 40 and len(rows(again, "lines")) == 195


def test_person_with_most_lines_is_removed(spark, sf0001):
    report = {r.table_name: r for r in study_checks.withdraw_subject(spark, sf0001).collect()}
    assert set(report) == {"recording_files", "samples", "windows"}
    lines = spark.read.parquet(f"{sf0001}/samples.parquet").select("subject_id", "file_id", "line_no").distinct()
    most = lines.groupBy("subject_id").count().orderBy("count", ascending=False).first()["count"]
    assert report["samples"].removed == most and report["samples"].rows_before == lines.count()
    assert all(r.rows_after == r.rows_before - r.removed for r in report.values())
