"""Stored tables of a study from which a person can be removed.

A table is a list of Parquet folders, each holding one bucket of people. A small record
written by Spark names the folders that are valid; the latest record counts. Removing a
person rewrites only the folders of that person's bucket and then writes a new record, so
readers see the table either with all of the person's rows or with none. If a run is cut off
before that, the old record still counts and nothing is lost; removing the person again
finishes the work.

The withdrawal itself is recorded first. From then on no delivery stores rows of that person.

Replaced folders are deleted if the same store object wrote them. Folders of earlier runs
are listed by :meth:`StudyTable.replaced`, for whoever looks after the storage to delete.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Buckets of people per table.
BUCKETS = 32
_BUCKET = "_bucket"


def bucket_of(subject: str = "subject_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(subject), F.lit(buckets)).cast("int")


class StudyTable:
    """One stored table with a subject_id column and unique ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema
        self._written: set[str] = set()

    def _records(self) -> list[dict]:
        try:
            rows = self.spark.read.schema("seq long, body string").json(f"{self.path}/valid-*").orderBy("seq").collect()
        except AnalysisException:  # nothing stored yet
            return []
        return [json.loads(r["body"]) for r in rows]

    def folders(self) -> dict[str, list[str]]:
        """The valid folders of each bucket."""
        records = self._records()
        return records[-1] if records else {}

    def replaced(self) -> set[str]:
        """Folders named by earlier records and no longer valid; they may still exist."""
        records = self._records()
        named = {path for record in records for paths in record.values() for path in paths}
        return named - {path for paths in self.folders().values() for path in paths}

    def _switch(self, folders: dict[str, list[str]]) -> None:
        self.spark.createDataFrame([(time.time_ns(), json.dumps(folders))], "seq long, body string").coalesce(1) \
            .write.json(f"{self.path}/valid-{uuid.uuid4().hex[:12]}")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def rows(self) -> DataFrame:
        """All stored rows."""
        return self._read([path for paths in self.folders().values() for path in paths])

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows that have a bucket column; the new folder of each bucket."""
        base = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", F.col(_BUCKET)).write.partitionBy(_BUCKET).parquet(base)
        try:
            files = self.spark.read.schema(self.schema).parquet(base).inputFiles()
        except AnalysisException:  # there was no row
            files = []
        found = {path.rsplit("=", 1)[1]: path for path in {f.rsplit("/", 1)[0] for f in files}}
        self._written.update(found.values())
        return found

    def deliver(self, rows: DataFrame, refused: DataFrame) -> None:
        """Add the rows whose keys are new, but none of a person in ``refused`` (subject_id)."""
        names = [f.name for f in self._read([]).schema]
        fresh = rows.select(*names).join(refused, "subject_id", "left_anti").dropDuplicates(self.keys) \
            .withColumn(_BUCKET, bucket_of()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = self.folders()
            touched = [str(r[0]) for r in fresh.select(_BUCKET).distinct().collect()]
            stored = self._read([path for bucket in touched for path in valid.get(bucket, [])])
            added = self._write(fresh.join(stored.select(*self.keys), self.keys, "left_anti"))
        finally:
            fresh.unpersist()
        if added:
            self._switch({b: valid.get(b, []) + ([added[b]] if b in added else []) for b in {*valid, *added}})

    def remove(self, subject_id: int) -> None:
        """Delete a person's rows."""
        bucket = str(self.spark.createDataFrame([(subject_id,)], "subject_id long").select(bucket_of()).first()[0])
        valid = self.folders()
        old = valid.get(bucket, [])
        stored = self._read(old)
        if stored.where(F.col("subject_id") == subject_id).isEmpty():
            return
        rest = stored.where(~F.col("subject_id").eqNullSafe(F.lit(subject_id))).withColumn(_BUCKET, F.lit(int(bucket)))
        self._switch(valid | {bucket: list(self._write(rest).values())})
        for path in old:
            self._delete_own(path)

    def _delete_own(self, path: str) -> None:
        """Delete a folder that this object wrote; leave any other."""
        if path in self._written:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._written.discard(path)


class StudyStore:
    """The tables of a study, and the people who withdrew from it."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, tuple[Sequence[str], str]]):
        """tables: the keys and the schema of each table by name."""
        self.spark, self.path = spark, path
        self.tables = {name: StudyTable(spark, f"{path}/{name}", keys, schema) for name, (keys, schema) in tables.items()}

    def withdrawn(self) -> DataFrame:
        """(subject_id) of everyone who withdrew."""
        try:
            return self.spark.read.schema("subject_id long").json(f"{self.path}/withdrawn-*").distinct()
        except AnalysisException:
            return self.spark.createDataFrame([], "subject_id long")

    def deliver(self, name: str, rows: DataFrame) -> None:
        """Store new rows of a table, without those of people who withdrew."""
        self.tables[name].deliver(rows, self.withdrawn())

    def withdraw(self, subject_id: int) -> list[tuple[str, int, int, int]]:
        """Remove a person from every table and refuse later rows: (table, before, removed, after)."""
        self.spark.createDataFrame([(subject_id,)], "subject_id long").coalesce(1) \
            .write.json(f"{self.path}/withdrawn-{uuid.uuid4().hex[:12]}")
        out = []
        for name, table in self.tables.items():
            before = table.rows().count()
            table.remove(subject_id)
            after = table.rows().count()
            out.append((name, before, before - after, after))
        return out
