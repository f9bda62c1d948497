"""Helpers for operators that add columns to a document table."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as Parquet in a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """The table without the columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, fields: str,
                compute: Callable[[pa.RecordBatch], list[pa.Array]], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that are computed from whole Arrow batches, row by row in the same order.

    fields is the DDL of the new columns. Input columns of the same names are
    replaced, those in drop are read but not returned, and all others pass unchanged.
    """
    added = T._parse_datatype_string(fields)
    gone = {f.name.lower() for f in added} | {d.lower() for d in drop}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in gone]
    schema = T.StructType([df.schema[i] for i in kept] + list(added))
    names = [f.name for f in schema]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + compute(batch), names=names)

    return df.mapInArrow(run, schema)


def by_unit(compute: Callable[[pa.Table], pa.RecordBatch]) -> Callable:
    """Run compute on runs of whole units from batches that are sorted by unit."""
    def run(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            units = batch.column("unit").to_numpy()
            if not len(units):
                continue
            cut = int(np.searchsorted(units, units[-1]))
            if cut or (waiting and waiting[-1].column("unit")[-1].as_py() != units[0]):
                yield compute(pa.Table.from_batches([*waiting, batch.slice(0, cut)] if cut else waiting))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compute(pa.Table.from_batches(waiting))

    return run


def vocabulary_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def join_few(table: DataFrame, few: DataFrame, on: str, how: str, salts: int = 16) -> DataFrame:
    """Join a table to one with a single row per key.

    The small side is copied once per salt, so the rows of a key that holds a large share
    of the table are dealt out over that many tasks.
    """
    rest = [c for c in table.columns if c != on]
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = table.withColumn("_salt", F.pmod(F.xxhash64(*rest), F.lit(salts)).cast("int"))
    return salted.join(copies, [on, "_salt"], how).drop("_salt")
