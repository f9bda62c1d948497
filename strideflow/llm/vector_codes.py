"""Compressed vectors: every part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal consecutive parts, and each part position has its own codebook
of a few entries. Components are integers (floor(scale * x)), so sums, means and distances
are exact and do not depend on the order in which Spark adds them up.

The codebooks are refined in rounds, one Spark job each. Within a batch of vectors a
dimension has few distinct integers. They form its dictionary: the squared differences of
each dictionary value to all entries are tabulated once, and the distances of all parts
are then look-ups by dictionary code, added up over the dimensions of the part. A task
returns the sums and counts of the parts nearest to each entry, whose number does not
grow with the table; Spark adds the tasks, and the driver keeps only the codebooks.

The integers are written once to the session's shared folder and every round reads them
there, so a lost executor costs only its running tasks.

Defined results: vectors that are null or empty, hold a null or non-finite component or one
of 4096 or more in size (its square would not fit), or differ in length from most vectors
are left out; repeated vectors each get their code; with fewer vectors than entries the
codebooks are as small as the table; where a length cannot be divided equally, the first
parts are one component longer; other columns are not returned.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import read_table
from strideflow.workspace import new_run_dir

SCALE = 4096
#: Components must be smaller than this.
LIMIT = 4096.0
#: Components that are looked up at a time, which bounds the memory of a task.
CELLS = 2 << 20
#: Ways in which each label's rows are dealt out when its total is joined back.
SALTS = 32


class Codebooks(NamedTuple):
    """entries[i, d] is component d of entry i of the part that d belongs to; part p covers
    the dimensions borders[p] to borders[p + 1]."""

    entries: np.ndarray
    borders: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position."""
        parts = [self.entries[:, a:b].ravel() for a, b in zip(self.borders[:-1], self.borders[1:])]
        return hashlib.sha256(",".join(map(str, np.concatenate(parts).tolist())).encode()).hexdigest()


def part_borders(length: int, parts: int) -> np.ndarray:
    """Where the parts of a vector begin, and its length."""
    return np.concatenate([[0], np.cumsum([len(p) for p in np.array_split(np.arange(length), parts)])])


def integer_vectors(vectors: DataFrame, path: str, key: str = "vec_id", label: str = "label",
                    vector: str = "embedding") -> DataFrame:
    """Write the usable vectors as integers to path: (key, label, values)."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    vectors.where((F.size(vector) > 0) & usable).select(
        F.col(key), F.col(label),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("values")).write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    usual = stored.groupBy(F.size("values").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return stored.where(F.size("values") == (usual["n"] if usual else 0))


def _matrices(batch: pa.RecordBatch, length: int):
    """The batch's vectors in pieces of bounded size."""
    values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    step = max(1, CELLS // length)
    for at in range(0, len(values), step):
        yield values[at:at + step]


def nearest_entries(values: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part: the nearest entry (the first on a tie) and its squared distance."""
    n, parts = len(values), len(books.borders) - 1
    codes, distances = np.zeros((n, parts), np.int64), np.zeros((n, parts), np.int64)
    for p in range(parts):
        total = np.zeros((n, len(books.entries)), np.int64)
        for d in range(books.borders[p], books.borders[p + 1]):
            dictionary, places = np.unique(values[:, d], return_inverse=True)
            table = (dictionary[:, None].astype(np.int64) - books.entries[None, :, d]) ** 2
            total += table[places]
        codes[:, p] = total.argmin(axis=1)
        distances[:, p] = total[np.arange(n), codes[:, p]]
    return codes, distances


def _part_sums(books: Codebooks):
    """Per task: the sum of the parts nearest to each entry, by dimension, and their number."""
    size, length = books.entries.shape
    part_of = np.repeat(np.arange(len(books.borders) - 1), np.diff(books.borders))

    def run(batches):
        sums, counts = np.zeros((size, length), np.int64), np.zeros((size, length), np.int64)
        for batch in batches:
            for values in _matrices(batch, length):
                codes, _ = nearest_entries(values, books)
                for entry in range(size):
                    near = (codes == entry)[:, part_of]
                    sums[entry] += np.where(near, values, 0).sum(axis=0, dtype=np.int64)
                    counts[entry] += near.sum(axis=0)
        entry, dimension = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (entry, dimension, sums[entry, dimension], counts[entry, dimension])],
            names=["entry", "dimension", "total", "n"])

    return run


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", *, parts: int = 8, entries: int = 16,
                  rounds: int = 6) -> Codebooks | None:
    """Codebooks for a table of integer vectors; None if it is empty.

    They start from the vectors with the smallest keys. An entry without parts stays.
    """
    first = vectors.orderBy(key, "values").select("values").limit(entries).collect()
    if not first:
        return None
    start = np.array([r[0] for r in first], np.int64)
    books = Codebooks(start, part_borders(start.shape[1], parts))
    for _ in range(rounds):
        found = vectors.select("values").mapInArrow(_part_sums(books), "entry long, dimension long, total long, n long") \
            .groupBy("entry", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        refined = books.entries.copy()
        for r in found:
            refined[r["entry"], r["dimension"]] = r["total"] // r["n"]
        books = books._replace(entries=refined)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, key: str = "vec_id", label: str = "label") -> DataFrame:
    """(key, label, codes, error): an entry number per part, one byte each, and the squared
    distance to the vector that these entries stand for."""
    length = books.entries.shape[1]

    def run(batches):
        for batch in batches:
            found = [nearest_entries(values, books) for values in _matrices(batch, length)]
            if not found:
                continue
            codes = np.concatenate([c for c, _ in found]).astype(np.uint8)
            errors = np.concatenate([d.sum(axis=1) for _, d in found])
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            packed = pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(label), packed, pa.array(errors)],
                                             names=[key, label, "codes", "error"])

    types = dict(vectors.dtypes)
    return vectors.select(key, label, "values").mapInArrow(
        run, f"`{key}` {types[key]}, `{label}` {types[label]}, codes binary, error long")


def with_group_total(table: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of value over the rows of the same group, nulls being one group.

    Totals are few; each is copied once per salt, so that a group with a large share of
    all rows is dealt out over many tasks.
    """
    totals = table.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name)) \
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = table.withColumn("_own_salt", F.pmod(F.xxhash64(*[c for c in table.columns if c != group]), F.lit(SALTS)).cast("int"))
    return salted.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_own_salt") == F.col("_salt"))) \
        .drop("_group", "_salt", "_own_salt")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its code, its error, the error of all vectors with its label, and a digest
    of the codebooks."""
    path = new_run_dir(spark, "vector-codes")
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), f"{path}/integers")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    encode_vectors(vectors, books).write.parquet(f"{path}/codes")
    return with_group_total(spark.read.parquet(f"{path}/codes"), "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))
