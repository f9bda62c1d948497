"""Exact and approximate per-class sampling, repeatable under a seed.

Rows are ranked within their class by a seeded 64-bit hash of their key, then
by the key. "The first q rows of class c" is then a fixed, partition-independent
choice. The rank is computed in two levels so that no class lands in one task:
the top bits of the hash cut each class into ``2**bits`` buckets, a small table
of bucket counts is prefix-summed, and only the single bucket per class that
straddles the quota is sorted (it holds about n_c / 2**bits rows). Rows in
buckets wholly below the quota are taken without any sort.

Class quotas come from the per-class counts, a table with one row per class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideflow.config import SPLIT_SEED, TEST_SIZE, UNDERSAMPLE_SEED
from strideflow.functions.expressions import seeded_hash, seeded_uniform

_H = "_smp_hash"
_B = "_smp_bucket"
# Bucket bits are chosen so that classes * 2**bits stays under this many rows.
MAX_BUCKET_ROWS = 1 << 16


class SplitError(ValueError):
    """A class or a side of the split is too small."""


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class, as a small dict (one entry per class)."""
    rows = df.groupBy(label).count().collect()
    return {r[0]: int(r[1]) for r in rows}


def _quota_frame(spark: SparkSession, quotas: Mapping[int, int], label: str) -> DataFrame:
    data = [(int(k), int(v)) for k, v in quotas.items()]
    return spark.createDataFrame(data, f"`{label}` int, _smp_quota long")


def bucket_bits(n_classes: int) -> int:
    spare = MAX_BUCKET_ROWS // max(n_classes, 1)
    return max(1, min(10, spare.bit_length() - 1))


def select_first(df: DataFrame, quotas: Mapping[int, int], *, label: str = "label",
                 key: str = "window_id", salt: str, seed: int,
                 flag: str = "_selected") -> DataFrame:
    """Flag the first ``quotas[c]`` rows of each class c in seeded hash order."""
    spark = df.sparkSession
    bits = bucket_bits(len(quotas))
    quota = F.broadcast(_quota_frame(spark, quotas, label))  # one row per class
    hashed = df.withColumn(_H, seeded_hash(salt, seed, key)).withColumn(
        _B, F.shiftrightunsigned(F.col(_H), 64 - bits))
    buckets = hashed.groupBy(label, _B).agg(F.count(F.lit(1)).alias("_smp_n"))
    before = Window.partitionBy(label).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.join(quota, label).select(
        label, _B, "_smp_n", "_smp_quota",
        F.coalesce(F.sum("_smp_n").over(before), F.lit(0)).alias("_smp_before"))
    state = (F.when(F.col("_smp_before") + F.col("_smp_n") <= F.col("_smp_quota"), F.lit("in"))
             .when(F.col("_smp_before") >= F.col("_smp_quota"), F.lit("out"))
             .otherwise(F.lit("edge")))
    # At most classes * 2**bits <= MAX_BUCKET_ROWS rows.
    buckets = F.broadcast(buckets.select(label, _B, "_smp_before", "_smp_quota",
                                         state.alias("_smp_state")))
    tagged = hashed.join(buckets, [label, _B])
    whole = tagged.where(F.col("_smp_state") != "edge").withColumn(
        flag, F.col("_smp_state") == "in")
    in_bucket = Window.partitionBy(label, _B).orderBy(_H, key)
    edge = tagged.where(F.col("_smp_state") == "edge").withColumn(
        flag, F.col("_smp_before") + F.row_number().over(in_bucket) <= F.col("_smp_quota"))
    out = whole.unionByName(edge)
    return out.select(*df.columns, flag)


def undersample(df: DataFrame, *, label: str = "label", key: str = "window_id",
                seed: int = UNDERSAMPLE_SEED, enabled: bool = True) -> DataFrame:
    """Keep exactly m rows of every class, m being the smallest class size.

    Rows with a null label are left out. With ``enabled=False`` every row with a
    label is returned.
    """
    labelled = df.where(F.col(label).isNotNull())
    if not enabled:
        return labelled
    counts = class_counts(labelled, label)
    if not counts:
        return labelled
    m = min(counts.values())
    picked = select_first(labelled, {c: m for c in counts}, label=label, key=key,
                          salt="undersample", seed=seed)
    return picked.where(F.col("_selected")).drop("_selected")


def split_quotas(counts: Mapping[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Train rows per class: floor shares plus the largest remainders.

    n_test = ceil(test_size * n) in floating point; equal remainders go to the
    smaller label first. Raises SplitError when a class has under 2 rows or a
    side would have fewer rows than there are classes.
    """
    n = sum(counts.values())
    k = len(counts)
    small = sorted(c for c, v in counts.items() if v < 2)
    if small:
        raise SplitError(f"classes {small} have fewer than 2 rows")
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if n_test < k or n_train < k:
        raise SplitError(f"a split of {n} rows into {n_train} train and {n_test} test rows "
                         f"leaves a side with fewer rows than the {k} classes")
    base = {c: n_train * v // n for c, v in counts.items()}
    rest = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-(n_train * counts[c] % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, *, label: str = "label", key: str = "window_id",
                     test_size: float = TEST_SIZE, seed: int = SPLIT_SEED,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') with fixed per-class train counts."""
    quotas = split_quotas(class_counts(df, label), test_size)
    picked = select_first(df, quotas, label=label, key=key, salt="split", seed=seed)
    return picked.withColumn(
        split_col, F.when(F.col("_selected"), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_selected")


def approx_undersample(df: DataFrame, *, label: str = "label", key: str = "window_id",
                       seed: int = UNDERSAMPLE_SEED) -> DataFrame:
    """Keep each row of class c independently with probability m / n_c."""
    labelled = df.where(F.col(label).isNotNull())
    counts = class_counts(labelled, label)
    if not counts:
        return labelled
    m = min(counts.values())
    rates = df.sparkSession.createDataFrame(
        [(int(c), m / n) for c, n in counts.items()], f"`{label}` int, _smp_rate double")
    draw = seeded_uniform("approx_undersample", seed, key)
    kept = labelled.join(F.broadcast(rates), label).where(draw < F.col("_smp_rate"))
    return kept.select(*labelled.columns)


def approx_stratified_split(df: DataFrame, *, key: str = "window_id",
                            test_size: float = TEST_SIZE, seed: int = SPLIT_SEED,
                            split_col: str = "split") -> DataFrame:
    """Each row goes to test independently with probability ``test_size``."""
    draw = seeded_uniform("approx_split", seed, key)
    return df.withColumn(split_col, F.when(draw < F.lit(test_size), F.lit("test"))
                         .otherwise(F.lit("train")))
