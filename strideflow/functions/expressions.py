"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def nan_to_null(name: str) -> Column:
    """NaN becomes null, so that averages skip it as missing."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def is_missing(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(F.col(name))


def missing_cells(channels: Sequence[str]) -> Column:
    """Number of null or NaN cells among the channels of a row."""
    total = F.lit(0)
    for c in channels:
        total = total + F.when(is_missing(c), 1).otherwise(0)
    return total


def all_present(channels: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in channels:
        cond = cond & ~is_missing(c)
    return cond


def seeded_hash(salt: str, seed: int, *keys: str) -> Column:
    """A 64-bit hash of the keys that depends only on their values and the seed."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) for k in keys])


def seeded_uniform(salt: str, seed: int, *keys: str) -> Column:
    """A repeatable draw in [0, 1) per key, independent of partitioning."""
    top53 = F.shiftrightunsigned(seeded_hash(salt, seed, *keys), 11)
    return top53.cast("double") / F.lit(_UNIT)


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when den is 0 (a metric with no cases)."""
    return F.coalesce(F.try_divide(F.col(num) if isinstance(num, str) else num,
                                   F.col(den) if isinstance(den, str) else den).cast("double"),
                      F.lit(0.0))
