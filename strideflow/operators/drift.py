"""How far apart two sets of values are, per group, as distributions.

The distance is the largest difference between the shares of values at or below any number
(the two-sample Kolmogorov-Smirnov statistic), computed exactly. Equal values are first
counted together on both sides. The distinct values are then written in ranges of about equal
size; running counts need only each range's totals and a sort within the range. No group is
ever sorted in one task, however few groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("stored", "new")


def long_values(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """(group, channel, value) of every value that is neither null nor NaN."""
    pairs = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.where(F.col(group).isNotNull()).select(group, F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)")


def distribution_distance(stored: DataFrame, new: DataFrame, columns: Sequence[str], path: str, group: str = "label",
                          ranges: int | None = None) -> DataFrame:
    """(group, channel, stored_n, new_n, stored_mean, new_mean, distance) where both sides have values.

    The counted values are written to path, so that the ranges stay the same for both steps.
    """
    spark = stored.sparkSession
    keys = [group, "channel"]
    both = long_values(stored, columns, group).withColumn("side", F.lit(0)).unionByName(
        long_values(new, columns, group).withColumn("side", F.lit(1)))
    counted = both.groupBy(*keys, "value").agg(*[F.count_if(F.col("side") == i).alias(s) for i, s in enumerate(SIDES)])
    order = [*keys, "value"]
    (counted.repartitionByRange(ranges, *order) if ranges else counted.repartitionByRange(*order)) \
        .withColumn("range", F.spark_partition_id()).write.parquet(path)
    counted = spark.read.parquet(path)

    totals = counted.groupBy(*keys, "range").agg(
        *[F.sum(s).alias(f"{s}_n") for s in SIDES], *[F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum") for s in SIDES])
    in_group = Window.partitionBy(*keys)
    before = in_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group from here on.
    totals = totals.select(*keys, "range", *[F.coalesce(F.sum(f"{s}_n").over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES],
                           *[F.sum(f"{s}_n").over(in_group).alias(f"{s}_n") for s in SIDES],
                           *[F.sum(f"{s}_sum").over(in_group).alias(f"{s}_sum") for s in SIDES])
    so_far = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = [(F.col(f"{s}_before") + F.sum(s).over(so_far)) / F.col(f"{s}_n") for s in SIDES]
    return counted.join(totals.where("stored_n > 0 AND new_n > 0"), [*keys, "range"]) \
        .withColumn("_apart", F.abs(share[0] - share[1])).groupBy(*keys) \
        .agg(*[F.first(f"{s}_n").alias(f"{s}_n") for s in SIDES],
             *[(F.first(f"{s}_sum") / F.first(f"{s}_n")).alias(f"{s}_mean") for s in SIDES], F.max("_apart").alias("distance"))
