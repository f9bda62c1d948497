"""Dense row numbers over a large table without a single-task sort.

Spark tables have no row order, so positions are defined by two sort columns:
a major key (for recordings, the file's list position) and an integral minor
key (the line number). Rows are numbered 0..n-1 in (major, minor) order, either
over the whole table or within each group of ``partition_by`` columns.

The numbering is a two-level rank. Rows are cut into blocks of ``block_size``
minor values per major key and shuffled once so that each block sits in one
task. A small table with one row per block (count, lowest and highest minor
value) is prefix-summed to give each block its first number. Inside a block
whose minor values have no gaps the number is a column expression; only
blocks with gaps are sorted, each within its own task. No step gathers the
data into one partition, and a hot major key is spread over many blocks. The
block table is checkpointed and counted before it is joined back, so it is
broadcast only when its size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.config import ORDINAL_BLOCK, ORDINAL_TASK_ROWS
from strideflow.workspace import shared_dir

# Block tables up to this many rows (a few tens of MB) are broadcast.
MAX_BROADCAST_BLOCKS = 500_000

_BLOCK = "_ord_block"
_COUNT = "_ord_count"
_LOW = "_ord_low"
_HIGH = "_ord_high"
_OFFSET = "_ord_offset"
_DENSE = "_ord_dense"
_FIRST_BLOCK = "_ord_first_block"


def block_of(minor: str, block_size: int):
    return F.floor(F.col(minor) / F.lit(block_size)).cast("long")


def with_ordinal(df: DataFrame, major: str | Sequence[str], minor: str, *,
                 partition_by: Sequence[str] = (), name: str = "ordinal",
                 distinct: bool = False, first_flag: str | None = None,
                 block_size: int = ORDINAL_BLOCK, n_rows: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in (major, minor) order.

    ``major`` is one column or several, compared in turn. ``partition_by``
    restarts the count in each group; its columns must be constant for a given
    major key. With ``distinct`` the rows that repeat a (major, minor) pair are
    dropped first, in the same shuffle. Otherwise the pair must be unique.
    ``first_flag`` names an optional boolean column that marks the first row of
    each major key. Given ``n_rows``, about how many rows there are, the number of tasks
    grows with them, so that the memory of a task does not.
    """
    parts = list(partition_by)
    majors = [major] if isinstance(major, str) else list(major)
    majors = [m for m in majors if m not in parts]
    block_keys = [*parts, *majors, _BLOCK]
    tasks = [] if n_rows is None else [max(df.sparkSession.sparkContext.defaultParallelism,
                                           n_rows // ORDINAL_TASK_ROWS + 1)]
    keyed = df.withColumn(_BLOCK, block_of(minor, block_size)).repartition(*tasks, *majors, _BLOCK)
    if distinct:
        keyed = keyed.dropDuplicates([*block_keys, minor])

    stats = keyed.groupBy(*block_keys).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(minor).alias(_LOW), F.max(minor).alias(_HIGH))
    # One row per block: the prefix sum runs over block metadata, not rows.
    before = Window.partitionBy(*parts).orderBy(*majors, _BLOCK).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select(
        *block_keys, _LOW,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).cast("long").alias(_OFFSET),
        (F.col(_COUNT) == F.col(_HIGH) - F.col(_LOW) + 1).alias(_DENSE),
        (F.col(_BLOCK) == F.min(_BLOCK).over(Window.partitionBy(*parts, *majors)))
        .alias(_FIRST_BLOCK))

    # The block table is written once (cutting its lineage) and counted; it is
    # broadcast only under a checked size, and joined by a shuffle beyond it.
    # Either way the rows stay in their block partitions.
    shared_dir(df.sparkSession)
    stats = stats.checkpoint(eager=True)
    side = F.broadcast(stats) if stats.count() <= MAX_BROADCAST_BLOCKS else stats
    joined = keyed.join(side, on=block_keys, how="inner")
    has_gaps = stats.where(~F.col(_DENSE)).limit(1).count() > 0
    if not has_gaps:
        # Every block is contiguous: positions are a column expression, no sort.
        ranked = joined.withColumn("_ord_rank", F.col(minor) - F.col(_LOW))
    else:
        dense = joined.where(F.col(_DENSE)).withColumn(
            "_ord_rank", F.col(minor) - F.col(_LOW))
        in_block = Window.partitionBy(*block_keys).orderBy(minor)
        gapped = joined.where(~F.col(_DENSE)).withColumn(
            "_ord_rank", (F.row_number().over(in_block) - 1).cast("long"))
        ranked = dense.unionByName(gapped)
    ranked = ranked.withColumn(name, (F.col(_OFFSET) + F.col("_ord_rank")).cast("long"))
    if first_flag:
        ranked = ranked.withColumn(first_flag, F.col(_FIRST_BLOCK) & (F.col("_ord_rank") == 0))
    return ranked.drop(_BLOCK, _LOW, _OFFSET, _DENSE, _FIRST_BLOCK, "_ord_rank")
