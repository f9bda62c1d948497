"""Near-duplicate documents: pairs whose sets of word 5-grams have a Jaccard similarity
of THRESHOLD or more.

1. Every text becomes a set of hashed word 5-grams with a MinHash signature. Texts with
   equal sets form one class and go on as one row, so exact copies never meet each other.
2. Classes that share a band of their signatures meet in a bucket. Buckets are cut into
   chunks of CHUNK rows at most, and every pair of chunks is a unit of work of its own, so
   no task has to hold a bucket whatever its size.
3. In a unit, signatures are compared a few values at a time. A pair is dropped once the
   posterior probability that its similarity reaches the threshold is below TOLERANCE.
   A pair that shares several bands is compared in the first of them only.
4. The rest are verified exactly on the 5-gram sets, which only rows with a surviving
   pair bring along. Units return counts of links and a spanning forest, never all pairs.
5. The forests join into groups, by repeated stars around the smallest neighbour.

A pair at the threshold shares no band with probability 4e-7.

Defined results: a text of one to four words has one 5-gram, its whole word sequence;
a text without words has no links; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.byte_pairs import ragged
from strideflow.llm.frames import add_columns, by_unit, read_table
from strideflow.llm.words import hashed_words, mix, ngrams
from strideflow.workspace import new_run_dir, shared_dir

WORDS = 5
THRESHOLD = 0.8
#: A band is 4 signature values of 16 bits, so a signature is one long per band.
BANDS = 28
HASHES = 4 * BANDS
#: Signature values that are compared before each look at the posterior.
STEP = 16
TOLERANCE = 1e-6
CHUNK = 1024
#: Pairs that are compared at a time inside a task.
PAIRS = 100_000
#: Bits of the filter for texts that are needed once more, 8 MB in all.
FILTER_BITS = 1 << 26

_random = np.random.default_rng(11)
_FACTORS = (_random.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1))
_SHIFTS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among those compared that keep a pair. With a uniform prior the
    posterior of similarity >= t after m of n matches is P(Binomial(n + 1, t) <= m)."""
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


_LEAST = {n: least_matches(n) for n in range(STEP, HASHES + 1, STEP)}


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 5-gram hashes of each text."""
    for found in hashed_words(texts):
        for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            own = found.words[low:high]
            yield np.unique(ngrams(own, min(WORDS, len(own)) if len(own) else 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, 16 bits each."""
    least = np.full(HASHES, (1 << 32) - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 8192):
        np.minimum(least, (short[at:at + 8192] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): a 128-bit key of its 5-gram set and its signature."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        first, second, sizes, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            mixed = mix(shingles)
            first.append(int(mixed.sum()))
            second.append(int(mix(mixed).sum()))
            sizes.append(len(shingles))
            signatures.append(signature(shingles).view(np.int64))
        keys = [pa.array(np.array(k, np.uint64).view(np.int64)) for k in (first, second)]
        bands = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, np.concatenate(signatures))
        return [*keys, pa.array(sizes, pa.int32()), bands]

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")) \
        .withColumn("row", F.monotonically_increasing_id())
    return add_columns(rows, "set_a long, set_b long, size int, bands array<long>", compute, drop=("text",))


def surviving_pairs(units: np.ndarray, sides: np.ndarray, own_band: np.ndarray,
                    bands: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (i, j) of the same unit that may reach the threshold.

    Rows are sorted by unit. Rows of two chunks are compared across only (sides 0 and 1),
    those of one chunk (side 2) all with each other."""
    ends = np.searchsorted(units, units, side="right")
    partners = ends - np.arange(len(units)) - 1
    signatures = bands.view(np.uint16)
    first, sums = 0, np.cumsum(partners)
    while first < len(units):
        last = max(int(np.searchsorted(sums, (sums[first - 1] if first else 0) + PAIRS, side="right")), first + 1)
        i = np.repeat(np.arange(first, last), partners[first:last])
        j = ragged(np.arange(first, last) + 1, partners[first:last])
        first = last
        keep = (sides[i] == 2) | (sides[i] != sides[j])
        i, j = i[keep], j[keep]
        equal = np.zeros(len(i), np.int32)
        for n in range(STEP, HASHES + 1, STEP):
            equal += (signatures[i, n - STEP:n] == signatures[j, n - STEP:n]).sum(axis=1, dtype=np.int32)
            keep = equal >= _LEAST[n]
            i, j, equal = i[keep], j[keep], equal[keep]
        keep = (bands[i] == bands[j]).argmax(axis=1) == own_band[i]
        yield i[keep], j[keep]


def shared_counts(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Size of the intersection of the sets i and j of each pair."""
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = counts[where] > 1  # what only one set has is in no intersection
    places = np.cumsum(counts > 1) - 1
    width = -(-int((counts > 1).sum()) // 64) * 64
    out = np.zeros(len(i), np.int64)
    if not width:
        return out
    bits = np.zeros((len(sets), width // 8), np.uint8)
    at = places[where[common]]
    np.bitwise_or.at(bits, (owners[common], at >> 3), (1 << (at & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    step = max(1, (4 << 20) // bits.shape[1])
    for low in range(0, len(i), step):
        own = slice(low, low + step)
        out[own] = np.bitwise_count(bits[i[own]] & bits[j[own]]).sum(axis=1, dtype=np.int64)
    return out


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row it is connected with."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[i], least[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if (least == before).all():
            return least


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.ascontiguousarray(column.combine_chunks().flatten().to_numpy().reshape(-1, BANDS))


def _with_survivors(rows: pa.Table) -> pa.RecordBatch:
    found = np.zeros(rows.num_rows, bool)
    for i, j in surviving_pairs(*(rows[c].to_numpy() for c in ("unit", "side", "band")), _matrix(rows["bands"])):
        found[i] = found[j] = True
    kept = rows.select(["unit", "side", "band", "row", "text_key"]).take(pa.array(np.flatnonzero(found)))
    return kept.combine_chunks().to_batches()[0] if kept.num_rows else pa.RecordBatch.from_pylist([], schema=kept.schema)


def _links(rows: pa.Table) -> pa.RecordBatch:
    units, sides, own_band, number, copies = (rows[c].to_numpy() for c in ("unit", "side", "band", "row", "copies"))
    bands, lists = _matrix(rows["bands"]), rows["shingles"].combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    starts = np.flatnonzero(np.append(True, units[1:] != units[:-1]))
    out: list[tuple[np.ndarray, ...]] = []
    for low, high in zip(starts.tolist(), np.append(starts[1:], len(units)).tolist()):
        own = slice(low, high)
        sets = [values[a:b] for a, b in zip(offsets[low:high], offsets[low + 1:high + 1])]
        sizes = np.array([len(s) for s in sets])
        linked_i, linked_j = [], []
        for i, j in surviving_pairs(units[own], sides[own], own_band[own], bands[own]):
            shared = shared_counts(sets, i, j)
            keep = shared >= THRESHOLD * (sizes[i] + sizes[j] - shared) - 1e-9
            linked_i.append(i[keep])
            linked_j.append(j[keep])
        i, j = np.concatenate(linked_i), np.concatenate(linked_j)
        if len(i):
            n = high - low
            links = np.bincount(i, copies[own][j], n) + np.bincount(j, copies[own][i], n)
            some = np.flatnonzero(links)
            out.append((number[own][some], number[own][smallest_linked(n, i, j)[some]], links[some].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "root", "links"])


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node of each connected group, per node of the edges (row, root).

    Large and small star steps alternate until nothing changes; each step's edges are
    checkpointed, and groups are never gathered."""
    shared_dir(edges.sparkSession)  # where checkpoints go
    edges = edges.where("row <> root").select(F.greatest("row", "root").alias("row"), F.least("row", "root").alias("root")) \
        .distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("row"), F.col("row").alias("root")))
        least = both.groupBy("row").agg(F.least("row", F.min("root")).alias("least"))
        large = both.join(least, "row").where("root > row").select(F.col("root").alias("row"), F.col("least").alias("root")).distinct()
        least = large.groupBy("row").agg(F.min("root").alias("least"))
        edges = large.join(least, "row").select(F.explode(F.array("row", "root")).alias("row"), F.col("least").alias("root")) \
            .where("row <> root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("row", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct texts (text_key, text) of docs that keys (text_key) lists.

    A bitmap of the keys' hashes sorts out most other texts before anything is shuffled.
    Its size is fixed: the more keys, the more texts pass it, and the join that follows
    is exact."""
    place = F.pmod("text_key", F.lit(FILTER_BITS))
    marked = keys.groupBy(F.bitmap_bucket_number(place).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.select(F.xxhash64("text").alias("text_key"), "text") \
        .join(F.broadcast(marked), (F.bitmap_bucket_number(place) == F.col("part")) & (F.getbit(byte, bit % 8) == 1), "left_semi") \
        .dropDuplicates(["text_key"]).join(keys, "text_key", "left_semi")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, text_key (xxhash64 of the text), class_id (the
    doc_id of its group's first row), n_links (other rows at the threshold or above, copies
    included) and is_first, true for one row of each group."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")
    sketches(docs).write.parquet(f"{path}/sketches")
    rows = spark.read.parquet(f"{path}/sketches")
    has_words = rows.where("size > 0")
    same = ["set_a", "set_b"]
    has_words.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("row", "text_key", "bands")).alias("first")) \
        .select(*same, "copies", "first.*").write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    in_bands = classes.select("row", F.posexplode("bands").alias("band", "value")) \
        .select("row", F.col("band").cast("long"), F.xxhash64("band", "value").alias("bucket"))
    buckets = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1") \
        .select("bucket", F.ceil(F.col("members") / CHUNK).alias("chunks"))
    chunk = F.pmod(F.xxhash64("row", F.lit(3)), "chunks")
    units = in_bands.join(buckets, "bucket").withColumn("chunk", chunk) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))) \
        .select("row", "band", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("unit"),
                F.when(F.col("chunk") == F.col("other"), 2).otherwise((F.col("chunk") > F.col("other")).cast("int"))
                .cast("long").alias("side"))
    # The rows of one chunk also meet the others' units; there they are on one side.
    compared = units.join(classes.select("row", "text_key", "bands"), "row") \
        .repartition("unit").sortWithinPartitions("unit")
    compared.mapInArrow(by_unit(_with_survivors), "unit long, side long, band long, row long, text_key long") \
        .write.parquet(f"{path}/survivors")
    survivors = spark.read.parquet(f"{path}/survivors")

    def shingles(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = list(shingle_sets(batch.column("text")))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    sets = add_columns(texts_of(docs, survivors.select("text_key")), "shingles array<long>", shingles, drop=("text",))
    verified = survivors.join(classes.select("row", "copies", "bands"), "row").join(sets, "text_key") \
        .repartition("unit").sortWithinPartitions("unit")
    verified.mapInArrow(by_unit(_links), "row long, root long, links long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    groups = classes.select(*same, "row", "copies") \
        .join(connected(links), "row", "left").join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left") \
        .select(*same, F.coalesce("root", "row").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = groups.join(rows.select(F.col("row").alias("root"), F.col("doc_id").alias("class_id")), "root")
    return rows.join(named, same, "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), (F.coalesce("root", "row") == F.col("row")).alias("is_first"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group; documents without words all stay, but for repeated rows."""
    first = near_duplicate_groups(docs).where("is_first").select("doc_id", F.col("text_key").alias("first_key")).distinct()
    keyed = docs.withColumn("first_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed["first_key"] == first["first_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "first_key"]).drop("first_key")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates and its number of links."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
