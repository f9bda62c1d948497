"""Passages of test items in documents, exact, edited or paraphrased.

The seeds of a test item are its rarest runs of SEED words, by how often their words occur
in the corpus. Every stretch of a long item has seeds of its own, however common its words
are, so neither a small corpus nor many copies can hide an item. Runs that far more items
hold than the item's others, such as an opening phrase, are no seeds: they say nothing
about which item was copied. Every document is searched for all seeds, and around seeds of
one item on neighbouring diagonals the item is aligned with the text by Smith-Waterman,
unless the text there lacks too many of the item's words to reach the least score. The
alignment's score, as a share of a perfect copy's, decides.

Test items are broadcast in parts of PART_BYTES text at most; a larger set takes more
passes over the documents, not more memory. A document is searched inside the task
that reads it, so nothing is shuffled but word counts.

Upper and lower case count as equal. Defined results: null or empty texts and items, and items shorter than SEED words,
match nothing; repeated items and documents each give their rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import read_table
from strideflow.llm.words import ALPHANUMERIC, hashed_words, ngrams, within

SEED = 3
#: Product of word shares up to which a run is a seed whatever its rank in the item.
RARE = 1e-9
#: Runs in a stretch of an item; its rarest third are seeds. An item has four stretches at most, so half of it holds one.
STRETCH = 8
#: A run held by this many times more items than the item's least shared run is no seed.
SHARED = 8
#: Cost of a word that is replaced, added or left out, against 1 for an equal word.
EDIT = 0.5
#: Share of a perfect copy's score from which a passage counts as a copy.
MIN_SCORE = 0.5
PART_BYTES = 32 << 20


class Lookup(NamedTuple):
    """Sorted values, with a table over their leading bits that rules out most others."""

    values: np.ndarray
    leading: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Lookup:
        leading = np.zeros(1 << 20, bool)
        leading[(values >> np.uint64(44)).astype(np.int64)] = True
        return cls(values, leading)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of wanted that are among the values, and their places there."""
        maybe = np.flatnonzero(self.leading[(wanted >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.values, wanted[maybe]), max(len(self.values) - 1, 0))
        found = self.values[place] == wanted[maybe] if len(self.values) else np.zeros(len(maybe), bool)
        return maybe[found], place[found]


def word_shares(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Share of each word of a sorted vocabulary among all words of all documents."""
    known = docs.sparkSession.sparkContext.broadcast(Lookup.of(vocabulary))

    def count(batches):
        total, counts = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for found in hashed_words(batch.column(0), ALPHANUMERIC):
                counts += np.bincount(known.value.find(found.words)[1], minlength=len(counts))
                total += len(found.words)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[some], total))],
                                         names=["word", "n"])

    rows = docs.select(F.lower("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[words[words >= 0]] = n[words >= 0]
    return (counts + 1) / (int(n[words < 0].sum()) + 1)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score and the text word it ends at.

    Scores come row by row; a gap along the row is a running maximum."""
    steps = EDIT * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        here = np.maximum(row - EDIT, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(text == word, 1, -EDIT))
        row = np.maximum.accumulate(here + steps) - steps
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end - 1


class Items(NamedTuple):
    """Test items and their seeds: seed s stands at word places[s] of item owners[s]."""

    ids: list
    words: list[np.ndarray]
    seeds: Lookup
    bounds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def rare_runs(chance: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Places of an item's seeds, given the logarithm of each run's chance and the number of
    items that hold it."""
    own = np.flatnonzero(holders <= SHARED * holders.min())
    stretches = np.array_split(own, min(4, max(1, len(own) // STRETCH)))
    return np.concatenate([part[chance[part] <= max(np.log(RARE), np.sort(chance[part])[(len(part) - 1) // 3])]
                           for part in stretches])


def item_seeds(docs: DataFrame, ids: list, texts: pa.Array) -> Items:
    """The items with the seeds that they have in this corpus."""
    words = [found.words[a:b] for found in hashed_words(texts, ALPHANUMERIC)
             for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    shares = np.log(word_shares(docs, vocabulary))
    runs = {i: ngrams(own, SEED) for i, own in enumerate(words) if len(own) >= SEED}
    known, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, runs.values())]), return_counts=True)
    hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    for i, own in runs.items():
        chance = np.convolve(shares[np.searchsorted(vocabulary, words[i])], np.ones(SEED), "valid")
        seeds = rare_runs(chance, holders[np.searchsorted(known, own)])
        hashes.append(own[seeds])
        owners.append(np.full(len(seeds), i))
        places.append(seeds)
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    distinct, starts = np.unique(every[order], return_index=True)
    return Items(ids, words, Lookup.of(distinct), np.append(starts, len(every)),
                 np.concatenate(owners)[order], np.concatenate(places)[order])


def passages(items: Items, words: np.ndarray, at: np.ndarray, seed: np.ndarray) -> list[tuple[int, float, int, int]]:
    """Copies of items in one text, given the seeds found at its words: item, score, first
    and last word of the passage."""
    n = items.bounds[seed + 1] - items.bounds[seed]
    every = np.repeat(items.bounds[seed] + n - np.cumsum(n), n) + np.arange(n.sum())
    owner, diagonal = items.owners[every], np.repeat(at, n) - items.places[every]
    order = np.lexsort((diagonal, owner))
    owner, diagonal = owner[order], diagonal[order]
    out = []
    for own in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1):
        i, starts = owner[own[0]], diagonal[own]
        item = items.words[i]
        reach = len(item) // 2 + SEED
        best = (0.0, 0, 0)
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > reach) + 1):
            low = max(int(group[0]) - reach, 0)
            window = words[low:int(group[-1]) + len(item) + reach]
            if np.isin(item, window).sum() < MIN_SCORE * len(item):
                continue
            score, end = align(item, window)
            if score / len(item) > best[0]:
                best = score / len(item), low, end
        if best[0] >= MIN_SCORE:
            score, low, end = best
            back = align(item[::-1], words[low:low + end + 1][::-1])[1]
            out.append((int(i), score, low + end - back, low + end))
    return out


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) and test item (item_id, text) that it holds a copy
    of: doc_id, item_id, score (0 to 1), first_word and last_word of the best copy."""
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item int, score double, first_word long, last_word long"
    out = None
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", F.lower("text").alias("text")).toArrow()
        items = item_seeds(docs, own["item_id"].to_pylist(), own["text"])
        shared = spark.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            items = shared.value
            for batch in batches:
                rows = []
                for found in hashed_words(batch.column("text"), ALPHANUMERIC):
                    runs = ngrams(found.words, SEED)
                    at, seed = items.seeds.find(runs)
                    inside = within(found.bounds, SEED)[0][at]
                    at, seed = at[inside], seed[inside]
                    texts = np.searchsorted(found.bounds, at, side="right") - 1
                    for text in np.unique(texts):
                        low, high = found.bounds[text], found.bounds[text + 1]
                        own = texts == text
                        rows += [(found.first + int(text), *p)
                                 for p in passages(items, found.words[low:high], at[own] - low, seed[own])]
                if rows:
                    row, item, score, first, last = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int32()), pa.array(score),
                         pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                        names=["doc_id", "item", "score", "first_word", "last_word"])

        names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
        found = docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(search, schema).join(F.broadcast(names), "item") \
            .select("doc_id", "item_id", "score", "first_word", "last_word")
        out = found if out is None else out.unionByName(found)
    return out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and benchmark item copied in it: how complete the copy is and where it stands."""
    return contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
