"""Near duplicates, benchmark copies, quality votes and language-model scores against
brute-force versions on small texts made up for these tests."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strideflow.llm import near_duplicates
from strideflow.llm.decontamination import contaminated_passages, item_seeds
from strideflow.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from strideflow.llm.neighbour_quality import add_quality, fit_quality_model


def prose(draw, n):
    return [f"w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(n)]


def rare_words(draw, n):
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 16)  # so that the group below spans several chunks
    draw = random.Random(3)
    base = prose(draw, 150)
    texts = [edited(draw, base, draw.randint(0, 3)) for _ in range(60)] + [prose(draw, 80) for _ in range(40)]
    texts += [texts[70], texts[70], edited(draw, texts[71], 1), ["tiny"], ["tiny"], []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(len(texts), None)]
    sets = [{tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} if t else set() for t in texts] + [set()]
    linked = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in out} == {i: len(x) for i, x in enumerate(linked)}
    group = {r.doc_id: r.class_id for r in out}
    assert all(group[i] == group[j] for i, x in enumerate(linked) for j in x)
    assert len({group[i] for i in range(60, 100)}) == 40
    docs = spark.createDataFrame([*rows, rows[65]], "doc_id long, text string")
    assert without_near_duplicates(docs).count() == len(set(group.values()))


@pytest.mark.parametrize("bits", [8, 1 << 26])
def test_needed_texts_are_exact_for_any_filter_size(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", bits)
    docs = spark.createDataFrame([(f"text {i % 300}",) for i in range(600)] + [(None,), ("",)], "text string")
    wanted = {f"text {i}" for i in range(0, 300, 7)} | {""}
    keys = docs.where(F.col("text").isin(*wanted)).select(F.xxhash64("text").alias("text_key"))
    assert sorted(r.text for r in near_duplicates.texts_of(docs, keys).collect()) == sorted(wanted)


def test_benchmark_copies(spark):
    draw = random.Random(4)
    items = [rare_words(draw, 40) for _ in range(5)]
    texts = [rare_words(draw, 200) + items[i % 5] + rare_words(draw, 100) for i in range(10)]
    texts += [rare_words(draw, 50) + edited(draw, items[0], 5) + rare_words(draw, 50)] + [rare_words(draw, 300) for _ in range(20)]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated_passages(docs, bench).collect()}
    assert set(found) == {(i, i % 5) for i in range(10)} | {(10, 0)}
    assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 200, 239)
    assert found[10, 0].score < 1
    assert contaminated_passages(docs, bench.limit(0)).count() == 0


def test_benchmark_copies_in_a_tiny_corpus(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    texts = [f"some words before {item} and after", "nothing of the kind stands near the old house", "a third text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [(r.doc_id, r.score, r.first_word) for r in contaminated_passages(docs, bench).collect()] == [(0, 1.0, 3)]


def test_benchmark_item_copied_into_most_rows(spark):
    draw = random.Random(5)
    item, other = rare_words(draw, 30), rare_words(draw, 30)
    texts = [item] * 300 + [edited(draw, item, 4), item[:18], other] + [rare_words(draw, 200) for _ in range(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_passages(docs, bench).collect()}
    assert found == {(i, 0) for i in range(302)} | {(302, 1)}


def test_everyday_half_of_a_short_item_is_no_copy(spark):
    draw = random.Random(9)
    texts = [" ".join(["what is the", *rare_words(draw, 50)]) for _ in range(50)] + ["tell me what is the capital of france"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, "What is the capital of France?")], "item_id long, text string")
    assert [r.doc_id for r in contaminated_passages(docs, bench).collect()] == [50]


def test_an_opening_phrase_of_many_items_is_no_seed(spark):
    draw = random.Random(10)
    opening = "which of the following statements best describes how the".split()
    items = [" ".join(opening + rare_words(draw, 10)) for _ in range(300)]
    texts = [" ".join(rare_words(draw, 50) + opening + rare_words(draw, 50)) for _ in range(20)] + items[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seeds = item_seeds(docs, list(range(300)), pa.array(items))
    assert np.diff(seeds.bounds).max() < 8 and set(seeds.owners) == set(range(300))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_passages(docs, bench).collect()} == {(20 + i, i) for i in range(5)}


def test_edited_copies_are_found(spark):
    draw = random.Random(11)
    items = [prose(draw, draw.randrange(15, 60)) for _ in range(100)]
    texts = [prose(draw, 80) + edited(draw, item, len(item) // 6) + prose(draw, 80) for item in items]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_passages(docs, bench).collect()}
    assert len([1 for doc, item in found if doc == item]) >= 90


def test_quality_votes_on_held_out_texts(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(f"{w}###" if i % 3 == 0 else w for w in prose(draw, 60)), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:120]] + [(5, None), (None, 1)], "doc_id long, quality int")
    out = {r.doc_id: r for r in add_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert np.mean([out[i].predicted == q for i, _, q in rows[120:]]) > 0.95
    assert 0 <= out[999].score <= 1


def test_quality_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in add_quality(docs, fit_quality_model(docs, labels)).collect()] == [(0.5, 0)] * 2
    assert add_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count() == 0
