"""BPE encoding, decoding and counts against the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strideflow.llm.byte_pairs import read_vocabulary
from strideflow.llm.frames import vocabulary_file
from strideflow.llm.token_counts import add_token_counts, count_tokens, whole_tokens
from strideflow.llm.token_round_trip import decode_tokens, encode_texts

PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "'ll", "é", "日本", "١", "23", "!", "<|endoftext|>", "<|endof", "text|>",
         "\x1c", "\x85", "　", "😀", "\x00", "²", "\r\n", "A", "ing", "...", "​"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(3000)] \
        + ["", "a" * 5000, "xyzzy" * 700, " " * 300, "<|endoftext|>"]


def test_tokens_equal_the_library(path, texts):
    vocabulary, library = read_vocabulary(path), Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got, decoded = [], []
    for found in vocabulary.encode(pa.array(texts)):
        got += [found.ids[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        decoded += vocabulary.decode(found)
    assert got == expected
    assert decoded == texts
    assert count_tokens(vocabulary, whole_tokens(vocabulary), pa.array(texts)).tolist() == list(map(len, expected))


def test_whole_tokens_encode_alone(path):
    vocabulary, library = read_vocabulary(path), Tokenizer.from_file(path)
    whole = whole_tokens(vocabulary).to_pylist()
    assert len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in library.encode_batch(whole[::50], add_special_tokens=False))


def test_tables_with_nulls_repeats_and_clashing_names(spark, path):
    rows = [(1, "two words", "x", "old"), (1, "two words", "x", "old"), (None, None, None, None), (3, "", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, TOKEN_IDS string, n_tokens string")
    out = decode_tokens(encode_texts(docs, path), path)
    assert out.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    assert sorted((r.decoded, len(r.token_ids)) for r in out.collect()) == [("", 0), ("", 0), ("two words", 2), ("two words", 2)]
    counts = add_token_counts(docs, path)
    assert sorted((r.n_bytes, r.n_tokens) for r in counts.collect()) == [(0, 0), (0, 0), (9, 2), (9, 2)]
    assert encode_texts(docs.limit(0), path).count() == 0
