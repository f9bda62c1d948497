"""Token counts of documents without tokenising every word.

When the vocabulary is loaded, every vocabulary string is encoded once. Those that
come back as a single pre-token with a single token are proven whole tokens: in a
text, a pre-token equal to one of them counts one and is never merged. Only the
remaining distinct pre-tokens of a batch go through the merges.

Defined results: a null or empty text has 0 tokens; special strings inside a text
count as one token; columns named like a result are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.byte_pairs import PATTERN, BytePairVocabulary, read_vocabulary
from strideflow.llm.frames import add_columns, read_table, vocabulary_file


def whole_tokens(vocabulary: BytePairVocabulary) -> pa.Array:
    """The vocabulary strings that encode alone as one token, whichever text they stand in."""
    texts = []
    for string in vocabulary.strings:
        try:
            text = string.decode()
        except UnicodeDecodeError:  # part of a character, so never a pre-token
            continue
        if text and text not in vocabulary.special and PATTERN.findall(text) == [text]:
            texts.append(text)
    counts = np.diff(vocabulary.merge([t.encode() for t in texts]).bounds)
    return pa.array([t for t, n in zip(texts, counts) if n == 1] + list(vocabulary.special), pa.large_string())


def count_tokens(vocabulary: BytePairVocabulary, whole: pa.Array, texts: pa.Array) -> np.ndarray:
    """Number of tokens of each text."""
    found = [np.zeros(0, np.int64)]
    for pieces, index, bounds in vocabulary.pieces(texts):
        words, of_piece, piece_bounds = vocabulary.pretokens(pieces)
        counts = np.ones(len(words), np.int64)
        rest = np.flatnonzero(~pc.is_in(words, whole).to_numpy(zero_copy_only=False))
        merged = vocabulary.merge(words.take(pa.array(rest)).cast(pa.large_binary()).to_pylist())
        counts[rest] = np.diff(merged.bounds)
        for own, own_bounds in ((of_piece, piece_bounds), (index, bounds)):
            counts = np.diff(np.concatenate([[0], np.cumsum(counts[own])])[own_bounds])
        found.append(counts)
    return np.concatenate(found)


def add_token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text",
                     drop: tuple[str, ...] = ()) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens of each whole text to the table."""
    vocabulary = read_vocabulary(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        return [pc.binary_length(texts).fill_null(0).cast(pa.int64()), pa.array(count_tokens(*shared.value, texts))]

    return add_columns(docs, "n_bytes long, n_tokens long", compute, drop)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than a context of limit holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_token_counts(docs, vocabulary_path or vocabulary_file("byte_bpe_50k.json"), drop=("text",)) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
