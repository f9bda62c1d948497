"""BPE encoding and decoding of documents with a given byte-level vocabulary.

The vocabulary file is read once and broadcast; its size does not depend on the
documents. Every document is encoded inside the task that reads it, so there is no
shuffle and a lost executor costs only its running tasks.

Defined results: a null text has no tokens and decodes to an empty text; special
strings inside a text become their special tokens; columns named token_ids or
decoded are replaced; repeated rows each get their tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.byte_pairs import Encoded, read_vocabulary
from strideflow.llm.frames import add_columns, read_table, vocabulary_file


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add token_ids, the token ids of each whole text, to the table."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        groups = list(vocabulary.value.encode(batch.column(text)))
        counts = np.concatenate([np.diff(g.bounds) for g in groups])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate([g.ids for g in groups]))]

    return add_columns(docs, "token_ids array<int>", compute)


def decode_tokens(docs: DataFrame, vocabulary_path: str, tokens: str = "token_ids") -> DataFrame:
    """Add decoded, the text that each row's tokens stand for, special tokens included."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(tokens)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        return [pa.array(vocabulary.value.decode(Encoded(ids, np.concatenate([[0], np.cumsum(counts)]))), pa.string())]

    return add_columns(docs, "decoded string", compute)


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the decoded text."""
    path = vocabulary_path or vocabulary_file("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, path).drop("text")
    return decode_tokens(tokens, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
