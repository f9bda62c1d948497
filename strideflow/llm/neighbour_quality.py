"""Document quality by the votes of the nearest labelled documents.

Every text is a vector of its letter pairs (case, symbols and layout included) and
of directly repeated words, weighted by how rare they are, and projected onto the
main directions of the labelled texts (latent semantic analysis). The labelled
vectors are broadcast; tasks multiply them with blocks of documents, which gives
the exact cosine of every document with every labelled one, and the nearest vote
with weights that grow with similarity.

The model is fitted on a sample of at most ``sample_rows`` labelled documents, chosen
by a hash of their id, so its size (sample_rows x DIRECTIONS numbers) is bounded.
Only texts enter the vectors.

Defined results: a null or empty text has no direction and gets the share of good
documents in the sample; labels that are null or without a document are not used;
columns named like a result are replaced.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import add_columns, read_table
from strideflow.llm.words import hashed_words, mix, slices, text_buffer

#: Length of the term vectors: hashed letter pairs, and one place for repeated words.
TERMS = 2048
DIRECTIONS = 64
#: Largest number of labelled documents that vote.
SAMPLE_ROWS = 4000
NEIGHBOURS = 25
#: Weight of the sample's share of good documents beside the neighbours' votes, for
#: texts too short to be like any other.
PRIOR_WEIGHT = 2.0
#: Documents that are compared with all labelled ones at a time.
BLOCK = 512
#: Weight of the repeated words beside the many letter pairs.
REPEATS = 10
_PAIR_TERM = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(TERMS - 1)).astype(np.int32)


class QualityModel(NamedTuple):
    """weights: of the terms; directions: TERMS x DIRECTIONS; vectors: of labelled texts."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of the terms of each whole text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]].astype(np.int32)
        if len(part) > 1:
            cells = _PAIR_TERM[part[:-1] << 8 | part[1:]] \
                + np.repeat(np.arange(last - first, dtype=np.int64) * TERMS, np.diff(own))[:-1]
            within = np.ones(len(cells), bool)
            ends = own[1:-1] - 1  # pairs of a text's last byte and the next text's first
            within[ends[(ends >= 0) & (ends < len(cells))]] = False
            out[first:last] = np.bincount(cells[within], minlength=(last - first) * TERMS).reshape(-1, TERMS)
    for found in hashed_words(texts):
        repeated = np.concatenate([[0], np.cumsum(np.append(found.words[1:] == found.words[:-1], False))])
        out[found.first:found.first + len(found.bounds) - 1, -1] = np.diff(repeated[found.bounds])
    np.log1p(out, out=out)
    out[:, -1] *= REPEATS
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(terms: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Weights, main directions (randomised SVD with a fixed seed) and labelled vectors."""
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = unit(terms * weights)
    basis = weighted @ np.random.default_rng(7).normal(size=(TERMS, DIRECTIONS + 16)).astype(np.float32)
    for _ in range(3):
        basis = weighted @ (weighted.T @ np.linalg.qr(basis)[0])
    _, _, right = np.linalg.svd(np.linalg.qr(basis)[0].T @ weighted, full_matrices=False)
    directions = np.ascontiguousarray(right[:DIRECTIONS].T)
    return QualityModel(weights, directions, unit(weighted @ directions), labels.astype(np.float32))


def vote(model: QualityModel, terms: np.ndarray) -> np.ndarray:
    """Share of good labels among the nearest labelled texts, weighted by similarity."""
    scores = np.empty(len(terms))
    prior = float(model.labels.mean())
    for low in range(0, len(terms), BLOCK):
        rows = unit((terms[low:low + BLOCK] * model.weights) @ model.directions)
        cosines = rows @ model.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 8
        scores[low:low + BLOCK] = ((weight * model.labels[nearest]).sum(axis=1) + PRIOR_WEIGHT * prior) \
            / (weight.sum(axis=1) + PRIOR_WEIGHT)
    return np.clip(scores, 0, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, quality 0 or 1). Without any
    labelled document every score is 0.5."""
    sample = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_rows rows at most

    def terms(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in term_counts(batch.column("text"))], pa.binary())]

    rows = add_columns(labelled, "terms binary", terms, drop=("text",)).toArrow().sort_by("doc_id")
    if not rows.num_rows:  # one undecided vote that is like no text
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, DIRECTIONS), np.float32),
                            np.zeros((1, DIRECTIONS), np.float32), np.full(1, 0.5, np.float32))
    counts = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    return fit(counts, rows["quality"].to_numpy())


def add_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from the threshold on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text")
        scores = np.concatenate([vote(shared.value, term_counts(texts.slice(at, 2 * BLOCK)))
                                 for at in range(0, len(texts), 2 * BLOCK)])
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(docs, "score double, predicted int", compute, drop)


def id_fold(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id's decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality score and prediction; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return add_quality(docs.withColumn("held_out", held_out), model, drop=("text",))
