"""From raw documents to training tokens, in stages that each store their result.

Quality rules drop poor documents, one document of every group of near duplicates
stays, documents that hold copies of test items go, secrets are masked, and what is
left is encoded. Each stage reads only what the stage before it wrote, so a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.decontamination import contaminated_passages
from strideflow.llm.frames import read_table, vocabulary_file
from strideflow.llm.near_duplicates import without_near_duplicates
from strideflow.llm.quality_rules import keep_good, likelihood_weights, trusted_documents
from strideflow.llm.secret_scan import redact_secrets
from strideflow.llm.token_round_trip import encode_texts
from strideflow.workspace import new_run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the rules and read like trusted text."""
    weights = likelihood_weights(docs, trusted_documents(read_table(spark, sf_dir, "labels")))
    return keep_good(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    found = contaminated_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kinds."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_texts(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's stored result."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
