"""From raw documents to token ids: judge, deduplicate, mix and encode.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the documents of the next stage.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm import bpe, exact_dedup, mixing, near_dedup, quality
from rollstream.llm.tables import documents, saved


#: Rows held at once per task, for a session that works on whole texts and their ids.
SHORT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.parquet.columnarReaderBatchSize": "500",
}


def shorten_batches(spark: SparkSession) -> None:
    """Let the session read texts, and pass them to Python, a few at a time.

    Spark and Python both hold whole batches, for every task of an executor.
    """
    for name, value in SHORT_BATCHES.items():
        spark.conf.set(name, value)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; cutoffs come from the stored labels."""
    return quality.good_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    shorten_batches(spark)
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.repeated_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document that the mix takes, decoded again to show that they give its text.

    Returns doc_id, ids and decoded_sha256, the digest of the decoded bytes.
    """
    shorten_batches(spark)
    ranks = bpe.read_ranks()
    # Kept in between, so that no executor holds encoders and decoders at the same time.
    encoded = saved(bpe.encode_texts(docs, ranks), "token-ids")
    decoded = bpe.decode_ids(encoded, ranks)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, base_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), "pipeline")
    return docs
