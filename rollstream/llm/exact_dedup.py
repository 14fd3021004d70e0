"""Exact duplicates, found with a cuckoo-filter index over text digests.

Copies are first merged where they are read, so a text that makes up a third
of all rows costs one row per task in the shuffle.  The merged rows are then
dealt out by digest and merged again.  Either pass holds a bounded number of
live digests: beyond it all but the one just read are written out and deleted
from the index.  The second pass reads in digest order, so a deleted digest
cannot come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.cuckoo import DigestIndex
from rollstream.llm.tables import documents

MAX_LIVE = 100_000
GROUPS = "digest binary, keep_id bigint, group_size bigint"


def merge_copies(batches: Iterator[pd.DataFrame], max_live: int = MAX_LIVE) -> Iterator[pd.DataFrame]:
    """Merge rows of equal digest: the largest id stays and sizes add up."""
    index = DigestIndex(max_live)

    def release(stays: bytes | None = None) -> pd.DataFrame:
        rows = [(d, *index.delete(d)) for d in list(index) if d != stays]
        return pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"]).astype({"keep_id": "Int64"})

    for batch in batches:
        ids = batch["keep_id"].astype("Int64").astype(object).where(batch["keep_id"].notna(), None)
        for digest, doc_id, size in zip(batch["digest"], ids, batch["group_size"]):
            digest = bytes(digest)
            known = index.get(digest)
            if known is not None:
                doc_id = max((x for x in (known[0], doc_id) if x is not None), default=None)
                size += known[1]
            index.put(digest, (doc_id, size))
            if len(index) > max_live:
                yield release(digest)
    if len(index):
        yield release()


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def copy_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest of rows of doc_id and digest: digest, keep_id, group_size."""
    single = digests.select("digest", F.col("doc_id").cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    merged = single.mapInPandas(merge_copies, GROUPS)
    return merged.repartition("digest").sortWithinPartitions("digest").mapInPandas(merge_copies, GROUPS)


def mark_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every document.

    Returns doc_id, keep_id (the largest id with the same text), group_size,
    kept and text_sha256.  Texts are equal when identical; null counts as
    empty.  Rows without an id are kept only where no row of the group has one.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    return digests.join(copy_groups(digests), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def marked_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored documents repeat another one's text."""
    return mark_copies(documents(spark, base_dir))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text, the one with the largest id, all columns unchanged."""
    digest = text_digest(F.col("text"))
    stay = copy_groups(docs.select("doc_id", digest.alias("digest")))
    keys = lambda doc_id, d: [F.coalesce(doc_id, F.lit(0)).alias("__id"), doc_id.isNull().alias("__no_id"), d.alias("__digest")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), *keys(F.col("doc_id"), digest))
    # The id is part of the join key, which spreads the copies of one text.
    held = rows.join(stay.select(*keys(F.col("keep_id"), F.col("digest"))), ["__id", "__no_id", "__digest"], "left_semi")
    # A row stored twice has the same id and text.
    return held.dropDuplicates(["__id", "__no_id", "__digest"]).select("__row.*")
