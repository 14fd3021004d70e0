"""Near duplicates by word shingles, through a multi-index search of MinHash signatures.

1. Documents with equal shingle sets become one representative, so copies of
   one text cost nothing further on.
2. Representatives that share a key (``shingles.Signer``) are candidates.  In
   each key's group all are first compared with the smallest id, on their full
   sets.  A group of n near copies takes n - 1 comparisons, not n * n.
3. The smallest id may be an unusual copy that few others match.  Those that
   don't are compared with the member most like it as well: in a group of copies
   of one text that is the one with the fewest changes, which most others match.
4. What may be missing are links between members that are not in one component
   yet.  A bitmap of each set, in which every shingle flips one bit, rules out
   most of them: two bitmaps differ in no more bits than the sets differ in
   shingles.  The remaining pairs are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.components import connected
from rollstream.llm.shingles import Signer, mix, shingle_sets
from rollstream.llm.tables import beside, documents, saved
from rollstream.llm.wordpiece import blocks

BLOCK_BYTES = 1_000_000
#: 64-bit words of a set's parity bitmap.
PARITY_WORDS = 32


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and the shingle set of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for block in blocks([(t or "").encode() for t in batch["text"]], BLOCK_BYTES):
                sets = [s.view(np.int64) for s in shingle_sets(block, width)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].values[at : at + len(block)], "shingles": sets})
                at += len(block)

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, shingles array<bigint>")


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, and its search keys."""
    signer = Signer()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for block in blocks([(t or "").encode() for t in batch["text"]], BLOCK_BYTES):
                sets = shingle_sets(block, width)
                full = [s for s in sets if len(s)]
                keys = iter(signer.keys(signer.signatures(full)) if full else ())
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].values[at : at + len(block)],
                    "n_shingles": [len(s) for s in sets],
                    "sum1": [s.sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "sum2": [mix(s).sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "keys": [next(keys) if len(s) else None for s in sets],
                    "parity": [parity_bits(s) for s in sets],
                })
                at += len(block)

    schema = "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, keys array<bigint>, parity array<bigint>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def _compared(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Rows of a and b with ``n``, the shingles both have, and ``of``, those that either has."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    sets = _sets(docs.join(beside(ids), "doc_id"), width)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("m"))
    return shared.select("a", "b", "n", (F.col("m") - F.col("n")).alias("of"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of rows ``a`` and ``b`` allow a link between their sets."""
    differing = sum(
        (F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i)))) for i in range(PARITY_WORDS)),
        F.lit(0),
    )
    # Linked sets of sizes m and n differ in at most (m + n) * (1 - p) / (1 + p) shingles.
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return F.lit(100 + percent) * differing <= F.lit(100 - percent) * sizes


def _central_pairs(compared: DataFrame, is_link: Column, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of each member that its group's smallest id doesn't match with the member most like that id."""
    likeness = F.struct(F.col("n") / F.col("of"), -F.col("b"))
    central = compared.groupBy("a").agg(F.max_by("b", likeness).alias("central"))
    apart = compared.filter(~is_link).join(central, "a").filter("b <> central").select("b", "central").distinct()
    both = apart.join(sketches.alias("l"), F.col("central") == F.col("l.id")).join(sketches.alias("r"), F.col("b") == F.col("r.id"))
    return both.filter(_may_link("l", "r", percent)).select(F.least("b", "central").alias("a"), F.greatest("b", "central").alias("b")).distinct()


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; groups are what links connect.  Returns doc_id, n_shingles,
    component_id (the smallest id of the group) and kept (whether it is this
    one).  Texts without words link with nothing.  Rows with equal ids count as
    one document with several texts; rows without an id are kept and alone.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = saved(_signed(docs, width), "signed")
    identity = ["n_shingles", "sum1", "sum2"]
    linked = signed.filter("n_shingles > 0 and doc_id is not null")
    same = linked.groupBy(*identity).agg(F.min("doc_id").alias("id"))
    copies = saved(linked.join(same, identity).select("doc_id", "id"), "copies")
    members = linked.join(same.select("id").distinct(), F.col("doc_id") == F.col("id"))
    entries = members.select("id", F.explode("keys").alias("key")).distinct()
    groups = entries.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = saved(entries.join(groups, "key"), "shared-keys")

    is_link = F.lit(100) * F.col("n") >= F.lit(percent) * F.col("of")
    firsts = shared.filter("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    compared = saved(_compared(saved(firsts, "pairs"), docs, width), "compared")
    sketches = members.select("id", "n_shingles", "parity", "keys")
    central = saved(_central_pairs(compared, is_link, sketches, percent), "pairs")
    compared = compared.union(saved(_compared(central, docs, width), "compared"))
    found = compared.filter(is_link).select("a", "b").distinct()
    parts = connected(found)

    placed = shared.filter("n > 2 and id <> least").join(parts, "id", "left")
    placed = placed.select("key", "id", F.coalesce("component", "id").alias("component"))
    # Only groups that hold several components can miss a link.
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    open_ = saved(placed.join(split.select("key"), "key").join(sketches, "id"), "open-groups")
    left, right = open_.alias("l"), open_.alias("r")
    apart = (F.col("l.id") < F.col("r.id")) & (F.col("l.component") != F.col("r.component"))
    # A pair with several keys in common is made once, by the least of them.
    once = F.col("l.key") == F.array_min(F.array_intersect("l.keys", "r.keys"))
    rest = (
        left.join(right, (F.col("l.key") == F.col("r.key")) & apart & _may_link("l", "r", percent) & once)
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .distinct()
    )
    rest = saved(rest.join(compared.select("a", "b"), ["a", "b"], "left_anti"), "pairs")
    more = saved(_compared(rest, docs, width).filter(is_link).select("a", "b"), "compared")
    # Equal ids with several texts join what their texts belong to.
    edges = found.union(more).union(copies.filter("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    final = connected(edges)
    return signed.join(final, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("doc_id"))).alias("kept"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of stored documents that share 80% of their two-word shingles."""
    return near_groups(documents(spark, base_dir), width=2)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per group of near duplicates, all columns unchanged."""
    gone = near_groups(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(beside(saved(gone, "near-copies")), F.col("doc_id") == F.col("__gone"), "left_anti")
