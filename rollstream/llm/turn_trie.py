"""A trie of conversations: which openings they share, and what storing these once would save.

Depths are halved again and again (the van Emde Boas layout), so that a
conversation of n turns takes about log n steps:

1. Every range of depths is cut in the middle, down to single turns.  The turns
   between a range's start and its cut get one name together, all ranges and
   conversations side by side.  The names of the cuts above a turn, and its own,
   name the prefix that it ends.
2. Equal prefixes are one node.  Totals are first known for ranges of one depth
   each.  Then two neighbouring ranges become one: the totals of the lower tries
   are added to the nodes above them.

Turns are told by two 64-bit hashes of role and text, prefixes likewise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.llm.tables import saved
from rollstream.llm.words import word_count

NAME = ["name1", "name2"]
#: Conversation ids that are written out together.
IDS_AT_ONCE = 1 << 12


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), name1 and name2 (hashes of role and text) and words of each turn.

    A conversation is ordered by ``turn``, null first; turns with the same
    number follow each other in the order of their hashes.  Null roles and texts
    count as empty, and rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("name1"), F.xxhash64(F.lit(1), role, text).alias("name2"),
        word_count(text).alias("words"),
    )
    # A long conversation may lie in several partitions, each with a part of it in order.
    order = ["conv_id", "turn", *NAME]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = saved(placed.drop("turn"), "turns").withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    return placed.join(parts.select("conv_id", "part", shift.alias("shift")), ["conv_id", "part"]).select(
        "conv_id", (F.col("at") + F.col("shift")).alias("position"), *NAME, "words"
    )


def _halves(depth: int) -> Column:
    """Sizes of the halves into which ranges of depths are cut, up to ``depth``."""
    return F.array(*[F.lit(1 << k).cast("bigint") for k in range(max(depth - 1, 1).bit_length())])


def _prefixes(turns: DataFrame, depth: int) -> DataFrame:
    """conv_id, depth, words and the name of the prefix that each turn ends."""
    at = F.col("position") - 1
    # The place counts, so that turns can be put together in any order.
    named = turns.select("conv_id", at.alias("at"), "words", *[F.xxhash64(n, "position").alias(n) for n in NAME])
    sizes = turns.groupBy("conv_id").agg(F.max("position").alias("size"))
    lower = lambda half: F.col("at").bitwiseAND(half) != 0
    block = F.expr("at div (2 * half)").alias("block")
    together = [F.bit_xor(n).alias(n) for n in NAME]
    # Cuts with turns below them.
    needed = lambda half: ~lower(half) & (F.expr("at").bitwiseOR(half) - F.pmod("at", half) < F.col("size"))
    above = named.join(sizes, "conv_id").select("conv_id", "at", *NAME, F.explode(F.filter(_halves(depth), needed)).alias("half"))
    cuts = above.groupBy("conv_id", "half", block).agg(*together)
    below = named.select("conv_id", "at", F.explode(F.filter(_halves(depth), lower)).alias("half")).withColumn("block", block)
    parts = below.join(cuts, ["conv_id", "half", "block"]).select("conv_id", "at", *NAME, F.lit(None).cast("bigint").alias("words"))
    whole = named.select("conv_id", "at", *NAME, "words").unionByName(parts).groupBy("conv_id", "at")
    return whole.agg(*together, F.max("words").alias("words")).select("conv_id", (F.col("at") + 1).alias("depth"), *NAME, "words")


def _digests(ends: DataFrame) -> DataFrame:
    """node, depth and ends_sha256 from the conversations (``conv_id``) that end at each node."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if (row.node, row.depth) != node:
                    if node:
                        rows.append((*node, digest.hexdigest()))
                    node, digest = (row.node, row.depth), hashlib.sha256(row.ids.encode())
                else:
                    digest.update(f",{row.ids}".encode())
            yield pd.DataFrame(rows, columns=["node", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["node", "depth", "ends_sha256"])

    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    some = ends.groupBy("node", "depth", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(ids.alias("ids"))
    # One digest has to read its ids in order, but holds few of them at a time.
    ordered = some.repartition("node", "depth").sortWithinPartitions("node", "depth", "part")
    return ordered.select("node", "depth", "ids").mapInPandas(run, "node bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from ``numbered_turns``.

    ``conversations`` may name all conversations (conv_id) if some have no turn.
    A node is a distinct opening of ``depth`` turns, the root that of none.
    Returns conv_id (the smallest one that starts with it), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below
    it), saved_tokens (words not stored again if each node at or below it is
    stored once) and ends_sha256 (digest of the ids, ascending and joined by
    commas, of the conversations that end there).  Without conversations there
    is no node.  Very long conversations are spread over many tasks.
    """
    turns = saved(turns, "turns")
    everyone = turns.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.filter("conv_id is not null").select("conv_id")).distinct()
    depth = turns.agg(F.max("position")).first()[0] or 0
    paths = saved(_prefixes(turns, depth), "prefixes")
    same = ["depth", *NAME]
    named = paths.groupBy(*same).agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    named = saved(named, "nodes")
    paths = saved(paths.join(named.select(*same, "node"), same).select("conv_id", "depth", "node"), "paths")

    # Every node is named by its smallest conversation, which also has its parent.
    above = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = named.drop(*NAME).join(above, ["node", "depth"], "left")
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = {"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    nodes = saved(nodes.withColumns(own), "nodes")

    totals = list(own)
    half = 1
    while half < depth:
        # Nodes just below a cut hold the totals of their range; add them to all nodes of the range above.
        top = nodes.filter(F.pmod(F.col("depth") - 1, F.lit(2 * half)) == half)
        up = F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1)).alias("depth")
        grafts = top.select(F.col("node").alias("conv_id"), up, *totals).join(paths, ["conv_id", "depth"])
        grafts = grafts.groupBy("node", "depth").agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
        more = {t: F.col(t) + F.coalesce(f"more_{t}", F.lit(0)) for t in totals}
        nodes = saved(nodes.join(grafts, ["node", "depth"], "left").withColumns(more).drop(*[f"more_{t}" for t in totals]), "nodes")
        half *= 2

    all_convs = everyone.agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    first = nodes.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in totals])
    # One row each.
    root = all_convs.join(F.broadcast(first.withColumn("depth", F.lit(0).cast("bigint"))), F.lit(True))
    root = root.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("parent", F.lit(None).cast("bigint"))
    columns = ["node", "depth", "parent", "n_convs", "n_children", *totals]
    least = everyone.agg(F.min("conv_id")).first()[0]
    nodes = nodes.withColumn("parent", F.coalesce("parent", F.lit(least).cast("bigint")))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.node", F.lit(least).cast("bigint")).alias("node")
    )
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.select(*columns).unionByName(root.select(*columns)).join(_digests(ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", *totals, F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )


def stored_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of the stored conversations as they are."""
    return prefix_trie(numbered_turns(spark.read.parquet(f"{base_dir}/conversations.parquet")))
