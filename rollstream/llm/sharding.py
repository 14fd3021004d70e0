"""Sharding by a hierarchical weighted hash tree.

A tree has regions, racks and shards.  At each level a row draws one number
per child from a hash of its key and the child's name, scaled by the child's
weight, and follows the smallest.  The smallest of such exponential draws
falls on a child in proportion to its weight, and changing one child's weight
moves rows only between that child and its siblings.

A new shard opens a region of its own, so it takes rows from everywhere and no
row moves between the older shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.tables import documents, running_total


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only shards have a number and no children."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(regions: int = 3, racks: int = 2, shards: int = 4, added: int = 0) -> Node:
    """``regions`` x ``racks`` x ``shards`` equal shards, then ``added`` newer ones."""
    number = 0
    top = []
    for r in range(regions):
        own_racks = []
        for k in range(racks):
            leaves = tuple(Node(f"{r}/{k}/{s}", shard=number + s) for s in range(shards))
            number += shards
            own_racks.append(Node(f"{r}/{k}", leaves))
        top.append(Node(f"{r}", tuple(own_racks)))
    for a in range(added):
        top.append(Node(f"added/{a}", shard=number + a))
    return Node("all", tuple(top))


def _draw(key: Column, node: Node) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(node.weight)


def shard_of(key: Column, node: Node) -> Column:
    """Number of the shard that ``key`` reaches from ``node``; a null key is a key too."""
    if not node.children:
        return F.lit(node.shard)
    # A struct is compared by its draw first, so the least one carries the
    # shard that lies below the child drawn.
    below = [F.struct(_draw(key, c).alias("draw"), shard_of(key, c).alias("shard")) for c in node.children]
    return (F.least(*below) if len(below) > 1 else below[0])["shard"]


def shard_documents(docs: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """Give every document its shard and a place there.

    Returns doc_id, size (UTF-8 bytes of the text, none for null, plus 8 for
    the id), text_crc32, law (``key``: the id and the tree decide), shard, slot
    (0 to the shard's row count less one) and grown_shard (the shard in
    ``grown``).  Repeated rows and equal texts each get a slot; equal ids share
    a shard.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    order = F.xxhash64(F.lit("slot"), "doc_id", "text_crc32")
    slotted = running_total(placed, ["shard"], order, ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards, and where each would go with one more."""
    return shard_documents(documents(spark, base_dir), shard_tree(), shard_tree(added=1))
