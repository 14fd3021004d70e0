"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.tables import saved


def _towards_least(neighbours: DataFrame) -> DataFrame:
    """Rows of u and v with ``least``, the smallest of u and all its v."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("least"))
    return neighbours.join(least, "u").withColumn("least", F.least("u", "least"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: rows of id and component.

    ``links`` has columns a and b.  Each pass hangs the larger neighbours of
    every node, then the smaller ones, on the smallest (alternating large and
    small stars), until every component is a star.  Passes grow with the
    logarithm of a component's size and write their links to a table.
    """
    edges = saved(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    # The same links before and after a pass: nothing moved.
    sign = lambda links: links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = sign(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _towards_least(large)
        hung = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            small.select("u", F.col("least").alias("v"))
        )
        edges = saved(hung.filter("u <> v").distinct(), "links")
        now = sign(edges)
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
