"""Estimates over large token sets: distinct counts and frequent items.

Both aggregate on the map side, so the shuffle carries one small partial
state per task, not the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, column: str, relative_error: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct values of ``column``.

    The estimate ignores repeats, so it can run over data that still holds
    redelivered copies.  With ``relative_error=0.01`` the standard error is
    1 percent; a 5 percent bound is five standard errors.
    """
    return df.agg(
        F.approx_count_distinct(column, relative_error).cast("double").alias("distinct")
    )


#: Items with a counter of their own in a sketch, the most that Spark allows.
TRACKED = 1_000_000


def frequent_items(df: DataFrame, item: str, support: float, tracked: int = TRACKED) -> DataFrame:
    """``(item, est_count)`` of items that make up a share of about ``support`` of all rows.

    All items with at least that share are found, and none with less than half
    of it.  Each task keeps ``tracked`` counters at most, however many different
    items there are.  Counts are exact up to three quarters as many items; with
    more they are off by less than 3.5 / ``tracked`` of all rows.
    """
    listed = int(2 / support) + 1
    found = df.agg(F.expr(f"approx_top_k(`{item}`, {listed}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    each = found.select("total", F.inline("top"))
    # Halfway between the two limits.
    return each.filter(F.col("count") >= F.lit(0.75 * support) * F.col("total")).select(
        F.col("item").alias(item), F.col("count").cast("double").alias("est_count")
    )
