"""Joining intervals that lie close together, such as runs of offsets or times of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: Column,
    sums: Sequence[str] = (),
    within: Column | None = None,
) -> DataFrame:
    """One row per stretch of a key's intervals, with the sums of their ``sums`` columns.

    An interval belongs to the stretch before it if it starts no later than
    ``gap`` after that stretch's end.  The result doesn't depend on how the
    intervals were cut or merged before, so merged parts can be merged again.

    ``within`` names the range that an interval lies in.  Intervals are then
    merged range by range first, so that one key's rows are spread over many
    tasks and only the stretches of the ranges meet in one.
    """
    if within is not None:
        ranged = df.withColumn("__range", within)
        df = merge_intervals(ranged, [*keys, "__range"], start, end, gap, sums).drop("__range")
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(start) <= reached + gap, 0).otherwise(1)
    marked = df.withColumn("__begins", begins)
    marked = marked.withColumn("__stretch", F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        marked.groupBy(*keys, "__stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *[F.sum(c).alias(c) for c in sums])
        .drop("__stretch")
    )
