"""Messages that a stream has not seen before, told by runs of received offsets.

A broker may deliver a message again much later.  Instead of the id of every
message, a stream keeps the unbroken runs of offsets it has received, so what
it keeps grows with the number of gaps and not with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollstream.operators.intervals import merge_intervals
from rollstream.streaming.kept import KeptTable

PARTITION = ["topic", "partition"]
RUNS = "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT"
#: Offsets of a partition that one task puts in order.
RANGE = 1 << 16
#: Offsets that are looked up together among the runs.
LOOKUP = 1 << 12


def _merged(runs: DataFrame) -> DataFrame:
    return merge_intervals(runs, PARTITION, "first_offset", "last_offset", F.lit(1))


def runs_of(messages: DataFrame, width: int = RANGE) -> DataFrame:
    """The unbroken runs of offsets in ``messages``; copies make no difference."""
    points = messages.select(*PARTITION, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    within = F.floor(F.col("first_offset") / F.lit(width))
    return merge_intervals(points.distinct(), PARTITION, "first_offset", "last_offset", F.lit(1), within=within)


def not_in_runs(messages: DataFrame, runs: DataFrame, width: int = LOOKUP) -> DataFrame:
    """``messages`` whose offset lies in none of ``runs``, which must not overlap.

    Each range of ``width`` offsets with a message gets the runs that reach
    into it: those that start there and the last one to start before it.
    """
    of = lambda offset: F.floor(F.col(offset) / F.lit(width))
    ranges = messages.select(*PARTITION, of("offset").alias("range")).distinct()
    run = F.struct("first_offset", "last_offset")
    nothing = F.lit(None)
    marks = runs.select(*PARTITION, F.col("first_offset").alias("at"), run.alias("run"), nothing.cast("bigint").alias("range"))
    asked = ranges.select(*PARTITION, (F.col("range") * width).alias("at"), nothing.cast(marks.schema["run"].dataType).alias("run"), "range")
    latest = F.last("run", ignorenulls=True).over(Window.partitionBy(*PARTITION).orderBy("at"))
    reaching = marks.union(asked).withColumn("run", latest).filter("range is not null and run.last_offset >= at")
    starting = runs.withColumn("range", of("first_offset"))
    known = reaching.select(*PARTITION, "range", "run.*").unionByName(starting).alias("k")
    rows = messages.withColumn("__range", of("offset")).alias("m")
    same = [F.col(f"m.{c}") == F.col(f"k.{c}") for c in PARTITION] + [F.col("m.__range") == F.col("k.range")]
    inside = F.col("m.offset").between(F.col("k.first_offset"), F.col("k.last_offset"))
    return rows.join(known, [*same, inside], "left_anti").drop("__range")


def first_deliveries(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Messages of a micro-batch that no earlier one held, each once.

    ``batch`` has topic, partition and offset beside its other columns, and
    copies of a message are equal in all of them.  It should hold tombstones
    too: a message left out before would be a gap.
    """
    table = KeptTable(batch.sparkSession, f"{folder}/received", RUNS, _merged)
    earlier = table.before(batch_id)
    table.add(runs_of(batch), batch_id)
    once = batch.distinct()
    return not_in_runs(once, _merged(earlier)) if batch_id else once
