"""How broker messages arrive: unbroken runs of offsets, and how late messages are, per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.operators.aggregates import max_of, rolling, sum_of
from rollstream.plans._io import load
from rollstream.sources.tables import TOPIC_MESSAGES

PARTITION = ["topic", "partition"]
#: Offsets of one partition that a single task puts in order.
OFFSET_BUCKET = 1 << 16


def _merged(runs: DataFrame) -> DataFrame:
    return runs.agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("copies").alias("copies"),
        F.sum("tombstones").alias("tombstones"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def offset_runs(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """One row per unbroken run of offsets; a missing offset separates two runs.

    Returns topic, partition, first_offset, last_offset, copies (rows beyond
    the first of each message), tombstones (messages without a value), and the
    earliest and latest timestamp.  Runs are found within ranges of ``bucket``
    offsets, so a busy partition is spread over many tasks; only the runs that
    touch the edge of a range, two per range at most, are then put together.
    """
    messages = records.groupBy(*PARTITION, "offset").agg(
        (F.count(F.lit(1)) - 1).alias("copies"),
        F.max(F.col("value").isNull().cast("bigint")).alias("tombstones"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    messages = messages.withColumn("__range", F.floor(F.col("offset") / F.lit(bucket)))
    # Consecutive offsets keep the same distance from their row numbers.
    place = F.row_number().over(Window.partitionBy(*PARTITION, "__range").orderBy("offset"))
    parts = messages.withColumn("__run", F.col("offset") - place)
    parts = parts.withColumns({"first_offset": F.col("offset"), "last_offset": F.col("offset")})
    runs = _merged(parts.groupBy(*PARTITION, "__range", "__run")).drop("__range", "__run")

    at_edge = (F.pmod("first_offset", F.lit(bucket)) == 0) | (F.pmod("last_offset", F.lit(bucket)) == bucket - 1)
    order = Window.partitionBy(*PARTITION).orderBy("first_offset")
    begins = F.col("first_offset") != F.coalesce(F.lag("last_offset").over(order) + 1, F.lit(-1))
    edges = runs.filter(at_edge).withColumn("__begins", begins.cast("bigint"))
    edges = edges.withColumn("__run", F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.filter(~at_edge).unionByName(_merged(edges.groupBy(*PARTITION, "__run")).drop("__run"))


def topic_offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of offsets in the stored messages, to show lost messages as gaps."""
    return offset_runs(load(spark, base_dir, "topic_messages", TOPIC_MESSAGES))


def lateness(records: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """How far messages lag behind newer ones with a smaller offset, to choose a stream's watermark.

    A message's delay is the latest timestamp up to it minus its own, in
    microseconds.  Returns topic, partition, messages, late (those with a delay
    above 0), delay_99 (the smallest delay that at least 99% don't exceed) and
    delay_max.  Copies of a message count once.  ``bucket`` offsets of a
    partition, or a second of delays, are put in order by one task.
    """
    messages = records.groupBy(*PARTITION, "offset").agg(F.max("timestamp").alias("timestamp"))
    latest = rolling(messages, PARTITION, ["offset"], [max_of("timestamp", "latest")], bucket_width=bucket)
    delay = (F.unix_micros("latest") - F.unix_micros("timestamp")).alias("delay")
    delays = latest.groupBy(*PARTITION, delay).agg(F.count(F.lit(1)).alias("n"))
    reached = rolling(delays, PARTITION, ["delay"], [sum_of("n", "reached")], bucket_width=1_000_000)
    whole = delays.groupBy(*PARTITION).agg(F.sum("n").alias("messages"))
    enough = F.col("reached") * 100 >= F.col("messages") * 99
    return reached.join(whole, PARTITION).groupBy(*PARTITION).agg(
        F.max("messages").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("delay") > 0, F.col("n"))), F.lit(0)).alias("late"),
        F.min(F.when(enough, F.col("delay"))).alias("delay_99"),
        F.max("delay").alias("delay_max"),
    )


def topic_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late the stored messages of each topic partition are."""
    return lateness(load(spark, base_dir, "topic_messages", TOPIC_MESSAGES))
