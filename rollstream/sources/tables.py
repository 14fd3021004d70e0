"""Stored inputs, always read with an explicit schema.

Each job's input is a table of raw lines (one row per line of a text file,
never parsed or trimmed) with a position column, or broker records in the
Kafka record layout.  Tables are Parquet, so filters on ``line``/``topic``
and column pruning reach the scan.

A table may be a single file or a folder of part files.  Streams always read
a folder or glob, because Spark's file stream source lists a location; a
single file is addressed through a one-file glob.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw name lines: position and text.
NAME_LINES = "line_id BIGINT, line STRING"
# Raw `id,name` lines.
PERSON_LINES = "line_id BIGINT, line STRING"
# Raw `id,place` lines.
LOCATION_LINES = "line_id BIGINT, line STRING"
# Raw `date,month,category,product,profit` lines.
PROFIT_LINES = "seq BIGINT, line STRING"
# One integer per line.
NUMBER_LINES = "seq BIGINT, line STRING"
# Starting points of the count-to-ten loop.
LOOP_SEEDS = "seed_id BIGINT, value BIGINT, steps INT"
# Broker records in Spark's Kafka source layout.
TOPIC_MESSAGES = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
# Users to load into a relational table.
USER_ROWS = "id INT, name STRING"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored under ``base_dir`` as ``name.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Batch read of a Parquet table with the given schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, asked of Hadoop's file system so
    that cluster storage (HDFS, object stores) is handled like local disk."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.isFile(hpath))
    except Exception:
        local = path[len("file:"):] if path.startswith("file:") else path
        return os.path.isfile(local)


def _stream_location(spark: SparkSession, path: str) -> str:
    if _is_file(spark, path):
        head, tail = path.rstrip("/").rsplit("/", 1)
        # A one-file glob: the stream source lists it like a folder.
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream; new files are new micro-batches.

    Files are taken in modification-time order.  ``max_files_per_trigger``
    bounds the size of each micro-batch, and with it the rows any stateful
    group sees at once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_location(spark, path))


def numbered_text_lines(spark: SparkSession, path: str, position: str = "line_id") -> DataFrame:
    """Raw text files as ``(position, line)``, numbered densely in file order.

    Files are taken in path order and lines in their order within a file,
    so the result has the same shape as a stored line table.  The numbering
    needs one small aggregate per file split (its line count and first row
    id), whose running sum gives each split's first line number; no line is
    moved to the driver or to a single task.
    """
    raw = text_lines(spark, path)
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("row").alias("__first")
    )
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "block", "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
    )
    return raw.join(splits, ["file", "block"]).select(
        (F.col("__start") + F.col("row") - F.col("__first")).alias(position), "line"
    )


def read_lines(spark: SparkSession, path: str, position: str, fmt: str = "parquet") -> DataFrame:
    """A line table: stored Parquet ``(position, line)`` or raw text files."""
    if fmt == "text":
        return numbered_text_lines(spark, path, position)
    return read_table(spark, path, f"{position} BIGINT, line STRING")


def _line() -> Column:
    """The text of a line without the carriage return that may end it."""
    return F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text files as a stream of ``line``; see ``text_lines``."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(_stream_location(spark, path)).select(_line().alias("line"))


def text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Raw text files as ``(file, block, row, line)``, one row per line.

    A line ends at a newline only.  One carriage return just before it is
    dropped, any other belongs to the text, and nothing is trimmed.  In
    batch, ``(file, block, row)`` orders the lines as they appear in their
    files (``row`` increases within a split), so it can serve as the order of
    a running aggregate and ``(file, block)`` as its bucket.  A stream has no
    row position; add a sequence field to the data when order matters.
    """
    if streaming:
        return stream_text_lines(spark, path)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        _line().alias("line"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP connection, as a stream of ``line``.

    Spark's socket source is not replayable, so a query on it cannot resume
    from a checkpoint after a failure; for production, watch a folder
    (``stream_table`` / ``text_lines(streaming=True)``) or read a topic.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .load()
        .select(F.col("value").alias("line"))
    )
