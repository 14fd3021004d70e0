"""Name counts: lines that start with ``N``, counted whole.

The whole line is the key; nothing is trimmed, split or case-folded, so
``Nerio``, `` Nerio`` and ``Nerio Nerio`` are three different names and a
line starting with a lower-case ``n`` is not counted.

- ``count_names``: final count per name (batch).
- ``running_name_counts``: for every kept line, its name's count so far in
  ``line_id`` order (batch).
- ``start_live_name_count`` / ``start_name_totals_stream``: the same two as
  streams that publish to a changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.text import delimited_line
from rollstream.operators import aggregates as agg
from rollstream.operators.filters import filter_prefix
from rollstream.plans._io import load, load_stream, run_started, run_to_changelog
from rollstream.sources.tables import (
    NAME_LINES, numbered_text_lines, read_lines, stream_table, stream_text_lines, text_lines,
)
from rollstream.streaming.changelog import latest_per_key, publish_changelog
from rollstream.streaming.running import publish_running

PREFIX = "N"

# What name_count returns, over a view `name_lines`.
NAME_COUNT_SQL = """
SELECT line AS name, count(*) AS count
FROM name_lines
WHERE starts_with(line, 'N')
GROUP BY line
"""

# What rolling_name_count returns, over a view `name_lines`.
ROLLING_NAME_COUNT_SQL = """
SELECT line_id, line AS name,
       count(*) OVER (PARTITION BY line ORDER BY line_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM name_lines
WHERE starts_with(line, 'N')
"""


def count_names(lines: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """``(name, count)``: how often each whole line starting with ``prefix`` occurs."""
    kept = filter_prefix(lines.select("line"), "line", prefix)
    return kept.groupBy("line").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("line").alias("name"), "count"
    )


def text_line_count(spark: SparkSession, path: str, prefix: str = PREFIX) -> DataFrame:
    """``(name, count, first_line, last_line)`` of raw text files.

    All lines are numbered from 1 in file order, on across files, so the same
    lines give the same result however they are cut into files.
    """
    kept = filter_prefix(numbered_text_lines(spark, path, "line_no"), "line", prefix)
    # The numbering counts from 0.
    return kept.groupBy(F.col("line").alias("name")).agg(
        F.count(F.lit(1)).alias("count"),
        (F.min("line_no") + 1).alias("first_line"),
        (F.max("line_no") + 1).alias("last_line"),
    )


def running_name_counts(
    lines: DataFrame, prefix: str = PREFIX, bucket_width: int = agg.DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """``(line_id, name, count)``: each kept line with its name's count so far."""
    kept = filter_prefix(lines.select("line_id", "line"), "line", prefix)
    out = agg.rolling(kept, ["line"], ["line_id"], [agg.count("count")], bucket_width=bucket_width)
    return out.select("line_id", F.col("line").alias("name"), "count")


def name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of each name in the stored ``name_lines`` table."""
    return count_names(load(spark, base_dir, "name_lines", NAME_LINES))


def rolling_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each name in ``line_id`` order over ``name_lines``."""
    return running_name_counts(load(spark, base_dir, "name_lines", NAME_LINES))


def write_name_count(
    spark: SparkSession,
    input_path: str,
    output_path: str | None,
    prefix: str = PREFIX,
    input_format: str = "parquet",
) -> bool:
    """The batch job: write ``name count`` lines; refuse an existing output.

    ``input_format`` is ``parquet`` (a stored line table) or ``text`` (raw
    text files).  With no output path nothing runs and ``False`` is returned.
    """
    if not output_path:
        return False
    # The count needs no line numbers, so text files are read once.
    stored = input_format != "text"
    rows = read_lines(spark, input_path, "line_id") if stored else text_lines(spark, input_path)
    counts = count_names(rows, prefix)
    lines = counts.select(delimited_line("name", "count", sep=" ").alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(output_path)
    return True


def _publish_counts(
    stream: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None, prefix: str = PREFIX
) -> StreamingQuery:
    kept = filter_prefix(stream.select("line_id", "line"), "line", prefix)
    return publish_running(
        kept, ["line"], ["line_id"], [agg.count("count")], changelog, checkpoint, trigger,
        finish=lambda df: df.select("line_id", F.col("line").alias("name"), "count"),
    )


def _totals_stream(stream: DataFrame, prefix: str) -> DataFrame:
    return count_names(stream, prefix)


def start_live_name_count(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    prefix: str = PREFIX,
) -> StreamingQuery:
    """Stream name lines from a watched location; publish each running count."""
    stream = stream_table(spark, source, NAME_LINES, max_files_per_trigger)
    return _publish_counts(stream, changelog, checkpoint, trigger, prefix)


def start_name_totals_stream(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    prefix: str = PREFIX,
    input_format: str = "parquet",
) -> StreamingQuery:
    """Stream name lines; after each micro-batch publish every changed total.

    ``input_format="text"`` watches a folder of raw text files instead of a
    stored line table (totals need no line order).
    """
    if input_format == "text":
        stream = stream_text_lines(spark, source, max_files_per_trigger)
    else:
        stream = stream_table(spark, source, NAME_LINES, max_files_per_trigger)
    return publish_changelog(_totals_stream(stream, prefix), changelog, checkpoint, "update", trigger)


def live_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live name count run over the stored table until caught up.

    Returns every published changelog row: ``(line_id, name, count)``.
    """
    stream = load_stream(spark, base_dir, "name_lines", NAME_LINES)
    start = lambda log, checkpoint: _publish_counts(stream, log, checkpoint)
    log = run_started(spark, start, "line_id BIGINT, name STRING, count BIGINT", "live-name-count")
    return log.select("line_id", "name", "count")


def name_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming name totals over the stored table; the latest total per name."""
    stream = load_stream(spark, base_dir, "name_lines", NAME_LINES)
    log, _ = run_to_changelog(spark, _totals_stream(stream, PREFIX), "name-count-stream", "update")
    return latest_per_key(log, ["name"]).select("name", "count")
