"""Integer lines: strict parsing and odd/even routing.

A line is an integer only when the whole line is an optional sign and ASCII
digits within the 32-bit range (``+08`` is 8, ``-0`` is 0); anything else
is quarantined with its ``seq``.

Routing sends every value to the main output, even values to a text output
(plain decimal, minus sign only when negative) and odd values, negatives
included, to an integer output.  All three come from one read of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.operators.routing import route, stack_lines
from rollstream.plans._io import load, load_stream, run_to_changelog
from rollstream.plans.records import rejected, tag_integers, valid
from rollstream.sources.tables import NUMBER_LINES, read_lines, stream_table
from rollstream.streaming.changelog import publish_changelog, start_quarantine

# Valid integer lines as DuckDB SQL over a view `number_lines`.
INTEGER_LINE_PARSE_SQL = """
SELECT seq, CAST(line AS INTEGER) AS value
FROM number_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+')
  AND TRY_CAST(line AS HUGEINT) BETWEEN -2147483648 AND 2147483647
"""

# What odd_even_split returns.
ODD_EVEN_SPLIT_SQL = f"""
WITH v AS ({INTEGER_LINE_PARSE_SQL})
SELECT seq, value,
  CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS route,
  CASE WHEN value % 2 = 0 THEN CAST(value AS VARCHAR) END AS even_text
FROM v
"""


def parse_integers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: ``(seq, value)`` and ``(seq, line, reason)``."""
    tagged = tag_integers(lines.select("seq", "line"))
    return (
        valid(tagged).select("seq", "value"),
        rejected(tagged).select("seq", "line", "reason"),
    )


def odd_even(values: DataFrame) -> DataFrame:
    """``(seq, value, route, even_text)`` for parsed integers."""
    even = (F.col("value") % 2) == 0
    return values.select(
        "seq",
        "value",
        F.when(even, F.lit("even")).otherwise(F.lit("odd")).alias("route"),
        F.when(even, F.col("value").cast("string")).alias("even_text"),
    )


def outputs(routed: DataFrame) -> dict[str, DataFrame]:
    """The three typed outputs: main and odd are INT, even is STRING."""
    return route(
        routed,
        {
            "main": (F.lit(True), ["seq", "value"]),
            "even": (F.col("route") == "even", ["seq", F.col("even_text").alias("value")]),
            "odd": (F.col("route") == "odd", ["seq", "value"]),
        },
    )


def output_lines(routed: DataFrame) -> DataFrame:
    """``(seq, output, line)`` for the main, even and odd outputs in one pass."""
    return stack_lines(
        routed,
        {
            "main": F.col("value").cast("string"),
            "even": F.col("even_text"),
            "odd": F.col("value").cast("string"),
        },
        when={"even": F.col("route") == "even", "odd": F.col("route") == "odd"},
        keep=["seq"],
    )


def integer_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_integers(load(spark, base_dir, "number_lines", NUMBER_LINES))[0]


def odd_even_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return odd_even(integer_line_parse(spark, base_dir))


def write_odd_even(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
) -> None:
    """The batch job: ``output=main|even|odd`` text folders from one read."""
    good, bad = parse_integers(read_lines(spark, input_path, "seq", input_format))
    lines = output_lines(odd_even(good))
    lines.sortWithinPartitions("output", "seq").select(
        "output", F.col("line").alias("value")
    ).write.mode("errorifexists").partitionBy("output").text(output_path)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)


def _routed_stream(stream: DataFrame) -> DataFrame:
    return odd_even(parse_integers(stream)[0])


def start_odd_even(
    spark: SparkSession, source: str, output_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream integer lines; append each micro-batch's outputs as text under
    ``output_path/batch_id=<n>/output=main|even|odd`` (replay-safe): even
    values as their text, odd and main values as integers."""
    stream = stream_table(spark, source, NUMBER_LINES, max_files_per_trigger)
    return publish_changelog(
        _routed_stream(stream), output_path, checkpoint, "append", trigger,
        transform=output_lines, text_outputs=True,
    )


def start_number_quarantine(
    spark: SparkSession, source: str, path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream integer lines; append every invalid line ``(seq, line, reason)``."""
    stream = stream_table(spark, source, NUMBER_LINES, max_files_per_trigger)
    return start_quarantine(parse_integers(stream)[1], path, checkpoint, trigger)


def odd_even_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = load_stream(spark, base_dir, "number_lines", NUMBER_LINES)
    log, _ = run_to_changelog(spark, _routed_stream(stream), "odd-even")
    return log.select("seq", "value", "route", "even_text")
