"""Every raw line the parsing jobs reject, with the reason.

Person and location lines need two fields with an integer field 0; sales
lines five fields with an integer field 4; number lines must be integers.
``reason`` is ``short`` for too few fields, else ``bad_int``.  Together with
the parsed rows of each table, these rows cover every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.plans._io import load
from rollstream.plans.records import rejected, tag_id_value, tag_integers, tag_sales
from rollstream.sources.tables import LOCATION_LINES, NUMBER_LINES, PERSON_LINES, PROFIT_LINES

# What rejected_lines returns, over views of the four line tables.
REJECTED_LINES_SQL = """
WITH idv AS (
  SELECT 'person_lines' AS source, line_id AS line_no, line FROM person_lines
  UNION ALL
  SELECT 'location_lines', line_id, line FROM location_lines
), idp AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM idv
), sales AS (
  SELECT 'profit_lines' AS source, seq AS line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profit_lines
)
SELECT source, line_no, line,
       CASE WHEN len(f) < 2 THEN 'short' ELSE 'bad_int' END AS reason
FROM idp
WHERE len(f) < 2 OR NOT (regexp_full_match(f[1], '[+-]?[0-9]+')
                         AND coalesce(TRY_CAST(f[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT source, line_no, line,
       CASE WHEN len(f) < 5 THEN 'short' ELSE 'bad_int' END
FROM sales
WHERE len(f) < 5 OR NOT (regexp_full_match(f[5], '[+-]?[0-9]+')
                         AND coalesce(TRY_CAST(f[5] AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT 'number_lines', seq, line, 'bad_int'
FROM number_lines
WHERE NOT (regexp_full_match(line, '[+-]?[0-9]+')
           AND coalesce(TRY_CAST(line AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))
"""


def _report(tagged: DataFrame, source: str, position: str) -> DataFrame:
    return rejected(tagged).select(
        F.lit(source).alias("source"),
        F.col(position).alias("line_no"),
        "line",
        "reason",
    )


def rejected_lines_of(
    persons: DataFrame, locations: DataFrame, sales: DataFrame, numbers: DataFrame
) -> DataFrame:
    """``(source, line_no, line, reason)`` for the four raw line tables."""
    return (
        _report(tag_id_value(persons.select("line_id", "line")), "person_lines", "line_id")
        .unionByName(_report(tag_id_value(locations.select("line_id", "line")), "location_lines", "line_id"))
        .unionByName(_report(tag_sales(sales.select("seq", "line")), "profit_lines", "seq"))
        .unionByName(_report(tag_integers(numbers.select("seq", "line")), "number_lines", "seq"))
    )


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_lines_of(
        load(spark, base_dir, "person_lines", PERSON_LINES),
        load(spark, base_dir, "location_lines", LOCATION_LINES),
        load(spark, base_dir, "profit_lines", PROFIT_LINES),
        load(spark, base_dir, "number_lines", NUMBER_LINES),
    )
