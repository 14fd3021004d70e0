"""Persons and locations: parse ``id,text`` lines and join them on id.

Both inputs are raw lines.  A line is valid when, after trailing empty
fields are dropped, it has at least two fields and field 0 is strictly a
32-bit integer; field 1 is kept exactly (spaces, case, Unicode) and later
fields are ignored.  Invalid lines are quarantined with their source and
line id.

The joins pair every valid person row with every valid location row of the
same id (repeats multiply); outer joins add the unmatched rows of the kept
side with the text ``NULL`` for the missing side, the id taken from the side
that exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions.text import delimited_line
from rollstream.operators.joins import join_filled
from rollstream.plans._io import load
from rollstream.plans.records import rejected, tag_id_value, valid
from rollstream.sources.tables import LOCATION_LINES, PERSON_LINES, read_lines

MISSING = "NULL"

# Parsed rows of one line table, as a DuckDB macro over a view with
# (line_id, line); shared by the join and parse checks.
PARSED_ID_VALUE_SQL = """
WITH stripped AS (
  SELECT line_id, line, regexp_replace(line, ',+$', '') AS s FROM {table}
), parts AS (
  SELECT line_id, line, string_split(s, ',') AS f FROM stripped
)
SELECT line_id,
       CAST(f[1] AS INTEGER) AS id,
       f[2] AS value
FROM parts
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
"""

# What id_value_parse returns, over views `person_lines` and `location_lines`.
ID_VALUE_PARSE_SQL = (
    "SELECT 'person' AS source, * FROM ("
    + PARSED_ID_VALUE_SQL.format(table="person_lines")
    + ") UNION ALL SELECT 'location' AS source, * FROM ("
    + PARSED_ID_VALUE_SQL.format(table="location_lines")
    + ")"
)

_P = "(" + PARSED_ID_VALUE_SQL.format(table="person_lines") + ")"
_L = "(" + PARSED_ID_VALUE_SQL.format(table="location_lines") + ")"

# What person_location_inner_join returns.
PERSON_LOCATION_INNER_JOIN_SQL = f"""
SELECT p.id, p.value AS name, l.value AS place
FROM {_P} p JOIN {_L} l ON p.id = l.id
"""

# What person_location_left_join returns.
PERSON_LOCATION_LEFT_JOIN_SQL = f"""
SELECT p.id, p.value AS name, CASE WHEN l.line_id IS NULL THEN 'NULL' ELSE l.value END AS place
FROM {_P} p LEFT JOIN {_L} l ON p.id = l.id
"""

# What person_location_right_join returns.
PERSON_LOCATION_RIGHT_JOIN_SQL = f"""
SELECT l.id, CASE WHEN p.line_id IS NULL THEN 'NULL' ELSE p.value END AS name, l.value AS place
FROM {_P} p RIGHT JOIN {_L} l ON p.id = l.id
"""

# What person_location_join (full outer) returns.
PERSON_LOCATION_JOIN_SQL = f"""
SELECT coalesce(p.id, l.id) AS id,
       CASE WHEN p.line_id IS NULL THEN 'NULL' ELSE p.value END AS name,
       CASE WHEN l.line_id IS NULL THEN 'NULL' ELSE l.value END AS place
FROM {_P} p FULL OUTER JOIN {_L} l ON p.id = l.id
"""


# What person_directory returns, over views `person_lines` and `location_lines`.
PERSON_DIRECTORY_SQL = f"""
WITH both_lines AS (
  SELECT id, line_id, value AS name, NULL AS place FROM {_P} p
  UNION ALL
  SELECT id, line_id, NULL, value FROM {_L} l
)
SELECT id,
       coalesce(arg_max(name, line_id) FILTER (name IS NOT NULL), 'NULL') AS name,
       coalesce(arg_max(place, line_id) FILTER (place IS NOT NULL), 'NULL') AS place,
       count(DISTINCT name) AS names, count(DISTINCT place) AS places
FROM both_lines GROUP BY id
"""


def parse_id_values(
    lines: DataFrame, source: str, value_name: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` for one line table.

    valid: ``(source, line_id, id, <value_name>)``; quarantine: ``(source,
    line_id, line, reason)``.
    """
    tagged = tag_id_value(lines.select("line_id", "line"), value_name=value_name).withColumn(
        "source", F.lit(source)
    )
    # A valid line always has an id; saying so lets the inner and anti joins
    # share one shuffle of these rows.
    good = valid(tagged).filter(F.col("id").isNotNull()).select("source", "line_id", "id", value_name)
    bad = rejected(tagged).select("source", "line_id", "line", "reason")
    return good, bad


def person_location_rows(persons: DataFrame, locations: DataFrame, how: str) -> DataFrame:
    """``(id, name, place)`` for parsed person and location lines."""
    # The text fields are named at the parse, so no rename sits between the
    # scans and the shuffles the inner and anti joins share.
    p, _ = parse_id_values(persons, "person", "name")
    l, _ = parse_id_values(locations, "location", "place")
    return join_filled(p.select("id", "name"), l.select("id", "place"), "id", how, MISSING)


def directory_of(persons: DataFrame, locations: DataFrame) -> DataFrame:
    """``(id, name, place, names, places)``: one row per id with its latest name and place.

    ``names`` and ``places`` count the distinct ones.  Lines repeat a value
    often, so each value of an id is first reduced to its latest line; that
    happens before the shuffle too, and a frequent id is spread by its values.
    """
    parts = [parse_id_values(persons, "person")[0], parse_id_values(locations, "location")[0]]
    values = parts[0].unionByName(parts[1]).groupBy("id", "source", "value").agg(F.max("line_id").alias("line_id"))

    def latest(source: str) -> Column:
        return F.coalesce(F.max_by("value", F.when(F.col("source") == source, F.col("line_id"))), F.lit(MISSING))

    return values.groupBy("id").agg(
        latest("person").alias("name"),
        latest("location").alias("place"),
        F.count_if(F.col("source") == "person").alias("names"),
        F.count_if(F.col("source") == "location").alias("places"),
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        load(spark, base_dir, "person_lines", PERSON_LINES),
        load(spark, base_dir, "location_lines", LOCATION_LINES),
    )


def id_value_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of both stored line tables: ``(source, line_id, id, value)``."""
    persons, locations = _inputs(spark, base_dir)
    return parse_id_values(persons, "person")[0].unionByName(
        parse_id_values(locations, "location")[0]
    )


def person_location_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of the stored person and location lines."""
    return person_location_rows(*_inputs(spark, base_dir), "full")


def person_location_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return person_location_rows(*_inputs(spark, base_dir), "inner")


def person_location_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return person_location_rows(*_inputs(spark, base_dir), "left")


def person_location_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return person_location_rows(*_inputs(spark, base_dir), "right")


def person_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest name and place of every id in the stored person and location lines."""
    return directory_of(*_inputs(spark, base_dir))


def _write_quarantine(persons: DataFrame, locations: DataFrame, path: str) -> None:
    bad = parse_id_values(persons, "person")[1].unionByName(parse_id_values(locations, "location")[1])
    bad.write.mode("errorifexists").parquet(path)


def write_person_directory(
    spark: SparkSession,
    person_path: str,
    location_path: str,
    output_path: str,
    quarantine_path: str,
    input_format: str = "parquet",
) -> None:
    """Write the directory as a table and the lines it can't use to a quarantine table.

    Inputs and quarantine are those of ``write_person_location``.
    """
    persons = read_lines(spark, person_path, "line_id", input_format)
    locations = read_lines(spark, location_path, "line_id", input_format)
    directory_of(persons, locations).write.mode("errorifexists").parquet(output_path)
    _write_quarantine(persons, locations, quarantine_path)


def write_person_location(
    spark: SparkSession,
    person_path: str,
    location_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    how: str = "full",
    input_format: str = "parquet",
) -> None:
    """The batch job: write ``id name place`` lines, quarantine bad lines.

    Inputs are stored line tables or, with ``input_format="text"``, raw
    text files.  The output must not exist yet.  Quarantined lines are
    written as Parquet ``(source, line_id, line, reason)``.
    """
    persons = read_lines(spark, person_path, "line_id", input_format)
    locations = read_lines(spark, location_path, "line_id", input_format)
    rows = person_location_rows(persons, locations, how)
    rows.select(delimited_line("id", "name", "place", sep=" ").alias("value")).write.mode(
        "errorifexists"
    ).text(output_path)
    if quarantine_path:
        _write_quarantine(persons, locations, quarantine_path)
