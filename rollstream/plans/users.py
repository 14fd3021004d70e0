"""User load: insert user rows into an existing relational table.

Each ``(id, name)`` row becomes one inserted row, bound by position; null
names stay null and text is stored exactly.  Repeated ids and rows are all
inserted (a plain insert, not an upsert), so running the load twice
doubles every row.  Inserts go in JDBC batches of at most 1000 rows.

The streamed form reads the rows as a stream, flushes a micro-batch every
200 ms, retries a failed micro-batch up to 5 times, and records its progress
in a checkpoint: a load stopped at any point and restarted on the same
checkpoint delivers every row at least once, with repeats only from the
micro-batch in flight at the stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollstream.sinks.jdbc import start_jdbc_stream, write_jdbc
from rollstream.sources.tables import USER_ROWS, read_table, stream_table

BATCH_SIZE = 1000
FLUSH_INTERVAL = "200 milliseconds"
MAX_RETRIES = 5


def user_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored user rows, ``(id, name)``."""
    return read_table(spark, path, USER_ROWS).select("id", "name")


def load_users(
    spark: SparkSession,
    input_path: str,
    url: str,
    table: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
) -> None:
    """Append every stored user row to ``table`` (which must exist)."""
    write_jdbc(user_rows(spark, input_path), url, table, driver, user, password, BATCH_SIZE)


def start_user_load(
    spark: SparkSession,
    source: str,
    url: str,
    table: str,
    checkpoint: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream user rows from a watched location into ``table``."""
    stream = stream_table(spark, source, USER_ROWS, max_files_per_trigger).select("id", "name")
    return start_jdbc_stream(
        stream, url, table, checkpoint, driver, user, password,
        batch_size=BATCH_SIZE, flush_interval=FLUSH_INTERVAL, max_retries=MAX_RETRIES,
    )
