"""Plain inserts into an existing relational table over JDBC.

Rows are bound to the target's columns by position, as an ``INSERT`` with
positional parameters would bind them: the DataFrame's columns are renamed
to the target's column names in order.  The target must already exist; it
is never created or truncated.  Inserts go in JDBC batches of
``batch_size`` rows, one transaction per partition where the database
supports transactions, so a failed task rolls back and its retry does not
duplicate rows.

The streaming form writes each micro-batch the same way and retries a
failed micro-batch up to ``max_retries`` times.  Partitions of that
micro-batch that had already committed are inserted again on a retry, so
delivery is at least once for the micro-batch in flight; ``batch_column``
can stamp rows with their micro-batch id to find such repeats.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def jdbc_options(
    url: str,
    table: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Writer options for ``format("jdbc")``."""
    opts = {"url": url, "dbtable": table, "batchsize": str(int(batch_size))}
    if driver:
        opts["driver"] = driver
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if num_partitions:
        opts["numPartitions"] = str(int(num_partitions))
    return opts


def target_columns(spark, url: str, table: str, **conn) -> list[str]:
    """Column names of an existing table (fails if the table is missing)."""
    opts = {k: v for k, v in jdbc_options(url, table, **conn).items() if k != "dbtable"}
    opts.pop("batchsize", None)
    opts.pop("numPartitions", None)
    opts["query"] = f"SELECT * FROM {table} WHERE 1 = 0"
    return spark.read.format("jdbc").options(**opts).load().columns


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append every row of ``df`` to ``table``, bound by position."""
    conn = {"driver": driver, "user": user, "password": password}
    names = target_columns(df.sparkSession, url, table, **conn)
    if len(names) < len(df.columns):
        raise ValueError(f"{table} has {len(names)} columns, the rows have {len(df.columns)}")
    bound = df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)])
    bound.write.format("jdbc").options(
        **jdbc_options(url, table, driver, user, password, batch_size, num_partitions)
    ).mode("append").save()


def start_jdbc_stream(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = 1000,
    flush_interval: str = "200 milliseconds",
    max_retries: int = 5,
    batch_column: str | None = None,
) -> StreamingQuery:
    """Insert a stream's rows, one micro-batch every ``flush_interval``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(batch_column, F.lit(batch_id)) if batch_column else batch
        for attempt in range(max_retries + 1):
            try:
                write_jdbc(rows, url, table, driver, user, password, batch_size)
                return
            except Exception:
                if attempt == max_retries:
                    raise
                time.sleep(min(2 ** attempt * 0.1, 5.0))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=flush_interval)
        .start()
    )
