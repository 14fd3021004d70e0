"""Publishing a stream's updates as a changelog of Parquet folders.

Each micro-batch is written to ``<path>/batch_id=<n>`` with overwrite, so
replaying a micro-batch after a failure rewrites the same folder instead of
publishing its rows twice.  Readers see the whole log as one table with a
``batch_id`` column; ``latest_per_key`` folds an update-mode log back into
current values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def changelog_writer(
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    text_outputs: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch write: ``<path>/batch_id=<n>``, replaced on replay.

    With ``text_outputs`` the (transformed) batch must have ``output`` and
    ``line`` columns; each output becomes a folder of text lines,
    ``<path>/batch_id=<n>/output=<name>``.
    """
    target = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        dest = f"{target}/batch_id={batch_id}"
        if text_outputs:
            out.select("output", F.col("line").alias("value")).write.mode("overwrite").partitionBy(
                "output"
            ).text(dest)
        else:
            out.write.mode("overwrite").parquet(dest)

    return write_batch


def publish_changelog(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    text_outputs: bool = False,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of ``df`` under ``path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available now, then stop).  ``transform`` may reshape each batch
    before it is written.
    """
    writer = (
        df.writeStream.foreachBatch(changelog_writer(path, transform, text_outputs))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole log as one batch table with a ``batch_id`` column."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    return (
        spark.read.schema(full)
        .option("recursiveFileLookup", "false")
        .parquet(path)
    )


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last published row of each key (highest ``batch_id``)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def current_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that hold after a changelog whose ``withdrawn`` rows take back a key."""
    return latest_per_key(log, keys).filter("not withdrawn").drop("withdrawn")


def write_snapshot(log: DataFrame, keys: Sequence[str], path: str) -> int | None:
    """Save the last row of each key under ``path`` and return the last micro-batch in it.

    ``log`` is what ``read_since_snapshot`` or ``read_changelog`` returns.
    Nothing is written for an empty log.
    """
    last = log.agg(F.max("batch_id")).first()[0]
    if last is not None:
        values = [c for c in log.columns if c not in keys]
        rows = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__row"))
        rows.select(*keys, "__row.*").write.mode("overwrite").parquet(f"{path.rstrip('/')}/until={last}")
    return last


def read_since_snapshot(
    spark: SparkSession, path: str, schema: StructType, snapshots: str, until: int
) -> DataFrame:
    """The snapshot of micro-batch ``until`` and all updates after it, in place of the whole log.

    ``latest_per_key`` and ``current_rows`` give the same rows for both.  A
    micro-batch that is published again after its snapshot doesn't count twice:
    only later ones are read from the log.
    """
    later = read_changelog(spark, path, schema).filter(F.col("batch_id") > until)
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(full).parquet(f"{snapshots.rstrip('/')}/until={until}").unionByName(later)


def start_quarantine(
    rejected: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream's rejected rows to a Parquet folder (exactly once, via
    the file sink's own log)."""
    return (
        rejected.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
