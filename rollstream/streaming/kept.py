"""Tables that a stream adds to in every micro-batch, kept beside its checkpoint.

A streaming query can keep any summary whose parts can be merged: totals per
key, sessions, runs of received offsets.  Each micro-batch reads what came
before it and adds one part.  A micro-batch that is repeated after a failure
reads the same earlier parts and replaces its own, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollstream.streaming.changelog import changelog_writer

#: Micro-batches after which the parts are merged into one table.
FOLD_EVERY = 32


class KeptTable:
    """A summary in ``folder``: ``part-<n>`` from micro-batch n, ``until-<n>`` with all before n merged.

    ``merge`` turns several parts into one table with the same columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = FOLD_EVERY,
    ):
        self.spark, self.folder, self.merge, self.fold_every = spark, folder, merge, fold_every
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _read(self, start: int, end: int) -> DataFrame:
        paths = [f"{self.folder}/until-{start}"] if start else []
        paths += [f"{self.folder}/part-{n}" for n in range(start, end)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batches before ``batch_id`` added; a key may have several rows."""
        start = batch_id - batch_id % self.fold_every
        if start and start == batch_id:
            earlier = self._read(start - self.fold_every, start)
            self.merge(earlier).write.mode("overwrite").parquet(f"{self.folder}/until-{start}")
        return self._read(start, batch_id)

    def add(self, part: DataFrame, batch_id: int) -> DataFrame:
        """Keep ``part`` as what ``batch_id`` adds and return it as stored."""
        path = f"{self.folder}/part-{batch_id}"
        part.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def changes(old: DataFrame, now: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``now`` that ``old`` lacks, and rows of ``old`` whose key is gone, marked ``withdrawn``."""
    added = now.subtract(old).withColumn("withdrawn", F.lit(False))
    gone = old.join(now.select(*key), list(key), "left_anti")
    return added.unionByName(gone.withColumn("withdrawn", F.lit(True)))


def publish_batches(
    df: DataFrame,
    rows: Callable[[DataFrame, int, str], DataFrame],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    text_outputs: bool = False,
    prepare: Callable[[DataFrame, int, str], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that publishes ``rows(batch, batch_id, folder)`` for every micro-batch.

    ``folder`` is for the query's kept tables and lies in its checkpoint folder.
    ``prepare``, with the same arguments, makes the batch that ``rows`` gets.
    """
    write = changelog_writer(path, None, text_outputs)
    folder = f"{checkpoint.rstrip('/')}/kept"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ready = prepare(batch, batch_id, folder) if prepare else batch
        # Read for what is kept and again for what is published.
        ready.persist()
        try:
            write(rows(ready, batch_id, folder), batch_id)
        finally:
            ready.unpersist()

    return (
        df.writeStream.foreachBatch(write_batch)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def changed_totals(part: DataFrame, batch_id: int, folder: str, key: str, count: str) -> DataFrame:
    """The new total of every key in ``part``, which holds one micro-batch's count per key."""
    merge = lambda df: df.groupBy(key).agg(F.sum(count).alias(count))
    table = KeptTable(part.sparkSession, folder, part.schema, merge)
    earlier = table.before(batch_id)
    new = table.add(part, batch_id)
    keys = new.select(F.col(key).alias("__key"))
    return merge(new.unionByName(earlier.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_semi")))
