"""Per-record running aggregates on a stream, continued across micro-batches.

Each micro-batch runs through the same bucketed aggregates as stored tables
(``rollstream.operators.aggregates``), so a key holding most rows is spread
over many tasks.  What a micro-batch adds up to is kept beside the query's
checkpoint (``rollstream.streaming.kept``), one row per key and bucket, and
later micro-batches start from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.operators.aggregates import Agg, Buckets, order_buckets
from rollstream.streaming.kept import FOLD_EVERY, KeptTable, publish_batches


def continued(
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    folder: str,
    bucket: Sequence[Column] | None = None,
    fold_every: int = FOLD_EVERY,
) -> DataFrame:
    """``rolling`` over a micro-batch, going on from the totals kept in ``folder``.

    Rows of earlier micro-batches come first whatever their order columns say.
    """
    rows = batch.withColumn("__batch", F.lit(batch_id).cast("bigint"))
    ranges = order_buckets(order) if bucket is None else bucket
    buckets = Buckets(rows, keys, ["__batch", *order], aggs, [F.col("__batch"), *ranges])
    totals = buckets.totals()
    table = KeptTable(batch.sparkSession, folder, totals.schema, buckets.folded, fold_every)
    earlier = table.before(batch_id)
    return buckets.running(earlier.unionByName(table.add(totals, batch_id))).drop("__batch")


def publish_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    bucket: Sequence[Column] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    text_outputs: bool = False,
    prepare: Callable[[DataFrame, int, str], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that publishes every row of ``df`` with its running values.

    ``finish`` reshapes the rows before they are written, and ``prepare`` each
    micro-batch before that (see ``publish_batches``); the other arguments are
    those of ``rolling`` and ``publish_changelog``.
    """

    def rows(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
        out = continued(batch, batch_id, keys, order, aggs, f"{folder}/running", bucket)
        return finish(out) if finish else out

    return publish_batches(df, rows, path, checkpoint, trigger, text_outputs, prepare)
