"""Reading documents, keeping intermediate tables, and running totals."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.workspace import scratch_dir

T = TypeVar("T")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs no recomputation beyond its own tasks.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidied(parts: Iterable[T]) -> Iterator[T]:
    """The same parts; before each and after the last, Arrow's free memory goes back to the system.

    Python workers live on from stage to stage.  What one stage has freed would
    otherwise stay with Arrow, beside all that the next stage needs.
    """
    pool = pa.default_memory_pool()
    pool.release_unused()
    for part in parts:
        yield part
        pool.release_unused()


#: Most rows, or entries of lists, of a table that is sent to every executor instead of shuffling texts.
FEW_ROWS = 1_000_000


def beside(table: DataFrame, lists: str | None = None) -> DataFrame:
    """A narrow saved table as the smaller side of a join with texts.

    It is counted first: up to ``FEW_ROWS`` rows, a few tens of megabytes, it is
    broadcast and the texts stay where they are; a larger one is joined by a
    shuffle.  If rows carry lists of any length, ``lists`` names a column of
    them and its entries are counted instead.
    """
    size = table.agg(F.sum(F.size(lists))).first()[0] or 0 if lists else table.count()
    return F.broadcast(table) if size <= FEW_ROWS else table


#: Runs per group in ``running_total``; a group of 10**10 rows then has
#: about 2.4 million rows in each run.
RUN_BITS = 12


def running_total(df: DataFrame, group: list[str], order: Column, ties: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    ``order`` is a hash (bigint) that fixes a seeded random order; ``ties``
    decide between equal hashes.  Rows are dealt out by group and leading hash
    bits, so that a group holding most rows is still spread over many tasks:
    each run is summed on its own and starts at the total of the runs before.
    Group columns must not be null.
    """
    keyed = df.withColumn("__order", order).withColumn("__value", value.cast("bigint"))
    keyed = keyed.withColumn("__run", F.shiftrightunsigned("__order", 64 - RUN_BITS))
    before = Window.partitionBy(*group).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*group, "__run")
        .agg(F.sum("__value").alias("__total"))
        .select(*group, "__run", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__start"))
    )
    within = (
        Window.partitionBy(*group, "__run")
        .orderBy("__order", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = keyed.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    return (
        summed.join(starts, [*group, "__run"])
        .withColumn(name, F.col("__start") + F.col("__within"))
        .select(*df.columns, name)
    )
