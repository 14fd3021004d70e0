"""Row filters that work the same on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``: case-sensitive, untrimmed.

    On Parquet the test reaches the scan as a ``StringStartsWith`` filter.
    """
    return df.filter(F.col(column).startswith(prefix))


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``predicate`` holds, and all the others.

    A null predicate counts as false, so every row lands on exactly one side.
    """
    test = F.coalesce(predicate, F.lit(False))
    return df.filter(test), df.filter(~test)


def with_counter(df: DataFrame, name: str = "count", value: int = 1) -> DataFrame:
    """Add a constant counter column: 1 for a count, 0 for a loop's steps."""
    return df.withColumn(name, F.lit(value).cast("int"))
