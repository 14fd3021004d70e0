"""Generated inputs: integer sequences and literal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sequence(spark: SparkSession, start: int, end: int, name: str = "value") -> DataFrame:
    """Longs from ``start`` to ``end``, both ends included, generated in parallel."""
    return spark.range(start, end + 1).withColumnRenamed("id", name)


def rows(spark: SparkSession, data: Iterable[tuple], schema: str | StructType) -> DataFrame:
    """A typed DataFrame from literal records (for small, fixed inputs)."""
    return spark.createDataFrame(list(data), schema)
