"""Shared helpers for the jobs: table locations and stream scratch space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollstream.sources.tables import read_table, stream_table, table_path
from rollstream.streaming.changelog import publish_changelog, read_changelog
from rollstream.streaming.runner import run_until_caught_up
from rollstream.workspace import make_dirs, scratch_dir


def load(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name), schema)


def load_stream(
    spark: SparkSession, base_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_table(spark, table_path(base_dir, name), schema, max_files_per_trigger)


def run_to_changelog(
    spark: SparkSession,
    stream: DataFrame,
    purpose: str,
    output_mode: str = "append",
    timeout_s: float | None = None,
    transform=None,
    schema: StructType | None = None,
) -> tuple[DataFrame, str]:
    """Run ``stream`` over everything available into a fresh changelog.

    ``transform`` reshapes each micro-batch before it is written; ``schema``
    is then the written schema.  Returns the changelog as a batch DataFrame
    (with ``batch_id``) and the folder holding the changelog and checkpoint.
    """
    root = scratch_dir(spark, purpose)
    log = f"{root}/changelog"
    query = publish_changelog(
        stream, log, f"{root}/checkpoint", output_mode=output_mode, transform=transform
    )
    run_until_caught_up(query, timeout_s)
    schema = schema or StructType(list(stream.schema.fields))
    # An input with no rows publishes no batch; the log is then empty.
    make_dirs(spark, log)
    return read_changelog(spark, log, schema), root


def run_started(
    spark: SparkSession, start: Callable[[str, str], StreamingQuery], schema: str, purpose: str
) -> DataFrame:
    """The changelog of a job that ``start(changelog, checkpoint)`` starts, once it has caught up."""
    root = scratch_dir(spark, purpose)
    log = f"{root}/changelog"
    run_until_caught_up(start(log, f"{root}/checkpoint"))
    make_dirs(spark, log)
    return read_changelog(spark, log, StructType.fromDDL(schema))
