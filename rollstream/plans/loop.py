"""Count up to ten: iterate a step over seeds until every value is 10.

Each round applies the step to every unfinished seed (a value of 10 stays
as it is, anything else gains 1 in value and in steps), then emits the
seeds whose value is 10 and feeds the rest back.  The step runs before the
test, so a seed starting at 10 finishes in the first round unchanged.

A seed above 10 never reaches 10.  Such seeds are found before the loop
starts and the job fails naming them, emitting nothing; the loop itself also
stops with an error once it has run more rounds than any seed could need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.text import tuple_line
from rollstream.operators.iterate import LoopDidNotFinish, iterate
from rollstream.operators.routing import stack_lines
from rollstream.plans._io import load, load_stream, run_to_changelog
from rollstream.sources.tables import LOOP_SEEDS, read_table, stream_table
from rollstream.streaming.changelog import publish_changelog

TARGET = 10

# What count_up_to_ten returns, over a view `loop_seeds` (closed form).
COUNT_UP_TO_TEN_SQL = """
SELECT seed_id, CAST(10 AS BIGINT) AS value, CAST(steps + 10 - value AS INTEGER) AS steps
FROM loop_seeds
"""


def _step(target: int):
    """A value of ``target`` stays; anything else gains 1 in value and steps."""

    def step(row):
        at = row["value"] == target
        return {
            "value": F.when(at, row["value"]).otherwise(row["value"] + 1),
            "steps": F.when(at, row["steps"]).otherwise(row["steps"] + 1),
        }

    return step


def _describe(frontier: DataFrame) -> str:
    sample = frontier.select("seed_id", "value").limit(5).collect()
    named = ", ".join(f"{r.seed_id} (value {r.value})" for r in sample)
    return f"seeds {named}; {frontier.count()} in all"


def count_up(seeds: DataFrame, target: int = TARGET, rounds_per_stage: int = 64) -> DataFrame:
    """``(seed_id, value, steps)`` for every seed once its value reaches ``target``."""
    seeds = seeds.select("seed_id", "value", "steps")
    lowest, highest = seeds.agg(F.min("value"), F.max("value")).first()
    if lowest is None:
        return seeds
    if highest > target:
        stuck = seeds.filter(F.col("value") > target)
        raise LoopDidNotFinish(f"cannot reach {target}: " + _describe(stuck))
    max_rounds = int(target - lowest) + 1
    return iterate(
        seeds,
        ["value", "steps"],
        _step(target),
        lambda row: row["value"] == target,
        max_rounds=max_rounds,
        describe=_describe,
        rounds_per_stage=rounds_per_stage,
    )


def count_up_to_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_up(load(spark, base_dir, "loop_seeds", LOOP_SEEDS))


def write_count_up_to_ten(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The batch job: ``(10,steps)`` lines, written only if every seed finishes."""
    done = count_up(read_table(spark, input_path, LOOP_SEEDS))
    done.select(tuple_line("value", "steps").alias("value")).write.mode("errorifexists").text(output_path)


def _finish_batch(batch: DataFrame) -> DataFrame:
    return count_up(batch)


def _finished_lines(batch: DataFrame) -> DataFrame:
    return stack_lines(count_up(batch), {"done": tuple_line("value", "steps")}, keep=["seed_id"])


def start_count_up_to_ten(
    spark: SparkSession, source: str, output_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, text_outputs: bool = False,
) -> StreamingQuery:
    """Stream seeds; each micro-batch's seeds are looped to completion before
    the next, and appended under ``output_path/batch_id=<n>``.

    With ``text_outputs`` these are ``(10,steps)`` lines under ``output=done``."""
    stream = stream_table(spark, source, LOOP_SEEDS, max_files_per_trigger)
    finish = _finished_lines if text_outputs else _finish_batch
    return publish_changelog(
        stream, output_path, checkpoint, "append", trigger, transform=finish, text_outputs=text_outputs
    )


def count_up_to_ten_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeds streamed from the stored table, each micro-batch looped to completion."""
    stream = load_stream(spark, base_dir, "loop_seeds", LOOP_SEEDS)
    log, _ = run_to_changelog(
        spark, stream, "count-up-to-ten", transform=_finish_batch, schema=stream.schema
    )
    return log.select("seed_id", "value", "steps")
