"""Iterate a step over rows until every row is finished.

Each round applies ``step`` to every unfinished row; a row whose stepped
value satisfies ``done`` is finished and keeps that value.  The step runs
before the test, so a row that already satisfies ``done`` still passes
through one step.  Rows never interact, so a row's rounds can run back to
back: each stage folds up to ``rounds_per_stage`` rounds into one native
``aggregate`` expression per row (finished rows pass through unchanged),
which keeps the plan the same size however many rounds run and never splits
or unions partitions.

After each stage the rows are checkpointed to the shared checkpoint folder
(reliable: it survives the loss of an executor, unlike a local checkpoint),
finished rows are set aside and the rest form the next frontier.  Nothing
is returned unless every row finishes within ``max_rounds``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.workspace import checkpoint_root

_DONE = "__done"
_STATE = "__state"


class LoopDidNotFinish(RuntimeError):
    """Rows were still unfinished after the allowed number of rounds."""


def _stage(
    df: DataFrame,
    columns: Sequence[str],
    step: Callable[[Column], dict[str, Column]],
    done: Callable[[Column], Column],
    rounds: int,
) -> DataFrame:
    init = F.struct(*[F.col(c).alias(c) for c in columns], F.col(_DONE).alias(_DONE))

    def merge(acc: Column, _: Column) -> Column:
        new = step(acc)
        nxt = F.struct(
            *[(new[c] if c in new else acc[c]).cast(df.schema[c].dataType).alias(c) for c in columns],
            F.lit(True).alias(_DONE),
        )
        finished = F.coalesce(done(nxt), F.lit(False))
        nxt = F.struct(*[nxt[c].alias(c) for c in columns], finished.alias(_DONE))
        return F.when(acc[_DONE], acc).otherwise(nxt)

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), init, merge)
    others = [c for c in df.columns if c not in columns and c != _DONE]
    return df.select(*others, folded.alias(_STATE)).select(
        *[F.col(c) for c in df.columns if c != _DONE and c not in columns]
        + [F.col(f"{_STATE}.{c}").alias(c) for c in columns]
        + [F.col(f"{_STATE}.{_DONE}").alias(_DONE)]
    ).select(*df.columns)


def iterate(
    df: DataFrame,
    columns: Sequence[str],
    step: Callable[[Column], dict[str, Column]],
    done: Callable[[Column], Column],
    max_rounds: int,
    describe: Callable[[DataFrame], str] | None = None,
    rounds_per_stage: int = 64,
) -> DataFrame:
    """Loop until no row is unfinished; raise ``LoopDidNotFinish`` at ``max_rounds``.

    ``columns`` are the columns the loop changes.  ``step(row)`` receives
    them as a struct and returns ``{column: new value}``; ``done(row)``
    tests the stepped struct.  ``describe`` turns the leftover rows into the
    error text (for example, a few stuck ids).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    columns = list(columns)
    frontier = df.withColumn(_DONE, F.lit(False))
    finished: list[DataFrame] = []
    rounds = 0
    while True:
        batch = min(rounds_per_stage, max_rounds - rounds)
        if batch <= 0:
            left = frontier.drop(_DONE)
            text = describe(left) if describe else "unfinished rows remain"
            raise LoopDidNotFinish(f"no fixed point after {max_rounds} rounds: {text}")
        stage = _stage(frontier, columns, step, done, batch).checkpoint(eager=True)
        rounds += batch
        finished.append(stage.filter(F.col(_DONE)).drop(_DONE))
        frontier = stage.filter(~F.col(_DONE))
        if frontier.isEmpty():
            break
    result = finished[0]
    for p in finished[1:]:
        result = result.unionByName(p)
    return result
