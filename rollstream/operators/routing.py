"""Routing rows to several named outputs, and fanning one input out to many.

Each route is a filter plus a projection, so a row can reach several
outputs and every output keeps its own column types.  ``stack_lines`` is the
single-pass form for writing: it turns per-output text columns into
``(output, line)`` rows that one partitioned write splits into folders,
reading the input and shuffling once for all outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(
    df: DataFrame, routes: Mapping[str, tuple[Column, Sequence[Column | str]]]
) -> dict[str, DataFrame]:
    """``{name: (predicate, columns)}`` to ``{name: DataFrame}``.

    A null predicate sends the row nowhere; use ``F.lit(True)`` for an output
    that receives every row.
    """
    out = {}
    for name, (pred, cols) in routes.items():
        out[name] = df.filter(F.coalesce(pred, F.lit(False))).select(*cols)
    return out


def stack_lines(
    df: DataFrame,
    lines: Mapping[str, Column],
    when: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One ``(output, line)`` row per row and output, in a single projection.

    ``lines`` maps output names to text columns; ``when`` optionally limits an
    output to rows where its condition holds.  ``keep`` columns are carried
    along (for ordering within an output).
    """
    when = when or {}
    items = []
    for name, line in lines.items():
        cond = when.get(name)
        entry = F.struct(F.lit(name).alias("output"), line.alias("line"))
        if cond is not None:
            entry = F.when(F.coalesce(cond, F.lit(False)), entry)
        items.append(entry)
    stacked = df.select(*keep, F.explode(F.array(*items)).alias("__out"))
    stacked = stacked.filter(F.col("__out").isNotNull())
    return stacked.select(*keep, "__out.output", "__out.line")
