"""Equi-joins of two keyed inputs with a fill value for the missing side.

Every join is built from an inner join plus, for the outer kinds, the rows
of one side whose key never occurs on the other:

- the inner join lets adaptive execution split a hot key on either side
  (Spark cannot split a skewed partition of a full outer join, nor the
  outer-preserved side's partner), so a key holding a third of the rows does
  not end up in one task;
- the unmatched rows come from an anti join against the other side's
  distinct keys, which are reduced on the map side first, so a hot key
  costs one row per task there.

The fill value marks only rows whose partner is missing; a real null in a
matched row stays null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

HOWS = ("inner", "left", "right", "full")


def join_filled(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    fill: str | None = "NULL",
) -> DataFrame:
    """Join ``left`` and ``right`` on equal ``on`` columns.

    Output columns: the keys, then the other left columns, then the other
    right columns.  For ``left``/``right``/``full`` joins, a row without a
    partner gets ``fill`` in the partner's string columns (non-string columns
    stay null); the key comes from whichever side exists.  Duplicate keys give
    every pairing.
    """
    if how not in HOWS:
        raise ValueError(f"how must be one of {HOWS}")
    keys = [on] if isinstance(on, str) else list(on)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    out = keys + lcols + rcols

    def filled(df: DataFrame, missing: Sequence[str], types: dict) -> DataFrame:
        cols = []
        for c in out:
            if c in missing:
                t = types[c]
                if fill is not None and isinstance(t, StringType):
                    cols.append(F.lit(fill).cast(t).alias(c))
                else:
                    cols.append(F.lit(None).cast(t).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    parts = [left.join(right, keys, "inner").select(*out)]
    if how in ("left", "full"):
        right_keys = right.select(*keys).distinct()
        only_left = left.join(right_keys, keys, "left_anti")
        parts.append(filled(only_left, rcols, {f.name: f.dataType for f in right.schema.fields}))
    if how in ("right", "full"):
        left_keys = left.select(*keys).distinct()
        only_right = right.join(left_keys, keys, "left_anti")
        parts.append(filled(only_right, lcols, {f.name: f.dataType for f in left.schema.fields}))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
