"""Output line formats, built from native string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column | str, null_token: str | None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if null_token is None:
        # concat_ws would silently skip a null and shift later fields.
        return F.when(
            text.isNull(), F.raise_error(F.lit("null field in output line"))
        ).otherwise(text)
    return F.coalesce(text, F.lit(null_token))


def delimited_line(*cols: Column | str, sep: str = " ", null_token: str | None = None) -> Column:
    """Fields joined by ``sep`` with no quoting or header: ``1 John DC``."""
    return F.concat_ws(sep, *[_as_text(c, null_token) for c in cols])


def tuple_line(*cols: Column | str, null_token: str | None = "null") -> Column:
    """A record as ``(a,b,c)``; a single column is written bare.

    Doubles render as Java does (``11.0``, ``10.666666666666666``, ``1.0E7``),
    because Spark's double-to-string cast uses the same shortest form.
    """
    parts = [_as_text(c, null_token) for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
