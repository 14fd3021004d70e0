"""Text outputs: one line per row, written as a folder of part files.

Lines are built with native string expressions (no CSV quoting or
trimming), and a write refuses an existing output unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rollstream.functions.text import delimited_line, tuple_line


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row of ``df``."""
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = " ",
    null_token: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Fields separated by ``sep``, rows by a newline, no header or quoting."""
    cols = list(columns or df.columns)
    write_lines(df, delimited_line(*cols, sep=sep, null_token=null_token), path, mode)


def write_tuples(
    df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Records as ``(a,b,c)`` lines (a single column is written bare)."""
    cols = list(columns or df.columns)
    write_lines(df, tuple_line(*cols), path, mode)
