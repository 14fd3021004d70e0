"""Typed records from raw lines, with every failing line kept for quarantine.

Each parser returns the input rows tagged with their parsed fields and a
``reason`` that is null for a valid line, ``'short'`` when the line has too
few fields and ``'bad_int'`` when the integer field is not strictly a 32-bit
decimal integer.  ``valid`` and ``rejected`` split the tagged rows; both are
plain filters, so the parse runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.functions.parsing import fields, strict_int


def _parsed(lines: DataFrame, fields_col: Column, make) -> DataFrame:
    """Attach parsed fields produced from ``fields_col`` by ``make``.

    The fields come out of a one-row ``inline`` generator: a filter on them
    (``valid``/``rejected``) then stays above the parse instead of being
    pushed below it and re-evaluating the split for every condition.
    """
    split = lines.select("*", fields_col.alias("__fields"))
    parsed = make(F.col("__fields"))
    return split.select(*lines.columns, F.inline(F.array(parsed)))


def tag_id_value(lines: DataFrame, text: str = "line", value_name: str = "value") -> DataFrame:
    """``id,value`` lines: field 0 a strict integer id, field 1 kept exactly.

    Adds ``id INT``, the text field as ``value_name`` and ``reason``.  Fields
    past the second are ignored and never split.
    """

    def make(parts: Column) -> Column:
        id_ = strict_int(F.get(parts, 0))
        return F.struct(
            id_.alias("id"),
            F.get(parts, 1).alias(value_name),
            F.when(F.size(parts) < 2, F.lit("short"))
            .when(id_.isNull(), F.lit("bad_int"))
            .alias("reason"),
        )

    return _parsed(lines, fields(F.col(text), ",", 3), make)


def tag_sales(lines: DataFrame, text: str = "line") -> DataFrame:
    """``date,month,category,product,profit`` lines; the date is dropped unparsed.

    Adds ``month``, ``category``, ``product`` (exactly as written), ``profit
    INT`` and ``reason``.
    """

    def make(parts: Column) -> Column:
        profit = strict_int(F.get(parts, 4))
        return F.struct(
            F.get(parts, 1).alias("month"),
            F.get(parts, 2).alias("category"),
            F.get(parts, 3).alias("product"),
            profit.alias("profit"),
            F.when(F.size(parts) < 5, F.lit("short"))
            .when(profit.isNull(), F.lit("bad_int"))
            .alias("reason"),
        )

    return _parsed(lines, fields(F.col(text), ",", 6), make)


def tag_dated_sales(lines: DataFrame, text: str = "line") -> DataFrame:
    """Sales lines by their date, ``dd-MM-yyyy`` or ``dd/MM/yyyy``; the month's name is ignored.

    Adds ``month_start DATE``, ``day DATE``, ``category``, ``product``, ``profit
    INT`` and ``reason``.
    """

    def make(parts: Column) -> Column:
        date, profit = F.get(parts, 0), strict_int(F.get(parts, 4))
        iso = F.concat_ws("-", F.substring(date, 7, 4), F.substring(date, 4, 2), F.substring(date, 1, 2))
        day = F.when(date.rlike(r"\A[0-9]{2}([-/])[0-9]{2}\1[0-9]{4}\z"), iso.try_cast("date"))
        return F.struct(
            F.trunc(day, "month").alias("month_start"),
            day.alias("day"),
            F.get(parts, 2).alias("category"),
            F.get(parts, 3).alias("product"),
            profit.alias("profit"),
            F.when(F.size(parts) < 5, F.lit("short"))
            .when(profit.isNull(), F.lit("bad_int"))
            .when(day.isNull(), F.lit("bad_date"))
            .alias("reason"),
        )

    return _parsed(lines, fields(F.col(text), ",", 6), make)


def tag_integers(lines: DataFrame, text: str = "line") -> DataFrame:
    """One integer per line, the whole line strict: adds ``value INT`` and ``reason``."""

    def make(line: Column) -> Column:
        value = strict_int(line)
        return F.struct(
            value.alias("value"),
            F.when(value.isNull(), F.lit("bad_int")).alias("reason"),
        )

    return _parsed(lines, F.col(text), make)


def valid(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNull())


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull())
