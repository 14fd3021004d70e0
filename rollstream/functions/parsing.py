"""Strict, session-independent parsing expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.

Conventions shared by every job:

- Fields are split the way ``String.split`` splits in Java: trailing empty
  fields are dropped, leading and inner empty fields are kept, and an empty
  text is one empty field.
- An integer is an optional ``+`` or ``-`` followed by ASCII digits only,
  within the 32-bit signed range.  No spaces, decimal points, exponents,
  separators or non-ASCII digits.  The check does not depend on ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text must be a sign and ASCII digits; \A and \z anchor the entire
# string (Java's $ would also match before a final line terminator).
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """The text as INT when it is strictly a decimal 32-bit integer, else null.

    ``try_cast`` returns null on overflow whatever ``spark.sql.ansi.enabled``
    says, and the pattern check rules out everything a cast would otherwise
    accept (padding, decimals, other scripts).
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))


def _strip_trailing(text: Column, sep: str) -> Column:
    if len(sep) == 1:
        # Character trim, no regular expression.
        return F.rtrim(text, F.lit(sep))
    return F.regexp_replace(text, "(?:" + re.escape(sep) + ")+" + r"\z", "")


def fields(text: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Split ``text`` on the literal ``sep`` with trailing empty fields dropped.

    With ``limit > 0`` at most ``limit`` elements are produced and the last one
    holds the unsplit rest, so a job that needs the first k fields of a long
    line never materialises the others.  An empty text gives ``[""]``; a text
    made only of separators also gives ``[""]`` here, which callers treat as
    too short either way.
    """
    t = _col(text)
    return F.split(_strip_trailing(t, sep), re.escape(sep), limit)


def field_count(text: Column | str, sep: str = ",") -> Column:
    """Number of fields after dropping trailing empty ones (Java semantics).

    ``""`` has one field and a text of separators only has none.
    """
    t = _col(text)
    stripped = _strip_trailing(t, sep)
    return (
        F.when(t == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, re.escape(sep), -1)))
    )


def java_split(text: Column | str, sep: str = " ") -> Column:
    """Tokens of ``text`` split on the literal ``sep``, as Java splits them.

    Trailing empty tokens are removed, leading and inner ones stay as ``""``,
    an empty text gives exactly one ``""`` and a text made only of separators
    gives no token at all.
    """
    t = _col(text)
    stripped = _strip_trailing(t, sep)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


# A whole text holding one JSON object: only JSON whitespace (space, tab,
# line feed, carriage return) may surround the braces.
JSON_OBJECT_SHAPE = r"(?s)\A[ \t\n\r]*\{.*\}[ \t\n\r]*\z"


# Follows the message inside a wrapper object.  It is read only if the message
# ends where its own value ends; the name is one that no message uses.
JSON_END = "end of the wrapped message 7f3a9c"
CORRUPT = "_malformed_json"


def _strict_json(text: Column, fields: str) -> tuple[Column, Column]:
    """``text`` parsed as an object with ``fields``, and whether it is exactly one JSON object.

    Spark's JSON readers stop after the first value, so ``{"a":1} x`` or
    ``{"a":1}}`` would pass on their own.
    """
    wrapped = F.concat(F.lit('{"message":'), text, F.lit(f',"{JSON_END}":1}}'))
    schema = f"message STRUCT<{fields}>, `{JSON_END}` INT, `{CORRUPT}` STRING"
    parsed = F.from_json(wrapped, schema, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})
    whole = text.rlike(JSON_OBJECT_SHAPE) & parsed[CORRUPT].isNull() & (parsed[JSON_END] == 1)
    # A text like {"a":1},"b":{} would add fields to the wrapper itself.
    whole = whole & (~text.rlike(r"\}[ \t\n\r]*,") | (F.size(F.json_object_keys(wrapped)) == 2))
    return parsed["message"], F.coalesce(whole, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object."""
    return _strict_json(_col(text), "`_` STRING")[1]


def _own_number(text: Column, field: str) -> Column:
    """The number that follows the last top-level key ``field``, as written.

    ``text`` must be a well-formed object.  Its tokens are read once with the
    nesting depth, so fields of the same name further inside do not count.
    """
    # Without escapes a string ends at the next quote; numbers have none.
    plain = F.regexp_replace(text, r"(?s)\\.", "_")
    tokens = F.regexp_extract_all(plain, F.lit(r'("[^"]*"\s*:?|[{}\[\]]|[^\s"{}\[\],:]+)'), F.lit(1))
    key = r'\A"' + re.escape(field) + r'"\s*:\z'
    start = F.struct(
        F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(None).cast("string").alias("value")
    )

    def step(acc: Column, token: Column) -> Column:
        inwards = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            (acc["depth"] + inwards).alias("depth"),
            ((acc["depth"] == 1) & token.rlike(key)).alias("named"),
            F.when(acc["named"], token).otherwise(acc["value"]).alias("value"),
        )

    value = F.aggregate(tokens, start, step, lambda acc: acc["value"])
    return F.when(value.rlike(NUMBER_START), value)


NUMBER_START = r"\A-?[0-9]"


def json_top_level_field(text: Column | str, field: str) -> Column:
    """Extract a top-level JSON field as text.

    Returns a struct ``(present boolean, value string)``:

    - ``present`` is true only when the text is a well-formed JSON object with
      a top-level key spelt exactly ``field``; nested keys and other spellings
      do not count.  Malformed text, arrays and scalars give false.
    - ``value`` follows the last duplicate key.  A string gives its decoded
      text, spaces kept; a number its JSON text as written (``1.50`` stays
      ``1.50``); a boolean ``true``/``false``; JSON null gives SQL null; an
      object or array its JSON text.
    """
    t = _col(text)
    parsed, whole = _strict_json(t, f"`{field}` STRING")
    present = whole & F.coalesce(F.array_contains(F.json_object_keys(t), F.lit(field)), F.lit(False))
    # Spark renders numbers anew (1.50 as 1.5), so their own text is looked up.
    value = F.when(
        present & parsed[field].rlike(NUMBER_START), F.coalesce(_own_number(t, field), parsed[field])
    ).otherwise(parsed[field])
    return F.struct(present.alias("present"), F.when(present, value).alias("value"))
