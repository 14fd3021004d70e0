"""Column expressions: strict parsing, splitting, JSON fields and line formats."""

from rollstream.functions.parsing import (
    STRICT_INT_PATTERN,
    decode_utf8,
    field_count,
    fields,
    is_json_object,
    java_split,
    json_top_level_field,
    strict_int,
)
from rollstream.functions.text import delimited_line, tuple_line

__all__ = [
    "STRICT_INT_PATTERN",
    "decode_utf8",
    "delimited_line",
    "field_count",
    "fields",
    "is_json_object",
    "java_split",
    "json_top_level_field",
    "strict_int",
    "tuple_line",
]
