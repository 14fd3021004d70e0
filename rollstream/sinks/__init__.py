"""Outputs: text lines, delimited lines, and relational tables over JDBC."""

from rollstream.sinks.jdbc import jdbc_options, start_jdbc_stream, write_jdbc
from rollstream.sinks.text import write_delimited, write_lines, write_tuples

__all__ = [
    "jdbc_options",
    "start_jdbc_stream",
    "write_delimited",
    "write_jdbc",
    "write_lines",
    "write_tuples",
]
