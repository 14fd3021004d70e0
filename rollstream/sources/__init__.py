"""Inputs: stored line tables, raw text files, broker topics, sequences and literal rows."""

from rollstream.sources.generated import rows, sequence
from rollstream.sources.kafka import KAFKA_SCHEMA, kafka_batch, kafka_stream
from rollstream.sources.tables import (
    LOCATION_LINES,
    LOOP_SEEDS,
    NAME_LINES,
    NUMBER_LINES,
    PERSON_LINES,
    PROFIT_LINES,
    TOPIC_MESSAGES,
    USER_ROWS,
    numbered_text_lines,
    read_lines,
    read_table,
    socket_lines,
    stream_table,
    table_path,
    text_lines,
)

__all__ = [
    "KAFKA_SCHEMA",
    "LOCATION_LINES",
    "LOOP_SEEDS",
    "NAME_LINES",
    "NUMBER_LINES",
    "PERSON_LINES",
    "PROFIT_LINES",
    "TOPIC_MESSAGES",
    "USER_ROWS",
    "kafka_batch",
    "kafka_stream",
    "numbered_text_lines",
    "read_lines",
    "read_table",
    "rows",
    "sequence",
    "socket_lines",
    "stream_table",
    "table_path",
    "text_lines",
]
