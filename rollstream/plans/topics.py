"""Broker messages: decoding, word counts and JSON name counts.

Messages are identified by (topic, partition, offset); a redelivered copy is
identical and counts once.  Tombstones (null values) are dropped and values
are decoded as UTF-8 with each invalid byte sequence replaced by U+FFFD.

Words: the text is split on the single space character only, as Java's
``split(" ")`` does: trailing empty tokens are removed, leading and inner
ones stay as ``''``, an empty text is one ``''`` token and a text of spaces
has none.  Case, tabs and punctuation stay inside tokens.

Names: the top-level JSON field spelt exactly ``name`` (see
``rollstream.functions.parsing.json_top_level_field``); messages that are not
JSON objects or lack the field are quarantined.  A JSON null is a null name,
and null names form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.parsing import decode_utf8, is_json_object, java_split, json_top_level_field
from rollstream.operators import aggregates as agg
from rollstream.operators.sketches import distinct_estimate, frequent_items
from rollstream.plans._io import load, load_stream, run_started
from rollstream.sources.tables import TOPIC_MESSAGES
from rollstream.streaming.changelog import latest_per_key
from rollstream.streaming.kept import changed_totals, publish_batches
from rollstream.streaming.received import first_deliveries
from rollstream.streaming.running import publish_running

WORD_TOPIC = "chatter"
PROFILE_TOPIC = "profiles"
MESSAGE_KEY = ["topic", "partition", "offset"]
# Offsets per bucket of the running word and name counts (see aggregates.rolling).
OFFSET_BUCKET = 1 << 16


def decode_messages(
    records: DataFrame, topics: Sequence[str] | None = None, with_timestamp: bool = True
) -> DataFrame:
    """``(topic, partition, offset[, timestamp], text)``, one row per message.

    Works on a batch table in the Kafka record layout.  A redelivered copy
    repeats the whole record, so a row-level distinct removes it.  Streams go
    through ``first_messages``.
    """
    kept = records.filter(F.col("value").isNotNull())
    if topics is not None:
        kept = kept.filter(F.col("topic").isin(list(topics)))
    stamp = ["timestamp"] if with_timestamp else []
    decoded = kept.select("topic", "partition", "offset", *stamp, decode_utf8("value").alias("text"))
    # Copies are identical rows, so a whole-row distinct removes exactly the
    # copies and runs as a hash aggregate with map-side de-duplication.
    return decoded.distinct()


def first_messages(records: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """``(topic, partition, offset, text)`` of a micro-batch's messages that no earlier one held."""
    new = first_deliveries(records.select(*MESSAGE_KEY, "value"), batch_id, folder)
    return new.filter("value is not null").select(*MESSAGE_KEY, decode_utf8("value").alias("text"))


def word_tokens_of(messages: DataFrame) -> DataFrame:
    """``(partition, offset, position, word)``: one row per token."""
    return messages.select(
        "partition", "offset",
        F.posexplode(java_split("text", " ")).alias("position", "word"),
    )


def word_totals_of(tokens: DataFrame) -> DataFrame:
    """``(word, count)``: occurrences per distinct token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(tokens: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each token with its word's count so far, in (partition, offset, position) order."""
    bucket = [F.col("partition"), F.floor(F.col("offset") / F.lit(offset_bucket))]
    out = agg.rolling(
        tokens, ["word"], ["partition", "offset", "position"], [agg.count("count")], bucket=bucket
    )
    return out.select("partition", "offset", "position", "word", "count")


def running_partition_word_counts(tokens: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each token with its word's count so far in its partition, in (offset, position) order."""
    bucket = [F.floor(F.col("offset") / F.lit(offset_bucket))]
    out = agg.rolling(
        tokens, ["partition", "word"], ["offset", "position"], [agg.count("count")], bucket=bucket
    )
    return out.select("partition", "offset", "position", "word", "count")


def profile_names(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)``: ``(partition, offset, name)`` and
    ``(partition, offset, text, reason)``.

    ``reason`` is ``malformed`` when the text is not a JSON object and
    ``no_name`` when it is one without a top-level ``name``.
    """
    # The parse comes out of a one-row generator, so the accept/reject
    # filters stay above it and each message is parsed once.
    tagged = messages.select(
        "partition", "offset", "text",
        F.inline(F.array(json_top_level_field("text", "name"))),
    )
    good = tagged.filter(F.col("present")).select(
        "partition", "offset", F.col("value").alias("name")
    )
    is_object = is_json_object("text")
    bad = tagged.filter(~F.col("present")).select(
        "partition", "offset", "text",
        F.when(is_object, F.lit("no_name")).otherwise(F.lit("malformed")).alias("reason"),
    )
    return good, bad


def name_totals_of(names: DataFrame) -> DataFrame:
    """``(name, count)``: accepted messages per name."""
    return names.groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def running_name_counts(names: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each accepted message with its name's count so far, in (partition, offset) order."""
    bucket = [F.col("partition"), F.floor(F.col("offset") / F.lit(offset_bucket))]
    out = agg.rolling(names, ["name"], ["partition", "offset"], [agg.count("count")], bucket=bucket)
    return out.select("partition", "offset", "name", "count")


# ---------------------------------------------------------------- batch queries

def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "topic_messages", TOPIC_MESSAGES)


def _words(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_tokens_of(decode_messages(_records(spark, base_dir), [WORD_TOPIC], False))


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_names(decode_messages(_records(spark, base_dir), [PROFILE_TOPIC], False))[0]


def topic_value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored message once, decoded: ``(topic, partition, offset, timestamp, text)``."""
    return decode_messages(_records(spark, base_dir))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return _words(spark, base_dir)


def topic_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_totals_of(_words(spark, base_dir))


def topic_word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_word_counts(_words(spark, base_dir))


def topic_word_count_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts that start anew in each partition, so partitions can be counted apart."""
    return running_partition_word_counts(_words(spark, base_dir))


def topic_distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(distinct_words, tokens)``: an estimate of distinct tokens and the exact
    token count.

    The estimate runs over every stored copy (repeats cannot change it), so
    only the per-message token counts are de-duplicated, not the texts.
    """
    records = _records(spark, base_dir).filter(
        F.col("value").isNotNull() & (F.col("topic") == WORD_TOPIC)
    )
    split = records.select(*MESSAGE_KEY, java_split(decode_utf8("value"), " ").alias("words"))
    estimate = distinct_estimate(split.select(F.explode("words").alias("word")), "word").select(
        F.col("distinct").alias("distinct_words"), F.lit(None).cast("bigint").alias("tokens")
    )
    per_message = split.select(*MESSAGE_KEY, F.size("words").alias("n")).dropDuplicates(MESSAGE_KEY)
    total = per_message.agg(
        F.lit(None).cast("double").alias("distinct_words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
    )
    return estimate.unionByName(total).agg(
        F.max("distinct_words").alias("distinct_words"), F.max("tokens").alias("tokens")
    )


FREQUENT_SUPPORT = 0.001


def topic_word_frequency_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word, est_count)`` for words holding at least 0.1% of all tokens, from a sketch of bounded size."""
    return frequent_items(_words(spark, base_dir), "word", FREQUENT_SUPPORT)


def json_name_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return _names(spark, base_dir)


def rejected_profile_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile message the name jobs skip, once per message, with why:
    ``(partition, offset, text, reason)``."""
    messages = decode_messages(_records(spark, base_dir), [PROFILE_TOPIC], False)
    return profile_names(messages)[1]


def json_name_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_totals_of(_names(spark, base_dir))


def json_name_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_name_counts(_names(spark, base_dir))


# ---------------------------------------------------------------- streams

def _offset_buckets() -> list[Column]:
    return [F.col("partition"), F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))]


def _of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def _first_words(records: DataFrame, batch_id: int, folder: str) -> DataFrame:
    return word_tokens_of(first_messages(records, batch_id, folder))


def _first_names(records: DataFrame, batch_id: int, folder: str) -> DataFrame:
    return profile_names(first_messages(records, batch_id, folder))[0]


def start_topic_word_count(
    records: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running word counts of a message stream (for example ``kafka_stream``),
    one changelog row per token.  The checkpoint holds the source offsets,
    the runs of received offsets and the per-word counts, so a restart on the
    same checkpoint continues the counts without loss or double counting."""
    return publish_running(
        _of_topic(records, WORD_TOPIC), ["word"], ["partition", "offset", "position"], [agg.count("count")],
        changelog, checkpoint, trigger, _offset_buckets(),
        lambda df: df.select("word", "count", "partition", "offset", "position"), prepare=_first_words,
    )


def start_recoverable_topic_word_count(
    records: DataFrame, changelog: str, checkpoint: str
) -> StreamingQuery:
    """``start_topic_word_count`` committing progress and state every 5 seconds."""
    return start_topic_word_count(records, changelog, checkpoint, {"processingTime": "5 seconds"})


def start_topic_word_totals(
    records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Word totals of a message stream; each micro-batch publishes changed words."""
    totals = lambda words, *kept: changed_totals(word_totals_of(words), *kept, "word", "count")
    return publish_batches(_of_topic(records, WORD_TOPIC), totals, changelog, checkpoint, trigger, prepare=_first_words)


def start_json_name_count(
    records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running counts of JSON profile names, one changelog row per message."""
    return publish_running(
        _of_topic(records, PROFILE_TOPIC), ["name"], ["partition", "offset"], [agg.count("count")],
        changelog, checkpoint, trigger, _offset_buckets(),
        lambda df: df.select("name", "count", "partition", "offset"), prepare=_first_names,
    )


def start_recoverable_json_name_count(
    records: DataFrame, changelog: str, checkpoint: str
) -> StreamingQuery:
    """``start_json_name_count`` committing progress and state every 5 seconds."""
    return start_json_name_count(records, changelog, checkpoint, {"processingTime": "5 seconds"})


def start_profile_quarantine(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish every profile message the name counts skip, with its reason."""
    rejected = lambda messages, *_: profile_names(messages)[1]
    profiles = _of_topic(records, PROFILE_TOPIC)
    return publish_batches(profiles, rejected, path, checkpoint, trigger, prepare=first_messages)


def start_json_name_totals(
    records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    totals = lambda names, *kept: changed_totals(name_totals_of(names), *kept, "name", "count")
    return publish_batches(_of_topic(records, PROFILE_TOPIC), totals, changelog, checkpoint, trigger, prepare=_first_names)


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_stream(spark, base_dir, "topic_messages", TOPIC_MESSAGES)


def topic_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored messages streamed through the running word count: ``(word, count)``."""
    start = lambda log, checkpoint: start_topic_word_count(_stream(spark, base_dir), log, checkpoint)
    log = run_started(spark, start, "word STRING, count BIGINT", "topic-word-count")
    return log.select("word", "count")


def topic_word_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    start = lambda log, checkpoint: start_topic_word_totals(_stream(spark, base_dir), log, checkpoint)
    log = run_started(spark, start, "word STRING, count BIGINT", "word-totals")
    return latest_per_key(log, ["word"]).select("word", "count")


def json_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    start = lambda log, checkpoint: start_json_name_count(_stream(spark, base_dir), log, checkpoint)
    log = run_started(spark, start, "name STRING, count BIGINT", "json-name-count")
    return log.select("name", "count")


def json_name_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    start = lambda log, checkpoint: start_json_name_totals(_stream(spark, base_dir), log, checkpoint)
    log = run_started(spark, start, "name STRING, count BIGINT", "json-name-totals")
    return latest_per_key(log, ["name"]).select("name", "count")
