"""What broker messages show over time: sessions of activity, and words on the rise.

Both jobs go by the time that a message carries, however late it arrives.  A
late message can change rows that were published before, so they publish a
changelog with withdrawn rows; ``current_rows`` gives the rows that hold.

- Sessions: messages of one key, from all topics and partitions, each no more
  than ten minutes after the one before.
- Rising words: for each hour, the words used more often than in the hour
  before, by how much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.parsing import decode_utf8
from rollstream.operators.intervals import merge_intervals
from rollstream.plans._io import load_stream, run_started
from rollstream.plans.topics import MESSAGE_KEY, WORD_TOPIC
from rollstream.sources.tables import TOPIC_MESSAGES
from rollstream.streaming.changelog import current_rows
from rollstream.streaming.kept import KeptTable, changes, publish_batches
from rollstream.streaming.received import first_deliveries

SILENCE = "INTERVAL 10 MINUTES"
SESSIONS = "hub STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT"
WORD_HOURS = "hour_start TIMESTAMP, word STRING, count BIGINT"
RISING = "hour_start TIMESTAMP, rank INT, word STRING, count BIGINT, rise BIGINT"
LISTED = 10


def hour_of(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)) * 3600)


def _joined(sessions: DataFrame, within: Column | None = None) -> DataFrame:
    return merge_intervals(sessions, ["hub"], "session_start", "session_end", F.expr(SILENCE), ["messages"], within)


def sessions_of(messages: DataFrame) -> DataFrame:
    """``(hub, session_start, session_end, messages)``; messages without a key or a timestamp are left out."""
    hub = decode_utf8("key").alias("hub")
    points = messages.filter("key is not null and timestamp is not null").groupBy(hub, F.col("timestamp").alias("session_start")).agg(
        F.first("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages")
    )
    # A day of one key is put in order by one task.
    return _joined(points, F.floor(F.unix_seconds("session_start") / F.lit(86_400)))


def _changed_sessions(messages: DataFrame, batch_id: int, folder: str) -> DataFrame:
    table = KeptTable(messages.sparkSession, f"{folder}/sessions", SESSIONS, _joined)
    earlier = table.before(batch_id)
    new = table.add(sessions_of(messages), batch_id)
    # Only sessions close to the new messages can change.
    span = new.groupBy("hub").agg(
        (F.min("session_start") - F.expr(SILENCE)).alias("__from"), (F.max("session_end") + F.expr(SILENCE)).alias("__to")
    )
    near = F.col("session_end").between(F.col("__from"), F.col("__to")) | F.col("__to").between(
        F.col("session_start"), F.col("session_end")
    )
    old = _joined(earlier).join(span, "hub").filter(near).drop("__from", "__to")
    return changes(old, _joined(old.unionByName(new)), ["hub", "session_start"])


def word_hours(messages: DataFrame) -> DataFrame:
    """``(hour_start, word, count)``: uses of each word by hour; words lie between single spaces."""
    words = messages.filter("value is not null and timestamp is not null").select(
        hour_of(F.col("timestamp")).alias("hour_start"), F.explode(F.split(decode_utf8("value"), " ")).alias("word")
    )
    return words.filter("word <> ''").groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("count"))


def rising_words(counts: DataFrame, listed: int = LISTED) -> DataFrame:
    """``(hour_start, rank, word, count, rise)`` from ``word_hours``, whose rows may come in parts.

    Each count is also a count of the hour before for the hour that follows, so
    one aggregate compares the two hours.
    """
    hour, n, none = F.col("hour_start"), F.col("count"), F.lit(0).cast("bigint")
    uses = F.array(
        F.struct(hour.alias("hour_start"), n.alias("here"), none.alias("before")),
        F.struct((hour + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), none.alias("here"), n.alias("before")),
    )
    both = counts.select("word", F.inline(uses)).groupBy("hour_start", "word")
    rises = both.agg(F.sum("here").alias("count"), (F.sum("here") - F.sum("before")).alias("rise")).filter("rise > 0")
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("rise"), "word"))
    return rises.withColumn("rank", rank).filter(F.col("rank") <= listed).select("hour_start", "rank", "word", "count", "rise")


def _changed_rankings(messages: DataFrame, batch_id: int, folder: str) -> DataFrame:
    merge = lambda counts: counts.groupBy("hour_start", "word").agg(F.sum("count").alias("count"))
    table = KeptTable(messages.sparkSession, f"{folder}/word-hours", WORD_HOURS, merge)
    earlier = table.before(batch_id)
    new = table.add(word_hours(messages), batch_id)
    later = lambda hours: F.col("hour_start") + F.expr(f"INTERVAL {hours} HOURS")
    # An hour with new messages is ranked again, and so is the next one.
    hours = lambda *steps: new.select(F.explode(F.array(*map(later, steps))).alias("hour_start")).distinct()
    old = earlier.join(hours(-1, 0, 1), "hour_start", "left_semi")
    ranked = lambda counts: rising_words(counts).join(hours(0, 1), "hour_start", "left_semi")
    return changes(ranked(old), ranked(old.unionByName(new)), ["hour_start", "rank"])


def start_hub_sessions(records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the sessions of each key of a message stream; copies of a message count once."""
    messages = records.select(*MESSAGE_KEY, "key", "timestamp")
    return publish_batches(messages, _changed_sessions, changelog, checkpoint, trigger, prepare=first_deliveries)


def start_hourly_trending_words(
    records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the rising words of each hour of the word topic; copies of a message count once."""
    messages = records.filter(F.col("topic") == WORD_TOPIC).select(*MESSAGE_KEY, "timestamp", "value")
    return publish_batches(messages, _changed_rankings, changelog, checkpoint, trigger, prepare=first_deliveries)


def hub_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each key of the stored messages, read as a stream."""
    messages = load_stream(spark, base_dir, "topic_messages", TOPIC_MESSAGES)
    start = lambda log, checkpoint: start_hub_sessions(messages, log, checkpoint)
    log = run_started(spark, start, f"{SESSIONS}, withdrawn BOOLEAN", "hub-sessions")
    return current_rows(log, ["hub", "session_start"]).select("hub", "session_start", "session_end", "messages")


def hourly_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that rose most in each hour of the stored messages, read as a stream."""
    messages = load_stream(spark, base_dir, "topic_messages", TOPIC_MESSAGES)
    start = lambda log, checkpoint: start_hourly_trending_words(messages, log, checkpoint)
    log = run_started(spark, start, f"{RISING}, withdrawn BOOLEAN", "trending-words")
    return current_rows(log, ["hour_start", "rank"]).select("hour_start", "rank", "word", "count", "rise")
