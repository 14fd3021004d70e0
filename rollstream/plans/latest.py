"""What was last said under each message key: a table of last messages, and profiles beside chatter.

- Last messages: one row per key and topic partition.  A consumer that starts
  late reads a snapshot of this table and the updates after it, not the log.
- Profiles: each message of the word topic with the profile name that its key
  had at that moment.  A profile that arrives late changes the messages after
  it, which are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstream.functions.parsing import decode_utf8, json_top_level_field
from rollstream.operators.aggregates import max_of, rolling
from rollstream.plans._io import load_stream, run_started
from rollstream.plans.topics import PROFILE_TOPIC, MESSAGE_KEY, WORD_TOPIC
from rollstream.sources.tables import TOPIC_MESSAGES
from rollstream.streaming.changelog import latest_per_key
from rollstream.streaming.kept import KeptTable, publish_batches
from rollstream.streaming.received import first_deliveries

HUB = ["topic", "partition", "hub"]
LAST = "topic STRING, partition INT, hub STRING, last STRUCT<offset: BIGINT, timestamp: TIMESTAMP, text: STRING>, updates BIGINT"
SNAPSHOT = (
    "topic STRING, partition INT, hub STRING, offset BIGINT, timestamp TIMESTAMP, text STRING, updates BIGINT, withdrawn BOOLEAN"
)

CHATTER = "hub STRING, time TIMESTAMP, partition INT, offset BIGINT, text STRING"
PROFILE = "STRUCT<time: TIMESTAMP, partition: INT, offset: BIGINT, name: STRING>"
PROFILES = f"hub STRING, profile {PROFILE}"
NAMED_CHATTER = "partition INT, offset BIGINT, text STRING, name STRING, profile_time TIMESTAMP"
#: Kept messages have nothing to merge, so their parts stay as they are.
NEVER = 1 << 62


def _merged(last: DataFrame) -> DataFrame:
    return last.groupBy(*HUB).agg(F.max_by("last", "last.offset").alias("last"), F.sum("updates").alias("updates"))


def last_messages(messages: DataFrame) -> DataFrame:
    """``(topic, partition, hub, last, updates)``: the message of largest offset of each key, and their number.

    Messages without a key are left out.  ``last.text`` is null if the last one has no value.
    """
    keyed = messages.filter("key is not null").withColumn("hub", decode_utf8("key"))
    last = keyed.groupBy(*HUB).agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("m"), F.count(F.lit(1)).alias("updates")
    )
    text = decode_utf8("m.value").alias("text")
    return last.select(*HUB, F.struct("m.offset", "m.timestamp", text).alias("last"), "updates")


def _changed_hubs(messages: DataFrame, batch_id: int, folder: str) -> DataFrame:
    table = KeptTable(messages.sparkSession, f"{folder}/last-messages", LAST, _merged)
    earlier = table.before(batch_id)
    new = table.add(last_messages(messages), batch_id)
    now = _merged(new.unionByName(earlier.join(new.select(*HUB), HUB, "left_semi")))
    return now.select(*HUB, "last.*", "updates", F.col("last.text").isNull().alias("withdrawn"))


def start_topic_snapshot(records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the last message of each key and topic partition as it changes.

    A message without a value withdraws its key until a later one brings it
    back.  Started again on its checkpoint, the job goes on from the table kept
    there; copies of messages that it covers change nothing.
    """
    messages = records.select(*MESSAGE_KEY, "key", "timestamp", "value")
    return publish_batches(messages, _changed_hubs, changelog, checkpoint, trigger, prepare=first_deliveries)


def keyed_chatter(messages: DataFrame) -> DataFrame:
    """Messages of the word topic that have a value, with their key as hexadecimal text."""
    said = messages.filter((F.col("topic") == WORD_TOPIC) & F.col("value").isNotNull())
    return said.select(F.hex("key").alias("hub"), F.col("timestamp").alias("time"), "partition", "offset", decode_utf8("value").alias("text"))


def keyed_profiles(messages: DataFrame) -> DataFrame:
    """Names from profile messages that have a key and a top-level ``name``."""
    sent = messages.filter((F.col("topic") == PROFILE_TOPIC) & F.col("key").isNotNull() & F.col("value").isNotNull())
    sent = sent.select("key", "timestamp", "partition", "offset", decode_utf8("value").alias("text"))
    parsed = sent.select("key", "timestamp", "partition", "offset", F.inline(F.array(json_top_level_field("text", "name"))))
    profile = F.struct(F.col("timestamp").alias("time"), "partition", "offset", F.col("value").alias("name"))
    return parsed.filter("present").select(F.hex("key").alias("hub"), profile.alias("profile"))


def with_profiles(chatter: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each message with the latest profile of its key that is not newer than the message.

    Both are put in order of time together, hour by hour, so that a key with
    very many messages is spread over many tasks.
    """
    both = chatter.select("*", F.lit(None).cast(PROFILE).alias("profile"), F.lit(1).alias("said")).unionByName(
        profiles.select("hub", "profile.time", "profile.partition", "profile.offset", F.lit(None).cast("string").alias("text"), "profile", F.lit(0).alias("said"))
    )
    hour = F.floor(F.unix_seconds("time") / F.lit(3600))
    # Profiles come before messages of the same moment.
    found = rolling(both, ["hub"], ["time", "said", "partition", "offset"], [max_of("profile", "latest")], bucket=[hour])
    return found.filter("said = 1").select(
        "partition", "offset", "text", F.col("latest.name").alias("name"), F.col("latest.time").alias("profile_time")
    )


def _changed_chatter(messages: DataFrame, batch_id: int, folder: str) -> DataFrame:
    spark = messages.sparkSession
    said = KeptTable(spark, f"{folder}/chatter", CHATTER, lambda df: df, NEVER)
    named = KeptTable(spark, f"{folder}/profiles", PROFILES, lambda df: df, NEVER)
    profiles = named.add(keyed_profiles(messages), batch_id)
    chatter = said.add(keyed_chatter(messages), batch_id)
    first = profiles.agg(F.min("profile.time")).first()[0]
    if batch_id and first is not None:
        # Only messages after a new profile of their key can change.
        since = profiles.groupBy("hub").agg(F.min("profile.time").alias("__since"))
        after = said.before(batch_id).filter(F.col("time") >= F.lit(first)).join(since, "hub").filter("time >= __since")
        chatter = chatter.unionByName(after.drop("__since"))
    return with_profiles(chatter, named.before(batch_id).unionByName(profiles))


def start_chatter_with_profile(records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each message of the word topic with its key's profile name, again whenever a late profile changes it."""
    messages = records.select(*MESSAGE_KEY, "key", "timestamp", "value")
    return publish_batches(messages, _changed_chatter, changelog, checkpoint, trigger, prepare=first_deliveries)


def chatter_with_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored messages of the word topic, read as a stream, with the profile name of each."""
    messages = load_stream(spark, base_dir, "topic_messages", TOPIC_MESSAGES)
    start = lambda log, checkpoint: start_chatter_with_profile(messages, log, checkpoint)
    log = run_started(spark, start, NAMED_CHATTER, "chatter-with-profile")
    return latest_per_key(log, ["partition", "offset"]).select("partition", "offset", "text", "name", "profile_time")
