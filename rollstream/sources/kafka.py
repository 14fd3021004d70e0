"""Broker topics through Spark's Kafka source.

A subscription starts from the earliest offset unless told otherwise (Spark's
own default is the latest).  Spark tracks offsets in the query checkpoint, so
a restarted query resumes where it stopped; the consumer group id, when
given, is passed to the client for quotas and monitoring only.

The stored ``topic_messages`` table has the same layout as this source, so
every decoding step downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's Kafka source record layout.
KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def kafka_options(
    servers: str,
    topics: list[str] | str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    client_properties: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for a topic subscription.

    ``client_properties`` are Kafka client settings without the ``kafka.``
    prefix (for example ``{"security.protocol": "SSL"}``).
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic_list,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    for k, v in (client_properties or {}).items():
        opts[f"kafka.{k}"] = str(v)
    return opts


def kafka_stream(spark: SparkSession, servers: str, topics: list[str] | str, **kwargs) -> DataFrame:
    """Subscribe to topics as a stream in the Kafka record layout."""
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, topics, **kwargs)
    ).load()


def kafka_batch(spark: SparkSession, servers: str, topics: list[str] | str, **kwargs) -> DataFrame:
    """Read the topics' current contents once, earliest to latest."""
    kwargs.pop("max_offsets_per_trigger", None)
    opts = kafka_options(servers, topics, **kwargs)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()
