"""Checkpointed message jobs that are stopped and restarted count on without loss or repeats."""

from collections import Counter

import pytest

from rollstream.plans import topics
from rollstream.sources.tables import TOPIC_MESSAGES, read_table, stream_table, table_path

JOBS = {
    "words": (topics.start_recoverable_topic_word_count, topics.topic_word_count_batch, "word"),
    "names": (topics.start_recoverable_json_name_count, topics.json_name_count_batch, "name"),
}


@pytest.mark.parametrize("job", JOBS)
def test_counts_go_on_after_a_stop(spark, small, tmp_path, job):
    start, batch, key = JOBS[job]
    inbox, log, checkpoint = (str(tmp_path / name) for name in ("inbox", "log", "checkpoint"))
    messages = read_table(spark, table_path(small, "topic_messages"), TOPIC_MESSAGES)
    for part in ("offset % 3 = 0", "offset % 3 > 0"):
        messages.filter(part).write.mode("append").parquet(inbox)
        query = start(stream_table(spark, inbox, TOPIC_MESSAGES), log, checkpoint)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    found = spark.read.parquet(log)
    assert found.select("batch_id").distinct().count() > 1
    assert Counter(map(tuple, found.select(key, "count").collect())) == Counter(
        map(tuple, batch(spark, small).select(key, "count").collect())
    )
