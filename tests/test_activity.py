"""Sessions, rising words and received offsets over micro-batches, against plain Python."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

import plain_semantics as ref
from rollstream.plans import activity, topics
from rollstream.sources.tables import TOPIC_MESSAGES
from rollstream.streaming.changelog import current_rows
from rollstream.streaming.received import PARTITION, first_deliveries, not_in_runs, runs_of

START = dt.datetime(2026, 3, 2, 8)


def once(rows):
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values()


def plain_sessions(rows):
    times = {}
    for r in once(rows):
        if r["key"] is not None:
            times.setdefault(r["key"].decode("utf-8", "replace"), []).append(r["timestamp"])
    out = []
    for hub, found in times.items():
        for t in sorted(found):
            if out and out[-1][0] == hub and t - out[-1][2] <= dt.timedelta(minutes=10):
                out[-1] = (hub, out[-1][1], t, out[-1][3] + 1)
            else:
                out.append((hub, t, t, 1))
    return sorted(out)


def plain_rises(rows):
    counts = Counter()
    for r in once(rows):
        if r["topic"] == "chatter" and r["value"] is not None:
            hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
            counts.update((hour, w) for w in r["value"].decode("utf-8", "replace").split(" ") if w)
    rises = {}
    for (hour, word), n in counts.items():
        rise = n - counts.get((hour - dt.timedelta(hours=1), word), 0)
        if rise > 0:
            rises.setdefault(hour, []).append((-rise, word, n))
    return sorted((h, k + 1, w, n, -r) for h, found in rises.items() for k, (r, w, n) in enumerate(sorted(found)[:10]))


@pytest.fixture(scope="module")
def rows():
    """Made-up messages within some hours, with copies, tombstones and late ones."""
    rng = random.Random(3)
    rows = []
    for offset in range(400):
        time = START + dt.timedelta(seconds=offset * 40 - rng.choice([0, 0, 0, 9000]))
        value = rng.choice([None, b"", b"a  b", " ".join(rng.choices("abcdefghijklmno", k=4)).encode(), b"a\xff b"])
        key = rng.choice([None, b"hub", b"hub\xff", *(b"k%d" % (offset // 50) for _ in range(2))])
        row = {"key": key, "value": value, "topic": rng.choice(["chatter", "profiles"]), "partition": offset % 2,
               "offset": offset, "timestamp": time, "timestampType": 0}
        rows += [row] * rng.choice([1, 1, 2])
    return rows


SESSIONS = (activity._changed_sessions, ["hub", "session_start"], plain_sessions)
RISES = (activity._changed_rankings, ["hour_start", "rank"], plain_rises)


@pytest.mark.parametrize("job", [SESSIONS, RISES], ids=["sessions", "rising words"])
@pytest.mark.parametrize("order", ["as sent", "shuffled"])
@pytest.mark.parametrize("parts", [1, 5])
def test_arrival_makes_no_difference(spark, rows, job, order, parts):
    changed, key, plain = job
    arrived = list(rows)
    if order == "shuffled":
        random.Random(parts).shuffle(arrived)
    folder, log = tempfile.mkdtemp(prefix="kept-"), None
    size = len(arrived) // parts + 1
    for n in range(parts):
        batch = spark.createDataFrame(arrived[n * size : (n + 1) * size], TOPIC_MESSAGES)
        if changed is activity._changed_rankings:
            batch = batch.filter("topic = 'chatter'")
        # Every micro-batch is run twice, as after a failure.
        for _ in range(2):
            out = changed(first_deliveries(batch, n, folder), n, folder).collect()
        update = spark.createDataFrame([(*r, n) for r in out], changed_schema(changed))
        log = log.union(update) if log else update
    assert sorted(tuple(r) for r in current_rows(log, key).select(*log.columns[:-2]).collect()) == plain(rows)


def changed_schema(changed):
    columns = activity.SESSIONS if changed is activity._changed_sessions else activity.RISING
    return f"{columns}, withdrawn BOOLEAN, batch_id BIGINT"


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stored_messages(spark, data_dir, which):
    base = os.path.join(data_dir, which)
    rows = pq.read_table(os.path.join(base, "topic_messages.parquet")).to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].replace(tzinfo=None)
    assert sorted(map(tuple, activity.hub_sessions(spark, base).collect())) == plain_sessions(rows)
    assert sorted(map(tuple, activity.hourly_trending_words(spark, base).collect())) == plain_rises(rows)


def test_late_copies_count_once_and_gaps_alone_are_kept(spark):
    rng = random.Random(1)
    sent = [("t", p, o) for p in range(2) for o in range(300) if o not in (50, 51, 200)]
    rng.shuffle(sent)
    folder, seen = tempfile.mkdtemp(prefix="kept-"), []
    for n in range(4):
        part = sent[n::4] + rng.sample(sent, 100)
        batch = spark.createDataFrame(part, "topic string, partition int, offset bigint")
        seen += [tuple(r) for r in first_deliveries(batch, n, folder).collect()]
    assert sorted(seen) == sorted(sent)
    runs = runs_of(spark.createDataFrame(sent, "topic string, partition int, offset bigint"), width=16)
    assert sorted((r[1], r[2], r[3]) for r in runs.collect()) == [
        (p, a, b) for p in range(2) for a, b in [(0, 49), (52, 199), (201, 299)]
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_offsets_outside_runs(spark, width):
    rng = random.Random(width)
    offsets = sorted(rng.sample(range(200), 120))
    ids = spark.createDataFrame([("t", 0, o) for o in offsets[::2]], "topic string, partition int, offset bigint")
    asked = spark.range(210).selectExpr("'t' topic", "0 partition", "id offset")
    found = not_in_runs(asked, runs_of(ids), width)
    assert found.columns == [*PARTITION, "offset"]
    assert sorted(r.offset for r in found.collect()) == sorted(set(range(210)) - set(offsets[::2]))


def test_running_counts_ignore_copies_in_later_batches(spark, rows):
    """The word count goes on over micro-batches that deliver old messages again."""
    sent = [r for r in rows if r["topic"] == "chatter"]
    inbox = tempfile.mkdtemp(prefix="inbox-")
    parts = [sent[:150], sent[100:250], sent[200:]]
    totals = topics.start_topic_word_totals, "word STRING, count BIGINT"
    for n, part in enumerate(parts):
        spark.createDataFrame(part, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(inbox)
        for name, start in (("count", topics.start_topic_word_count), ("totals", totals[0])):
            stream = spark.readStream.schema(TOPIC_MESSAGES).parquet(inbox)
            start(stream, f"{inbox}-{name}", f"{inbox}-{name}-checkpoint").awaitTermination()
    want = Counter(
        w for r in once(sent) if r["value"] is not None for w in ref.java_split(r["value"].decode("utf-8", "replace"))
    )
    counts = spark.read.parquet(f"{inbox}-count").select("word", "count").collect()
    assert sorted(map(tuple, counts)) == sorted((w, k + 1) for w, n in want.items() for k in range(n))
    last = spark.read.parquet(f"{inbox}-totals").groupBy("word").agg({"count": "max"}).collect()
    assert dict(map(tuple, last)) == want
