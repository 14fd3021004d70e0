"""Last messages, profiles beside chatter, and lateness, against plain Python; all messages are made up."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from rollstream.plans import latest
from rollstream.plans.delivery import lateness, topic_lateness
from rollstream.sources.tables import TOPIC_MESSAGES
from rollstream.streaming.changelog import current_rows, latest_per_key
from rollstream.streaming.received import first_deliveries

START = dt.datetime(2026, 3, 2, 8)


def text(raw):
    return None if raw is None else raw.decode("utf-8", "replace")


def once(rows):
    return sorted({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values(), key=lambda r: (r["topic"], r["partition"], r["offset"]))


def plain_last(rows):
    last = {}
    for r in once(rows):
        if r["key"] is not None:
            hub = (r["topic"], r["partition"], text(r["key"]))
            last[hub] = (r["offset"], r["timestamp"], text(r["value"]), last.get(hub, (0,))[-1] + 1)
    return sorted((*hub, *row) for hub, row in last.items() if row[2] is not None)


def plain_named(rows):
    profiles = {}
    for r in once(rows):
        if r["topic"] == "profiles" and r["key"] is not None and r["value"] and b'"name"' in r["value"]:
            name = json.loads(r["value"])["name"]
            profiles.setdefault(r["key"], []).append((r["timestamp"], r["partition"], r["offset"], name))
    out = []
    for r in once(rows):
        if r["topic"] == "chatter" and r["value"] is not None:
            known = [p for p in profiles.get(r["key"], []) if p[0] <= r["timestamp"]]
            time, _, _, name = max(known, key=lambda p: p[:3]) if known else (None,) * 4
            out.append((r["partition"], r["offset"], text(r["value"]), name, time))
    return sorted(out)


def plain_lateness(rows):
    delays, newest = {}, {}
    for r in once(rows):
        at = (r["topic"], r["partition"])
        newest[at] = max(newest.get(at, r["timestamp"]), r["timestamp"])
        delays.setdefault(at, []).append((newest[at] - r["timestamp"]) // dt.timedelta(microseconds=1))
    out = []
    for at, found in delays.items():
        found.sort()
        out.append((*at, len(found), sum(d > 0 for d in found), found[-(-99 * len(found) // 100) - 1], found[-1]))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    rows = []
    for offset in range(300):
        # Many messages share a moment, and some are hours late.
        time = START + dt.timedelta(minutes=offset // 5 * 3 - rng.choice([0, 0, 0, 150]))
        topic = rng.choice(["chatter", "chatter", "profiles"])
        name = rng.choice(["Ann", " Bo ", "Çelik", None])
        said = [None, b"", b"hello  there", b"a\xff b"]
        sent = [None, b"{}", *[json.dumps({"name": name}).encode()] * 3]
        row = {"key": rng.choice([None, b"hub", b"hub\xff", b"k%d" % (offset // 60)]), "value": rng.choice(said if topic == "chatter" else sent),
               "topic": topic, "partition": offset % 2, "offset": offset, "timestamp": time, "timestampType": 0}
        rows += [row] * rng.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize("parts,shuffled", [(1, False), (4, False), (4, True)])
def test_arrival_makes_no_difference(spark, rows, parts, shuffled):
    arrived = list(rows)
    if shuffled:
        random.Random(parts).shuffle(arrived)
    jobs = [(latest._changed_hubs, latest.SNAPSHOT), (latest._changed_chatter, latest.NAMED_CHATTER)]
    folder, published = tempfile.mkdtemp(prefix="kept-"), [[], []]
    for n in range(parts):
        batch = spark.createDataFrame(arrived[n::parts] if shuffled else arrived[n * len(arrived) // parts : (n + 1) * len(arrived) // parts], TOPIC_MESSAGES)
        for (changed, _), log in zip(jobs, published):
            # Every micro-batch is run twice, as after a failure.
            for _ in range(2):
                out = changed(first_deliveries(batch, n, folder), n, folder).collect()
            log += [(*r, n) for r in out]
    hubs, named = (spark.createDataFrame(log, f"{schema}, batch_id BIGINT") for log, (_, schema) in zip(published, jobs))
    assert sorted(map(tuple, current_rows(hubs, latest.HUB).collect())) == plain_last(rows)
    assert sorted(map(tuple, latest_per_key(named, ["partition", "offset"]).collect())) == plain_named(rows)


@pytest.mark.parametrize("bucket", [3, 1000])
def test_lateness(spark, rows, bucket):
    assert sorted(map(tuple, lateness(spark.createDataFrame(rows, TOPIC_MESSAGES), bucket).collect())) == plain_lateness(rows)
    assert lateness(spark.createDataFrame([], TOPIC_MESSAGES)).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_lateness_of_stored_messages(spark, data_dir, which):
    base = os.path.join(data_dir, which)
    rows = pq.read_table(os.path.join(base, "topic_messages.parquet")).to_pylist()
    assert sorted(map(tuple, topic_lateness(spark, base).collect())) == plain_lateness(rows)
