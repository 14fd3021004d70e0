"""Runs of received offsets, against runs worked out in plain Python."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from rollstream.plans.delivery import offset_runs, topic_offset_coverage


def plain_runs(rows):
    """``rows``: (topic, partition, offset, value, timestamp)."""
    seen = {}
    for topic, partition, offset, value, time in rows:
        seen.setdefault((topic, partition, offset), []).append((value, time))
    runs = []
    for (topic, partition, offset), found in sorted(seen.items()):
        if not runs or runs[-1][:2] != [topic, partition] or runs[-1][3] != offset - 1:
            runs.append([topic, partition, offset, offset, 0, 0, found[0][1], found[0][1]])
        run = runs[-1]
        run[3] = offset
        run[4] += len(found) - 1
        run[5] += found[0][0] is None
        run[6], run[7] = min(run[6], found[0][1]), max(run[7], found[0][1])
    return sorted(map(tuple, runs))


@pytest.mark.parametrize("bucket", [1, 4, 1000])
def test_runs_across_ranges_and_gaps(spark, bucket):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for partition in range(3):
        for offset in range(60):
            if rng.random() < 0.85:
                row = ("t", partition, offset, None if rng.random() < 0.2 else b"x", start + dt.timedelta(seconds=rng.randrange(999)))
                rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    assert sorted(map(tuple, offset_runs(table, bucket).collect())) == plain_runs(rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_every_stored_row_is_counted(spark, data_dir, which):
    base = os.path.join(data_dir, which)
    runs = topic_offset_coverage(spark, base).collect()
    total = sum(r.last_offset - r.first_offset + 1 + r.copies for r in runs)
    assert total == pq.read_metadata(os.path.join(base, "topic_messages.parquet")).num_rows
