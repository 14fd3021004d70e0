"""Streams over several micro-batches equal the batch forms; restarts continue."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rollstream.plans import names, numbers, sales, topics
from rollstream.sources.tables import (
    NAME_LINES, NUMBER_LINES, PROFIT_LINES, TOPIC_MESSAGES, read_table, table_path,
)
from rollstream.streaming.changelog import latest_per_key, read_changelog
from rollstream.streaming.runner import run_until_caught_up


def publish_in_parts(spark, df, order, parts, inbox):
    """Write ``df`` as ``parts`` files in ``order`` ranges, oldest first."""
    os.makedirs(inbox, exist_ok=True)
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = df.filter((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        staging = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(inbox))
        piece.coalesce(1).write.mode("overwrite").parquet(staging)
        for f in os.listdir(staging):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staging, f), os.path.join(inbox, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
        t = time.time() - (parts - i) * 10
        os.utime(os.path.join(inbox, f"part-{i:03d}.parquet"), (t, t))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="rollstream-stream-")


def run(start, spark, inbox, work, **kw):
    log, cp = os.path.join(work, "log"), os.path.join(work, "cp")
    run_until_caught_up(start(spark, inbox, log, cp, None, 1, **kw))
    return log


def test_live_name_count_over_many_batches(spark, small, work):
    lines = read_table(spark, table_path(small, "name_lines"), NAME_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "line_id", 4, inbox)
    log = run(names.start_live_name_count, spark, inbox, work)
    schema = "line_id bigint, name string, count bigint"
    from pyspark.sql.types import _parse_datatype_string

    got = read_changelog(spark, log, _parse_datatype_string(schema))
    assert got.select("batch_id").distinct().count() == 4
    want = names.rolling_name_count(spark, small)
    assert sorted(map(tuple, got.select("line_id", "name", "count").collect())) == sorted(map(tuple, want.collect()))


def test_name_totals_stream_over_many_batches(spark, small, work):
    lines = read_table(spark, table_path(small, "name_lines"), NAME_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "line_id", 3, inbox)
    log = run(names.start_name_totals_stream, spark, inbox, work)
    from pyspark.sql.types import _parse_datatype_string

    got = latest_per_key(read_changelog(spark, log, _parse_datatype_string("name string, count bigint")), ["name"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, names.name_count(spark, small).collect()))


def test_monthly_stats_stream_over_many_batches(spark, small, work):
    lines = read_table(spark, table_path(small, "profit_lines"), PROFIT_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "seq", 3, inbox)
    log = run(sales.start_monthly_profit_stats, spark, inbox, work)
    want = sales.monthly_profit_stats(spark, small)
    got = spark.read.parquet(log).select(*sales.STATS_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_odd_even_stream_writes_three_outputs(spark, small, work):
    lines = read_table(spark, table_path(small, "number_lines"), NUMBER_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "seq", 2, inbox)
    log = run(numbers.start_odd_even, spark, inbox, work)
    out = spark.read.text(log)
    routed = numbers.odd_even_split(spark, small)
    assert out.filter("output = 'main'").count() == routed.count()
    evens = sorted(r.value for r in out.filter("output = 'even'").collect())
    assert evens == sorted(r.even_text for r in routed.filter("route = 'even'").collect())
    odds = sorted(int(r.value) for r in out.filter("output = 'odd'").collect())
    assert odds == sorted(r.value for r in routed.filter("route = 'odd'").collect())


def test_monthly_outputs_and_quarantine_streams(spark, small, work):
    lines = read_table(spark, table_path(small, "profit_lines"), PROFIT_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "seq", 2, inbox)
    out = os.path.join(work, "out")
    run_until_caught_up(sales.start_monthly_profit_outputs(spark, inbox, out, os.path.join(work, "cp1"), None, 1))
    text = spark.read.text(out)
    n = sales.monthly_profit_stats(spark, small).count()
    for name in ["sum", "min", "minBy", "max", "maxBy"]:
        assert text.filter(F.col("output") == name).count() == n
    bad = os.path.join(work, "bad")
    run_until_caught_up(sales.start_sales_quarantine(spark, inbox, bad, os.path.join(work, "cp2"), None, 1))
    assert spark.read.parquet(bad).count() == lines.count() - n


def test_average_stream_writes_lines(spark, small, work):
    lines = read_table(spark, table_path(small, "profit_lines"), PROFIT_LINES)
    inbox = os.path.join(work, "in")
    publish_in_parts(spark, lines, "seq", 3, inbox)
    log = run(sales.start_average_profit, spark, inbox, work, text_outputs=True)
    got = [r.value[1:-1].rsplit(",", 1) for r in spark.read.text(log).collect()]
    seen, want = {}, []
    for sale in sorted(sales.sales_line_parse(spark, small).collect(), key=lambda r: r.seq):
        total, n = seen.get(sale.month, (0, 0))
        seen[sale.month] = total + sale.profit, n + 1
        want.append((sale.month, (total + sale.profit) / (n + 1)))
    assert sorted((month, float(mean)) for month, mean in got) == sorted(want)


def test_word_count_restart_continues(spark, small, work):
    records = read_table(spark, table_path(small, "topic_messages"), TOPIC_MESSAGES)
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    log, cp = os.path.join(work, "log"), os.path.join(work, "cp")
    lo, hi = records.agg(F.min("offset"), F.max("offset")).first()
    halves = [records.filter(F.col("offset") <= (lo + hi) // 2), records.filter(F.col("offset") > (lo + hi) // 2)]
    for i, half in enumerate(halves):
        staging = os.path.join(work, f"stage{i}")
        half.coalesce(1).write.parquet(staging)
        for f in os.listdir(staging):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staging, f), os.path.join(inbox, f"part-{i}.parquet"))
        stream = spark.readStream.schema(TOPIC_MESSAGES).parquet(inbox)
        run_until_caught_up(topics.start_topic_word_count(stream, log, cp))
    got = spark.read.parquet(log).select("word", "count")
    want = topics.topic_word_count_batch(spark, small).select("word", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_entry_points_equal_batch(spark, small):
    pairs = [
        (topics.topic_word_count, topics.topic_word_count_batch, ["word", "count"]),
        (topics.json_name_count, topics.json_name_count_batch, ["name", "count"]),
        (topics.topic_word_totals_stream, topics.topic_word_totals, ["word", "count"]),
        (topics.json_name_totals_stream, topics.json_name_totals, ["name", "count"]),
        (sales.monthly_profit_totals_stream, sales.monthly_profit_totals, None),
        (sales.average_profit_per_month_stream, sales.average_profit_per_month, None),
    ]
    for stream_fn, batch_fn, cols in pairs:
        s, b = stream_fn(spark, small), batch_fn(spark, small)
        if cols:
            s, b = s.select(*cols), b.select(*cols)
        assert sorted(map(tuple, s.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), stream_fn.__name__


def test_count_up_stream_fails_on_unreachable_seed(spark, work):
    from rollstream.plans import loop

    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    good = spark.createDataFrame([(1, 3, 0), (2, 10, 1)], "seed_id bigint, value bigint, steps int")
    bad = spark.createDataFrame([(3, 12, 0)], "seed_id bigint, value bigint, steps int")
    for i, df in enumerate([good, bad]):
        staging = os.path.join(work, f"stage{i}")
        df.coalesce(1).write.parquet(staging)
        for f in os.listdir(staging):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staging, f), os.path.join(inbox, f"part-{i}.parquet"))
        t = time.time() - (2 - i) * 10
        os.utime(os.path.join(inbox, f"part-{i}.parquet"), (t, t))
    log, cp = os.path.join(work, "log"), os.path.join(work, "cp")
    with pytest.raises(Exception, match="seeds 3"):
        run_until_caught_up(loop.start_count_up_to_ten(spark, inbox, log, cp, None, 1))
    done = spark.read.parquet(log)
    assert sorted((r.seed_id, r.value, r.steps) for r in done.collect()) == [(1, 10, 7), (2, 10, 1)]


def test_count_up_stream_writes_lines(spark, work):
    from rollstream.plans import loop

    inbox = os.path.join(work, "in")
    spark.createDataFrame([(1, 3, 0), (2, 10, 1), (3, -1, 2)], "seed_id bigint, value bigint, steps int").write.parquet(inbox)
    log = os.path.join(work, "log")
    run_until_caught_up(loop.start_count_up_to_ten(spark, inbox, log, os.path.join(work, "cp"), text_outputs=True))
    assert sorted(r.value for r in spark.read.text(log).collect()) == ["(10,1)", "(10,13)", "(10,7)"]


def test_replayed_batch_is_published_once(spark, work):
    from pyspark.sql.types import _parse_datatype_string

    from rollstream.streaming.changelog import changelog_writer

    log = os.path.join(work, "log")
    write = changelog_writer(log)
    first = spark.createDataFrame([("Nerio", 1), ("Nerio", 2)], "name string, count bigint")
    second = spark.createDataFrame([("Nerio", 3)], "name string, count bigint")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same micro-batch delivered again after a failure
    got = read_changelog(spark, log, _parse_datatype_string("name string, count bigint"))
    assert sorted((r.name, r["count"], r.batch_id) for r in got.collect()) == [
        ("Nerio", 1, 0), ("Nerio", 2, 0), ("Nerio", 3, 1)
    ]


def test_name_totals_from_raw_text_folder(spark, work):
    from pyspark.sql.types import _parse_datatype_string

    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    # Made-up name files arriving one after the other.
    for i, rows in enumerate([["Nella", "Orin", "Nella"], ["Nuno", " Nella", "Nella"]]):
        with open(os.path.join(inbox, f"names-{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
        t = time.time() - (2 - i) * 10
        os.utime(os.path.join(inbox, f"names-{i}.txt"), (t, t))
    log, cp = os.path.join(work, "log"), os.path.join(work, "cp")
    run_until_caught_up(names.start_name_totals_stream(spark, inbox, log, cp, None, 1, input_format="text"))
    got = latest_per_key(read_changelog(spark, log, _parse_datatype_string("name string, count bigint")), ["name"])
    assert sorted(map(tuple, got.collect())) == [("Nella", 3), ("Nuno", 1)]
    updates = read_changelog(spark, log, _parse_datatype_string("name string, count bigint"))
    assert sorted((r.batch_id, r.name, r["count"]) for r in updates.collect()) == [
        (0, "Nella", 2), (1, "Nella", 3), (1, "Nuno", 1)
    ]
