"""Payouts, folds in order and the month to date, against plain Python."""

import datetime as dt
import os
import random
import re
import tempfile

import pyarrow.parquet as pq
import pytest

import plain_semantics as ref
from rollstream.operators.fold import reduce_in_order
from rollstream.plans import payouts, products
from rollstream.streaming.changelog import current_rows, latest_per_key, read_changelog, read_since_snapshot, write_snapshot


def plain_sales(lines):
    """(seq, day or None, category, product, profit) of lines with a valid profit."""
    for seq, line in lines:
        f = ref.java_split(line, ",")
        if len(f) >= 5 and re.fullmatch("[+-]?[0-9]+", f[4], re.ASCII) and -(2**31) <= int(f[4]) < 2**31:
            date = re.fullmatch(r"([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})", f[0], re.ASCII)
            try:
                day = date and dt.date(int(date[4]), int(date[3]), int(date[1]))
            except ValueError:
                day = None
            yield seq, day, f[2], f[3], int(f[4])


def plain_month_to_date(lines):
    days = {}
    for seq, day, _, product, profit in plain_sales(lines):
        if day:
            days.setdefault((product, day), []).append((profit, -seq))
    out = []
    for (product, day), sales in days.items():
        month = [s for (p, d), found in days.items() if p == product and d <= day and d.replace(day=1) == day.replace(day=1) for s in found]
        best = max(month)
        out.append((product, day, len(sales), sum(s[0] for s in sales), sum(s[0] for s in month), best[0], -best[1]))
    return sorted(out)


def stored(base):
    table = pq.read_table(os.path.join(base, "profit_lines.parquet"))
    return sorted(zip(table["seq"].to_pylist(), table["line"].to_pylist()))


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_payouts(spark, odd, batch_rows):
    want, open_ = [], {}
    for seq, _, category, _, profit in plain_sales(stored(odd)):
        row = open_.setdefault(category, [category, 1, seq, seq, 0, 0, False])
        row[2] = row[2] if row[4] else seq
        row[3:6] = seq, row[4] + 1, row[5] + profit
        if row[5] >= payouts.DUE:
            want.append((*row[:6], True))
            open_[category] = [category, row[1] + 1, seq, seq, 0, 0, False]
    want += [tuple(r) for r in open_.values() if r[4]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert sorted(map(tuple, payouts.profit_payouts(spark, odd).collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reduce_that_is_not_associative(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", None]), i, rng.randint(0, 99)) for i in range(25_000)]
    fn = lambda acc, row: {"k": row["k"], "v": (3 * acc["v"] - row["v"]) % 1009}
    want, last = {}, {}
    for k, i, v in rows:
        last[k] = want[i] = (3 * last[k] - v) % 1009 if k in last else v
    found = reduce_in_order(spark.createDataFrame(rows, "k string, i bigint, v bigint").repartition(5), ["k"], "i", fn)
    assert {r.i: r.v for r in found.collect()} == want


@pytest.mark.parametrize("order", ["as sent", "shuffled"])
def test_month_to_date_over_micro_batches(spark, odd, order):
    lines = stored(odd)
    want = plain_month_to_date(lines)
    if order == "shuffled":
        random.Random(4).shuffle(lines)
    folder, log = tempfile.mkdtemp(prefix="kept-"), tempfile.mkdtemp(prefix="log-")
    for n in range(3):
        batch = spark.createDataFrame(lines[n::3], "seq bigint, line string")
        products._changed_days(batch, n, folder).write.parquet(f"{log}/batch_id={n}")
    rows = current_rows(spark.read.parquet(log), ["product", "day"])
    assert sorted(map(tuple, rows.select(*products.month_to_date(products.product_days(batch)).columns).collect())) == want


def test_snapshot_stands_for_the_log_before_it(spark):
    log, snapshots = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="snapshots-")
    names = lambda rows: spark.createDataFrame(rows, "name string, count bigint")
    publish = lambda n, rows: names(rows).write.mode("overwrite").parquet(f"{log}/batch_id={n}")
    schema = names([]).schema
    publish(0, [("Nora", 1), ("Nils", 2)])
    publish(1, [("Nora", 3)])
    until = write_snapshot(read_changelog(spark, log, schema), ["name"], snapshots)
    # The last micro-batch is published once more, as after a failure, and another follows.
    publish(1, [("Nora", 3)])
    publish(2, [("Nova", 1), ("Nils", 5)])
    since = read_since_snapshot(spark, log, schema, snapshots, until)
    assert sorted(map(tuple, latest_per_key(since, ["name"]).collect())) == [("Nils", 5), ("Nora", 3), ("Nova", 1)]
    assert since.count() == 4
    assert write_snapshot(since, ["name"], snapshots) == 2
    assert read_since_snapshot(spark, log, schema, snapshots, 2).count() == 3
