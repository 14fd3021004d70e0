"""Running reduce with a Python function against a plain fold."""

import sys

from pyspark import cloudpickle

from rollstream.operators.fold import rolling_reduce

# The fold functions below run on executors, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_sale(acc, row):
    # Keeps the accumulator's text fields, adds profit and count.
    return {"month": acc["month"], "category": acc["category"],
            "profit": acc["profit"] + row["profit"], "n": acc["n"] + row["n"]}


def concat(acc, row):
    # Associative but not commutative: the order of rows matters.
    return {"k": acc["k"], "s": acc["s"] + row["s"]}


def plain(rows, key, fn):
    state, out = {}, {}
    for seq, rec in sorted(rows, key=lambda r: r[0]):
        k = rec[key]
        state[k] = dict(rec) if k not in state else fn(state[k], rec)
        out[seq] = state[k]
    return out


def test_sales_fold_keeps_first_text(spark):
    sales = [(1, "June", "Category5", 12), (2, "June", "Category4", 10), (3, "July", "Category1", -4),
             (4, "June", "Category2", 10), (5, "June", "Category3", 30), (6, None, "x", 7), (7, None, "y", 1)]
    df = spark.createDataFrame([(s, m, c, p, 1) for s, m, c, p in sales],
                               "seq bigint, month string, category string, profit int, n int")
    got = {r.seq: r.asDict() for r in rolling_reduce(df, ["month"], "seq", add_sale, bucket_width=2).collect()}
    want = plain([(s, {"month": m, "category": c, "profit": p, "n": 1}) for s, m, c, p in sales], "month", add_sale)
    for seq, rec in want.items():
        assert {k: got[seq][k] for k in rec} == rec
    assert got[5]["profit"] == 62 and got[5]["category"] == "Category5"


def test_order_sensitive_fold_across_buckets(spark):
    rows = [(i, "a" if i % 3 else "b", chr(97 + i % 26)) for i in range(60)]
    df = spark.createDataFrame(rows, "seq bigint, k string, s string")
    for width in (1, 4, 1 << 20):
        got = {r.seq: r.s for r in rolling_reduce(df, ["k"], "seq", concat, bucket_width=width).collect()}
        want = plain([(i, {"k": k, "s": s}) for i, k, s in rows], "k", concat)
        assert got == {i: rec["s"] for i, rec in want.items()}
