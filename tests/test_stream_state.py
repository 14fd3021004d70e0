"""Running values continued over micro-batches against a plain fold."""

import random
import tempfile

from test_rolling import AGGS, fold

from rollstream.operators import aggregates as agg
from rollstream.streaming.running import continued

SCHEMA = "k string, seq bigint, v int"


def values(df):
    return {r.seq: (r.n, r.s, r.lo, r.hi, r.minby_seq, r.maxby_seq, r.first_seq) for r in df.collect()}


def test_micro_batches_continue_like_a_fold(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["a", "a", "b", None]), i, pick.choice([None, -2, 0, 1, 3])) for i in range(60)]
    folder = tempfile.mkdtemp(prefix="running-")
    got = {}
    for n in range(6):
        batch = spark.createDataFrame(rows[10 * n : 10 * n + 10][::-1], SCHEMA)
        # Every micro-batch is delivered twice, as after a failure.
        for _ in range(2):
            found = values(continued(batch, n, ["k"], ["seq"], AGGS, folder, agg.order_buckets(["seq"], 4), fold_every=2))
        got |= found
    assert got == fold(rows)


def test_earlier_micro_batches_come_first(spark):
    folder = tempfile.mkdtemp(prefix="running-")
    late = [spark.createDataFrame([("a", 9, 5)], SCHEMA), spark.createDataFrame([("a", 1, 5)], SCHEMA)]
    first, second = (values(continued(b, n, ["k"], ["seq"], AGGS, folder)) for n, b in enumerate(late))
    assert first == {9: (1, 5, 5, 5, 9, 9, 9)}
    assert second == {1: (2, 10, 5, 5, 9, 9, 9)}


def test_no_python_in_the_plan(spark):
    batch = spark.createDataFrame([("a", 1, 5)], SCHEMA)
    plan = continued(batch, 0, ["k"], ["seq"], AGGS, tempfile.mkdtemp(prefix="running-"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in text and "BatchEvalPython" not in text
