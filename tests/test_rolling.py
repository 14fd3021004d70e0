"""Running aggregates against a plain fold, including ties, negatives and nulls."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollstream.operators import aggregates as agg


def fold(rows):
    """rows: (key, seq, v) sorted by seq; returns {seq: (...)}"""
    state = {}
    out = {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        s = state.setdefault(key, {"n": 0, "sum": None, "min": None, "max": None,
                                   "minby": None, "maxby": None, "first": seq})
        s["n"] += 1
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            if s["min"] is None or v < s["min"]:
                s["min"], s["minby"] = v, seq
            if s["max"] is None or v > s["max"]:
                s["max"], s["maxby"] = v, seq
        out[seq] = (s["n"], s["sum"], s["min"], s["max"], s["minby"], s["maxby"], s["first"])
    return out


AGGS = [
    agg.count("n"), agg.sum_of("v", "s"), agg.min_of("v", "lo"), agg.max_of("v", "hi"),
    agg.min_by("v", ["seq"], "minby"), agg.max_by("v", ["seq"], "maxby"), agg.first(["seq"], "first"),
]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=1, max_size=40,
)


def run(spark, rows, width):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq bigint, v int")
    got = agg.rolling(df, ["k"], ["seq"], AGGS, bucket_width=width).collect()
    return data, {
        r.seq: (r.n, r.s, r.lo, r.hi, r.minby_seq, r.maxby_seq, r.first_seq) for r in got
    }


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 5, 1 << 20]))
def test_rolling_matches_fold(spark, rows, width):
    data, got = run(spark, rows, width)
    assert got == fold(data)


def test_fixture_sales(spark):
    # The seven sales of the documented sales example; rows 4 and 7 tie.
    sales = [("June", 1, 12), ("June", 2, 10), ("July", 3, -4), ("June", 4, 10),
             ("June", 5, 30), ("July", 6, 7), ("June", 7, 30)]
    df = spark.createDataFrame(sales, "k string, seq bigint, v int")
    got = {r.seq: r for r in agg.rolling(df, ["k"], ["seq"], AGGS, bucket_width=2).collect()}
    assert [got[i].s for i in range(1, 8)] == [12, 22, -4, 32, 62, 3, 92]
    assert [got[i].minby_seq for i in range(1, 8)] == [1, 2, 3, 2, 2, 3, 2]
    assert [got[i].maxby_seq for i in range(1, 8)] == [1, 1, 3, 1, 5, 6, 5]


def test_totals(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", None)], "k string, v int")
    got = {r.k: (r.n, r.s) for r in agg.totals(df, ["k"], [agg.count("n"), agg.sum_of("v", "s")]).collect()}
    assert got == {"a": (2, 6), "b": (1, None)}
