"""Message jobs against a plain-Python statement of their semantics."""

import os
from collections import Counter

import pytest

import plain_semantics as ref
from rollstream.plans import topics


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(base):
    return os.path.join(base, "topic_messages.parquet")


def test_decode_drops_tombstones_and_copies(spark, base):
    got = sorted(
        (r.topic, r.partition, r.offset, r.text) for r in topics.topic_value_decode(spark, base).collect()
    )
    want = [(m["topic"], m["partition"], m["offset"], m["text"]) for m in ref.messages(table(base))]
    assert got == want


def test_word_tokens_and_totals(spark, base):
    toks = ref.word_tokens(table(base))
    assert sorted(map(tuple, topics.word_tokens(spark, base).collect())) == sorted(toks)
    want = Counter(w for *_, w in toks)
    got = {r.word: r["count"] for r in topics.topic_word_totals(spark, base).collect()}
    assert got == dict(want)


def test_running_word_counts(spark, base):
    want = ref.running_counts(sorted(ref.word_tokens(table(base))))
    got = sorted(map(tuple, topics.topic_word_count_batch(spark, base).collect()))
    assert got == sorted(want)


def test_running_word_counts_with_small_buckets(spark, base):
    from rollstream.plans._io import load
    from rollstream.sources.tables import TOPIC_MESSAGES

    msgs = topics.decode_messages(load(spark, base, "topic_messages", TOPIC_MESSAGES), ["chatter"])
    got = sorted(map(tuple, topics.running_word_counts(topics.word_tokens_of(msgs), offset_bucket=3).collect()))
    assert got == sorted(ref.running_counts(sorted(ref.word_tokens(table(base)))))


def test_distinct_estimate_within_bound(spark, base):
    toks = ref.word_tokens(table(base))
    exact = len({w for *_, w in toks})
    row = topics.topic_distinct_words_approx(spark, base).first()
    assert row.tokens == len(toks)
    assert abs(row.distinct_words - exact) <= 0.05 * exact


def test_frequent_words(spark, base):
    toks = ref.word_tokens(table(base))
    total = len(toks)
    counts = Counter(w for *_, w in toks)
    got = {r.word: r.est_count for r in topics.topic_word_frequency_approx(spark, base).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert abs(got[w] - c) <= 0.01 * c
        if c < 0.0005 * total:
            assert w not in got


def test_json_names(spark, base):
    want = ref.profile_names(table(base))
    got = [tuple(r) for r in topics.json_name_extract(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    totals = Counter(n for *_, n in want)
    got_totals = {r.name: r["count"] for r in topics.json_name_totals(spark, base).collect()}
    assert got_totals == dict(totals)
    running = ref.running_counts(sorted(want, key=lambda r: (r[0], r[1])))
    got_running = [tuple(r) for r in topics.json_name_count_batch(spark, base).collect()]
    assert sorted(got_running, key=str) == sorted(running, key=str)


def test_rejected_profile_messages(spark, base):
    got = sorted(tuple(r) for r in topics.rejected_profile_messages(spark, base).collect())
    assert got == sorted(ref.rejected_profiles(table(base)))
    accepted = len(ref.profile_names(table(base)))
    assert accepted + len(got) == len(ref.messages(table(base), ["profiles"]))


def test_running_word_counts_per_partition(spark, base):
    want = ref.running_counts([(*t[:3], (t[0], t[3])) for t in sorted(ref.word_tokens(table(base)))])
    got = topics.topic_word_count_by_partition(spark, base).collect()
    assert sorted((r.partition, r.offset, r.position, (r.partition, r.word), r["count"]) for r in got) == sorted(want)
