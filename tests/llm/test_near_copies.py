"""Large groups of near copies, of which many don't match each other; all texts are made up."""

import random

import pytest

from rollstream.llm import near_dedup


def near_copies(rng, n, words=120, changed=(1, 7)):
    base = [f"w{i}" for i in range(words)]
    out = []
    for k in range(n):
        text = list(base)
        for at in rng.sample(range(words), rng.randint(*changed)):
            text[at] = f"new{k}x{at}"
        out.append(text)
    return out


def components(texts, width, percent=80):
    sets = [{tuple(t[i : i + width]) for i in range(len(t) - width + 1)} for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            if root(a) != root(b) and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {i: root(i) for i in range(len(texts))}


@pytest.mark.parametrize("variants", [1, 3])
def test_groups_equal_brute_force(spark, variants):
    rng = random.Random(variants)
    texts = [t[v * 9 :] + [f"v{v}-{i}" for i in range(v * 9)] for v in range(variants) for t in near_copies(rng, 240 // variants)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = near_dedup.near_groups(docs, width=2).select("doc_id", "component_id").collect()
    assert dict(map(tuple, found)) == components(texts, 2)


def test_comparisons_grow_in_proportion(spark, monkeypatch):
    made = {}
    compare = near_dedup._compared
    for copies in (150, 300):
        rng = random.Random(copies)
        # The first document has more changes than the others, so that few match it.
        texts = near_copies(rng, 1, changed=(9, 9)) + near_copies(rng, copies, changed=(1, 5))
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
        pairs = made.setdefault(copies, [])
        monkeypatch.setattr(near_dedup, "_compared", lambda df, *rest: pairs.append(df.count()) or compare(df, *rest))
        found = near_dedup.near_groups(docs, width=2).select("doc_id", "component_id").collect()
        assert dict(map(tuple, found)) == components(texts, 2)
    # Comparing all pairs would make four times as many.
    assert sum(made[300]) < 2.5 * sum(made[150])
