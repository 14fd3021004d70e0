"""Collocations against a plain count of all phrases; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rollstream.llm import phrases


def plain(rows, least, listed):
    counts, sizes = {}, Counter()
    for _, text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in often.items():
            inside = lambda y: len(y) > len(p) and any(y[i : i + len(p)] == p for i in range(len(y)))
            if any(100 * b >= 80 * a for y, b in often.items() if inside(y)):
                continue
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:listed], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def texts(rng, n):
    words = ["The", "the", "of", "é", "É", "New", "york", "a_b", *(f"w{i}" for i in range(30))]
    fixed = ["New York City hall", "of the é", "a_b w1\tw2  w3"]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        yield "".join(p + rng.choice([" ", " ", " ", "  ", ". ", ",", "\n", "\r\n"]) for p in parts)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = [None, "", " \t\n", "word", ".,;", *texts(rng, 250), "x y " * 4000]
    return [(i, t, rng.choice(["en", "en", "fr", None])) for i, t in enumerate(made)] + [(3, "repeated id", "en")]


@pytest.mark.parametrize("shards,least,listed", [(3, 5, 2000), (1, 8, 10), (5, 5, 2000)])
def test_equals_a_count_of_all_phrases(spark, rows, shards, least, listed):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, hash string").repartition(7)
    found = phrases.collocations(docs, least, listed, shards)
    assert sorted(map(tuple, found.collect())) == plain(rows, least, listed)


def test_shared_places_change_no_count(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 5, place_bits=4).collect())) == plain(rows, 5, 2000)


def test_phrases_of_one_text_are_counted_whole_beside_shared_places(spark):
    often = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{often}. " * 5 + ", ".join(" ".join([f"x{i}_{k}"] * 12) for k in range(20)), "en") for i in range(6)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 5, place_bits=10).collect())) == plain(rows, 5, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id bigint, text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000
    found = spark.createDataFrame([("en", "a b", big), ("en", "a", big + 1), ("en", "b", 2 * big)], "lang string, phrase string, n bigint")
    row = phrases._scored(found).first()
    assert (row.a, row.l, row.r, row.score) == (big, big + 1, 2 * big, 2_000_000 * big // (3 * big + 1))


def test_long_texts_are_cut_between_phrases(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 4)
    text = b"one two, three. four five six"
    assert b"".join(phrases._cut(text)) == text and list(phrases._cut(text)) == [b"one two,", b" three.", b" four five six"]
    words = phrases._words("en", [b"a b.c", b"d"])[0]
    assert (words == 0).tolist() == [False, False, True, False, True, False, True] and len(np.unique(words)) == 5
