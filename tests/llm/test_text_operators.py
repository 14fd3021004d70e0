"""Operators against brute force on small rows, odd ones included.

All texts, and the strings that look like credentials, are made up.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from rollstream.llm import bpe, exact_dedup, mixing, near_dedup, pieces, quality, repeats, secret_scan, sharding, tables, token_files, wordpiece
from rollstream.llm.huffman import Codebook, code_lengths
from rollstream.llm.cuckoo import DigestIndex
from rollstream.llm.tables import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, digest int, ids string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    passage = words(rng, 150)
    long = words(rng, 3000)
    texts = [None, "", " \n\t", "one", "Two words", long, long + " end", "x" * 2000, "ab" * 900]
    texts += [words(rng, 60) for _ in range(20)]
    texts += [f"{words(rng, 30)} {passage} {words(rng, 30)}" for _ in range(6)]
    base = words(rng, 100).split(" ")
    for i in range(12):
        changed = list(base)
        changed[i * 7] = f"new{i}"
        texts.append(" ".join(changed))
    texts += texts[5:12] + ["password = hunter22 AKIA" + "Z9" * 9 + " " + "0af" * 9 + " token:abc"]
    return [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, none, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    found = by_id(exact_dedup.mark_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.mark_copies(none).count() == 0
    twice = docs.union(docs)
    kept = exact_dedup.distinct_documents(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_digest_index_grows_and_deletes():
    index = DigestIndex(4)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        index.put(d, (i,))
    assert all(index.get(d) == (i,) for i, d in enumerate(digests))
    for d in digests[::2]:
        index.delete(d)
    assert [index.get(d) is None for d in digests[:4]] == [True, False, True, False]


def test_near_groups(docs, none, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", text or "") if x]
        sets[i] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = by_id(near_dedup.near_groups(docs, width=2))
    assert {i: r.component_id for i, r in found.items()} == least
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.near_groups(none).count() == 0


def test_repeated_passages(docs, none, rows):
    length = 400
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    found = by_id(repeats.remove_repeats(docs, length))
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[:-1] & ~np.r_[False, gone[:-1]][:-1]).sum())
        assert (bytes(found[i].kept), found[i].n_spans) == (kept, spans)
    assert repeats.remove_repeats(none).count() == 0


def test_rows_of_many_texts_share_a_frame():
    rows = {name: np.arange(2) for name in ("at", "first", "last", "core", "span")}
    (frame,) = repeats._frames(((i, 10 * i), rows, np.array([1, 2])) for i in range(3))
    assert frame[["id", "text_key", "at", "weight"]].values.tolist() == [[i, 10 * i, k, k + 1] for i in range(3) for k in range(2)]


def test_long_lists_of_repeats_are_not_broadcast(docs, rows, monkeypatch):
    whole = by_id(repeats.remove_repeats(docs))
    monkeypatch.setattr(tables, "FEW_ROWS", len(rows))
    found = repeats.remove_repeats(docs)
    assert "strategy=broadcast" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert by_id(found) == whole


def test_mix_meets_targets(spark, none):
    rng = random.Random(2)
    sized = [(i, s, rng.randint(0, 9)) for i, s in enumerate(["a"] * 30 + ["b"] * 3000 + [None] * 500)]
    found = mixing.plan_mix(spark.createDataFrame(sized, "doc_id bigint, source string, size bigint")).collect()
    total, size = sum(n for *_, n in sized), Counter()
    for _, s, n in sized:
        size[s] += n
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.repeats <= 3 and r.source_size == size[r.source]
        taken[r.source] += r.repeats * r.size
        target[r.source] = r.target
    assert target["a"] == 3 * size["a"] and abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert mixing.repeated_documents(none).count() == 0


def filled(sizes, weights, epochs=3):
    """Targets by plain water-filling: whoever would get too much is set to the cap, the rest is shared anew."""
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(epochs * sizes[s] for s in capped)
        share = {s: left * weights[s] / sum(w for t, w in weights.items() if t not in capped) for s in sizes if s not in capped}
        over = {s for s, x in share.items() if x > epochs * sizes[s]}
        if not over:
            return share | {s: epochs * sizes[s] for s in capped}
        capped |= over


def test_mixed_rows_meet_plain_water_filling(spark):
    rng = random.Random(8)
    names = ["a"] * 15 + ["b"] * 40 + ["c"] * 900 + ["d"] * 300 + [None] * 200
    rows = [(i, s, " ".join(["w"] * rng.randint(0, 12)), i) for i, s in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    sizes = Counter()
    for _, s, text, _ in rows:
        sizes[s] += len(text.split())
    want = filled(sizes, {"a": 1, "b": 2, "c": 3, "d": 1, None: 2})
    assert want["b"] == 3 * sizes["b"] and want["c"] < 3 * sizes["c"]
    mixed = mixing.repeated_documents(docs)
    assert mixed.columns == docs.columns
    taken, times = Counter(), Counter()
    for r in mixed.collect():
        assert tuple(r) == rows[r.doc_id]
        taken[r.source] += len(r.text.split())
        times[r.doc_id] += 1
    assert all(abs(taken[s] - want[s]) <= 6 for s in want)
    for name in want:
        counts = {times[i] for i, s, *_ in rows if s == name}
        assert max(counts) <= 3 and max(counts) - min(counts) <= 1


def test_shards_have_gapless_slots_and_grow_by_moving_in(spark, docs, none):
    many = spark.range(20000).selectExpr("id as doc_id", "cast(id as string) text")
    found = sharding.shard_documents(many, sharding.shard_tree(), sharding.shard_tree(added=1)).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
        assert r.text_crc32 == zlib.crc32(str(r.doc_id).encode())
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 20000 / 24) < 150 for s in slots.values())
    assert sharding.shard_documents(none, sharding.shard_tree(), sharding.shard_tree()).count() == 0


def test_secrets(docs, none, rows):
    found = by_id(secret_scan.find_secrets(docs))
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    for i, text, *_ in rows:
        direct = [
            (m.start(), n, r.kind, m.end())
            for n, r in enumerate(rules)
            for m in re.finditer(r.pattern, text or "", re.ASCII)
            if len(m[r.group]) >= r.least
        ]
        assert [(s.start, s.kind, s.end) for s in found[i].secrets] == [(a, k, e) for a, _, k, e in sorted(direct)]
    assert [s.kind for s in found[len(rows) - 1].secrets] == ["assign", "access", "hex"]
    assert secret_scan.find_secrets(none).count() == 0


def test_encoding_equals_the_libraries(spark, docs, none, rows, tmp_path):
    import tiktoken
    from tokenizers import Tokenizer

    from rollstream.llm.pieces import SPLIT_PATTERN

    ranks = bpe.read_ranks()
    tokens = wordpiece.rank_file_tokens(ranks)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = by_id(bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks))
    for i, text, *_ in rows:
        assert found[i].ids == library.encode_ordinary(text or "") and bytes(found[i].decoded) == (text or "").encode()
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        content = f.read()
    other = Tokenizer.from_str(content.decode())
    path = os.path.join(tmp_path, "corpus")
    token_files.write_token_files(docs, path, content)
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect()):
        ids = other.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(none, f"{path}-none", content)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_ids_are_counted_as_they_are_encoded(docs):
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        stored = token_files._tokenized(docs, f.read(), 0).toPandas()
    texts = stored[stored["counts"].isna()]
    ids = np.concatenate([token_files._ids(d, s) for d, s in zip(texts["ids"], texts["small"])])
    counts = [np.frombuffer(c, np.int64) for c in stored["counts"].dropna()]
    total = sum(np.pad(c, (0, 60_000 - len(c))) for c in counts)
    assert total.tolist() == np.bincount(ids, minlength=60_000).tolist()


def test_pipeline_decodes_its_ids(spark, docs, rows):
    found = by_id(corpus_pipeline.encode(spark, docs, ""))
    for i, text, *_ in rows:
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_pipeline_keeps_ids_before_decoding(spark, docs):
    plan = corpus_pipeline.encode(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_pipeline_passes_few_texts_at_once(spark, docs):
    names = list(corpus_pipeline.SHORT_BATCHES)
    before = {name: spark.conf.get(name) for name in names}
    try:
        corpus_pipeline.encode(spark, docs, "")
        sizes = spark.range(0, 3000, 1, 1).mapInPandas(lambda parts: (p.assign(id=len(p)) for p in parts), "id bigint")
        assert max(r.id for r in sizes.collect()) <= 500
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_each_document_is_coded_once(spark, docs, rows, tmp_path, monkeypatch):
    log = str(tmp_path / "coded")

    class Counting(Codebook):
        def encode(self, ids, sizes):
            with open(log, "a") as f:
                f.write("x" * len(sizes))
            return super().encode(ids, sizes)

    monkeypatch.setattr(token_files, "Codebook", Counting)
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        token_files.write_token_files(docs.repartition(3), str(tmp_path / "corpus"), f.read())
    assert os.path.getsize(log) == len(rows)


def test_chunks_are_split_like_whole_texts():
    rng = random.Random(8)
    texts = ["".join(rng.choices(" '.,#sté1½\n\t\xa0", [9, 3, 1, 1, 1, 3, 3, 3, 1, 1, 1, 1, 1], k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = pieces.ChunkEncoder(lambda new: [f"{p}|".encode("utf-32-le") for p in new], most=50)
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        found = [ids.tobytes().decode("utf-32-le") for ids in encoder.encode(some)]
        assert found == ["".join(f"{p}|" for p in pieces.split_pieces(t)) for t in some]


def test_huffman_limits_lengths():
    counts = np.array([1, 1] + [2**k for k in range(1, 40)])
    lengths = code_lengths(counts)
    assert lengths.max() == 20 and sum(2.0 ** -lengths.astype(int)) == 1
    ids, sizes = np.random.default_rng(1).integers(0, 41, 1000), np.array([0, 1, 127, 128, 129, 615])
    book = Codebook(lengths)
    runs = book.encode(ids, sizes)
    offsets = np.cumsum([0, *(8 * len(b) for b, _ in runs)])
    marks = np.concatenate([m + o for (_, m), o in zip(runs, offsets)])
    assert (book.decode(b"".join(b for b, _ in runs), marks, sizes) == ids).all()


def test_piece_counts_are_greedy():
    rng = random.Random(1)
    for _ in range(100):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(12)}
        text = [bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(20)]

        def greedy(word):
            n = 0
            while word:
                piece = next((word[:k] for k in range(len(word), 0, -1) if word[:k] in vocabulary), None)
                if piece is None:
                    return 1
                n, word = n + 1, word[len(piece) :]
            return n

        n_words, n_tokens = wordpiece.count_pieces(wordpiece.PieceCounter(list(vocabulary)), [b" ".join(text), b""])
        assert n_words.tolist() == [20, 0] and n_tokens.tolist() == [sum(map(greedy, text)), 0]


def test_quality_counts_and_cutoffs(spark, docs, none, rows):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    found = by_id(quality.judge_documents(docs, labels))
    for i, text, *_ in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", text or "") if x]
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        twice = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        # One label certifies nothing, so only the base rule rejects.
        assert r.kept != r.base_failed
    assert quality.good_documents(none, labels).count() == 0
    good = [("en", f"{i} " + "plain words of a good text " + " ".join(str((i + 1) * k) for k in range(9)), 1) for i in range(6000)]
    bad = [("en", t + " ### $$$ %%%", 0) for _, t, _ in good[:500]]
    made = spark.createDataFrame([(i, t, lang, q) for i, (lang, t, q) in enumerate(good + bad)], "doc_id long, text string, lang string, quality int")
    kept = quality.good_documents(made.drop("quality"), made.select("doc_id", "quality"))
    assert kept.count() == 6000 and kept.agg({"doc_id": "max"}).first()[0] == 5999


def test_few_hundred_labels_give_cutoffs(spark):
    # Made-up texts: the low-quality ones have symbols, the good ones none.
    plain = lambda i: f"{i} plain words of a good text " + " ".join(str((i + 1) * k) for k in range(9))
    sizes = {"en": 500, "fr": 320, "de": 200}
    texts = [(lang, plain(i) + end, q) for lang, n in sizes.items() for q, end, m in ((1, "", n), (0, " ### $$$ %%%", 20)) for i in range(m)]
    made = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string, quality int")
    labels = made.select("doc_id", "quality")
    kept = quality.good_documents(made, labels).groupBy("lang", "quality").count().collect()
    # 200 good documents cannot show a loss of at most 1% with 95% confidence.
    want = {("en", 1): 500, ("fr", 1): 320, ("de", 1): 200, ("de", 0): 20}
    assert {(r["lang"], r["quality"]): r["count"] for r in kept} == want
    judged = quality.judge_documents(made, labels).filter("kept")
    assert judged.count() == sum(want.values())


def test_cutoffs_stop_where_good_documents_are_lost():
    risk = quality.QualityRisk()
    # Signals are given as the number of cutoffs they are above.
    good = Counter({(0, 0, 0, 0): 9800, (3, 0, 0, 0): 200})
    bad = Counter({(2, 0, 0, 0): 50, (6, 0, 0, 0): 50, (0, 0, 0, 4): 30})
    assert quality.language_cutoffs({"en": good}, {"en": bad}, risk) == {"en": {"symbols": 75, "repeats": 30}}
    for k, n in ((0, 312), (3, 2000), (9, 1000)):
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert quality.at_most(k, n, 0.01) == pytest.approx(exact)
