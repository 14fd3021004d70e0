"""Phrases of two to four words that occur together more often than their parts suggest.

The number of different phrases is close to the number of words, so most are
never counted (dynamic itemset counting).  The corpus is dealt into shards that
are scanned in turn, again and again:

- single words are counted from the first scan on;
- a longer phrase is counted from the scan after both of its parts, without its
  last word and without its first, have reached the least count;
- every phrase is counted for one full cycle of shards, wherever it started.

Scans tell phrases by 64-bit hashes, and a last pass over the texts reads the
words of those found.  Two phrases of one hash would be counted together; among
a hundred billion phrases that befalls a given one with a chance of 1 in 10**8.

When a phrase became worth extending is looked up in a table of fixed size by
some bits of its hash.  Phrases that share a place there are extended earlier
than needed, which costs time and changes no count.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.llm.shingles import STEP, mix, run_hashes
from rollstream.llm.tables import documents, saved
from rollstream.llm.wordpiece import blocks
from rollstream.workspace import scratch_dir

LONGEST = 4
SHARDS = 3
#: Bits of a hash that name its place in the table of phrases worth extending (one byte each).
PLACE_BITS = 24
NEVER = 255
#: Phrases counted together by one call, on average, and by one scan before it passes them on.
BUCKET_PHRASES = 1 << 19
HELD_PHRASES = 1 << 22
#: Parts of the texts, of which the first is read for all phrases found.
PARTS = 8

STOPS = b".,;:!?\n\x0b\x0c\r"
_STOP = np.isin(np.arange(256), list(STOPS))
_APART = _STOP | np.isin(np.arange(256), list(b" \t"))
_next_stop = re.compile(b"[" + re.escape(STOPS) + b"]").search
BLOCK_BYTES = 1_000_000


def _cut(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK_BYTES``, cut where no phrase goes on."""
    at = 0
    while len(text) - at > BLOCK_BYTES and (stop := _next_stop(text, at + BLOCK_BYTES)):
        yield text[at : stop.end()]
        at = stop.end()
    yield text[at:]


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[str, list[bytes]]]:
    for lang, texts in batch.groupby("lang")["text"]:
        for block in blocks([part for t in texts for part in _cut(t.encode())], BLOCK_BYTES):
            yield lang, block


def _words(lang: str, texts: list[bytes]) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    """Hashes of the words in order, with a 0 wherever no phrase goes on, and the text, starts and ends of each."""
    raw = b"\n".join([b"", *texts, b""])
    data = np.frombuffer(raw, dtype=np.uint8)
    hashes, starts, ends = run_hashes(data, _APART[data])
    own = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)
    hashes = np.maximum(mix(hashes + own), np.uint64(1))
    piece = np.cumsum(_STOP[data])[starts]
    at = np.arange(len(hashes)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    out = np.zeros((len(hashes), 3) if not len(at) else (int(at[-1]) + 2, 3), dtype=np.uint64)
    out[at] = np.column_stack([hashes, starts.astype(np.uint64), ends.astype(np.uint64)])
    return out[:, 0].copy(), raw, out[:, 1].astype(np.int64), out[:, 2].astype(np.int64)


def _place(hashes: np.ndarray, places: int) -> np.ndarray:
    """Where hashes lie in a table of ``places`` entries, a power of 2."""
    return (hashes >> np.uint64(65 - places.bit_length())).astype(np.int64)


def _extended(words: np.ndarray, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, positions, hashes and first scan of the phrases whose parts have been reached."""
    at = np.flatnonzero(words)
    hashes = words[at]
    first = np.ones(len(at), dtype=np.int64)
    for length in range(2, LONGEST + 1):
        since = reached[_place(hashes, len(reached))]
        known = since != NEVER
        # A phrase can share its place with one reached before its own first scan.
        at, hashes, first = at[known], hashes[known], np.maximum(first[known], since[known].astype(np.int64) + 1)
        both = np.flatnonzero(np.diff(at) == 1)
        first = np.maximum(first[both], first[both + 1])
        at = at[both]
        hashes = mix(hashes[both] * STEP + words[at + length - 1])
        yield length, at, hashes, first


def _counted(hashes: list[np.ndarray], length: int, bits: int) -> Iterator[dict]:
    """Distinct hashes with their counts, a row for each range of hashes that the leading ``bits`` name."""
    found, n = np.unique(np.concatenate(hashes), return_counts=True)
    bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=1 << bits))
    for a, b in zip(edges, edges[1:]):
        yield {
            "length": length, "bucket": int(bucket[a]), "hashes": found[a:b].tobytes(),
            "n": n[a:b].astype("<i8").tobytes(), "since": None,
        }


COUNTS = "length int, bucket bigint, hashes binary, n binary, since binary"
MERGED = COUNTS + ", places array<int>, done binary, done_n binary"


def _shared(spark: SparkSession, reached: np.ndarray) -> Broadcast:
    return spark.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))


def _scan(shard: DataFrame, reached: Broadcast, step: int, shards: int, bits: int) -> DataFrame:
    """Counts of the phrases to be counted in this step."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.frombuffer(zlib.decompress(reached.value), dtype=np.uint8)
        held: dict[int, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for raw in batch["words"]:
                words = np.frombuffer(raw, dtype=np.uint64)
                if step <= shards:
                    held.setdefault(1, []).append(words[words > 0])
                for length, _, hashes, first in _extended(words, table):
                    held.setdefault(length, []).append(hashes[step < first + shards])
                size += len(words)
                if size > HELD_PHRASES:
                    yield pd.DataFrame([row for k, h in held.items() for row in _counted(h, k, bits)], columns=list(_COLUMNS))
                    held, size = {}, 0
        if held:
            yield pd.DataFrame([row for k, h in held.items() for row in _counted(h, k, bits)], columns=list(_COLUMNS))

    return shard.select("words").mapInPandas(run, COUNTS)


_COLUMNS = ("length", "bucket", "hashes", "n", "since")


def _merge(counts: DataFrame, step: int, shards: int, least: int, places: int) -> DataFrame:
    """Counts so far of phrases still being counted.

    ``places`` names those that have reached the least count; ``done`` and
    ``done_n`` hold those that also completed their cycle.
    """

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in parts["hashes"]])
        n = np.concatenate([np.frombuffer(c, np.int64) for c in parts["n"]])
        since = np.concatenate([
            np.full(len(h) // 8, step, np.uint8) if s is None else np.frombuffer(s, np.uint8)
            for h, s in zip(parts["hashes"], parts["since"])
        ])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        hashes, n, since = hashes[first], np.add.reduceat(n[order], first), np.minimum.reduceat(since[order], first)
        often, over = n >= least, since + shards - 1 <= step
        return pd.DataFrame({
            "length": parts["length"].iloc[:1], "bucket": parts["bucket"].iloc[:1],
            "hashes": [hashes[~over].tobytes()], "n": [n[~over].tobytes()], "since": [since[~over].tobytes()],
            "places": [np.unique(_place(hashes[often], places)).astype(np.int32)],
            "done": [hashes[often & over].tobytes()], "done_n": [n[often & over].tobytes()],
        })

    return counts.groupBy("length", "bucket").applyInPandas(run, MERGED)


def _shards(docs: DataFrame, shards: int) -> DataFrame:
    """Word hashes in blocks of one language each, dealt into shards: shard, lang, n (words) and words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for lang, block in _blocks(batch):
                words = _words(lang, block)[0]
                yield pd.DataFrame({"shard": [turn % shards], "lang": [lang], "n": [np.count_nonzero(words)], "words": [words.tobytes()]})
                turn += 1

    path = f"{scratch_dir(docs.sparkSession, 'words')}/table"
    schema = "shard int, lang string, n bigint, words binary"
    docs.mapInPandas(run, schema).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _distinct(places: DataFrame) -> np.ndarray:
    """The distinct values of ``place``: no more than the table of places has."""
    few = places.distinct().groupBy(F.shiftright("place", 12)).agg(F.collect_list("place").alias("places"))
    return np.concatenate([np.zeros(0, np.int64), *(np.array(r.places) for r in few.collect())]).astype(np.int64)


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for hashes, n in zip(batch["done"], batch["done_n"]):
            yield pd.DataFrame({"hash": np.frombuffer(hashes, np.int64), "n": np.frombuffer(n, np.int64)})


def _frequent(words: DataFrame, total: int, least: int, shards: int, place_bits: int) -> tuple[DataFrame, np.ndarray]:
    """hash and n of all words and phrases that occur ``least`` times, and the table that led to them."""
    bits = max(3, (total // BUCKET_PHRASES).bit_length())
    reached = np.full(1 << place_bits, NEVER, dtype=np.uint8)
    counts, done, step, last = None, None, 0, 0
    # What was reached in one step is extended for a whole cycle after it.
    while step < max(last, 1) + shards:
        step += 1
        shared = _shared(words.sparkSession, reached)
        new = _scan(words.filter(F.col("shard") == (step - 1) % shards), shared, step, shards, bits)
        new = new if counts is None else new.unionByName(counts.select(*_COLUMNS))
        counts = saved(_merge(new, step, shards, least, len(reached)), "phrase-counts")
        shared.destroy()
        done = counts if done is None else done.unionByName(counts)
        places = _distinct(counts.filter(F.col("length") < LONGEST).select(F.explode("places").alias("place")))
        places = places[reached[places] == NEVER]
        reached[places] = step
        last = step if len(places) else last
    # All cycles are over now, also of phrases that a scan or two didn't meet at first.
    rest = counts.select(F.col("hashes").alias("done"), F.col("n").alias("done_n"))
    pairs = done.select("done", "done_n").unionByName(rest).mapInPandas(_unpacked, "hash bigint, n bigint")
    return pairs.filter(F.col("n") >= least), reached


def _texts(docs: DataFrame, reached: np.ndarray, hashes: DataFrame) -> DataFrame:
    """hash, lang and phrase of the words and phrases with these ``hashes`` that occur in ``docs``."""
    bits = len(reached).bit_length() - 1
    wanted = np.zeros(len(reached), dtype=np.uint8)
    wanted[_distinct(hashes.select(F.shiftrightunsigned("hash", 64 - bits).alias("place")))] = 1
    tables = [_shared(docs.sparkSession, t) for t in (reached, wanted)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, asked = (np.frombuffer(zlib.decompress(t.value), dtype=np.uint8) for t in tables)
        seen: set[int] = set()
        for batch in batches:
            for lang, block in _blocks(batch):
                words, raw, starts, ends = _words(lang, block)
                single = np.flatnonzero(words)
                rows = []
                for length, at, found in [(1, single, words[single]), *((k, a, h) for k, a, h, _ in _extended(words, table))]:
                    known = asked[_place(found, len(asked))] > 0
                    each, first = np.unique(found[known].view(np.int64), return_index=True)
                    for h, a in zip(each.tolist(), at[known][first].tolist()):
                        if h not in seen:
                            seen.add(h)
                            phrase = b" ".join([raw[starts[i] : ends[i]] for i in range(a, a + length)])
                            rows.append((h, lang, phrase.lower().decode()))
                yield pd.DataFrame(rows, columns=["hash", "lang", "phrase"])
                if len(seen) > HELD_PHRASES:
                    seen.clear()

    found = docs.mapInPandas(run, "hash bigint, lang string, phrase string")
    once = found.groupBy("hash").agg(F.min(F.struct("lang", "phrase")).alias("text"))
    return saved(once.join(hashes, "hash").select("text.lang", "text.phrase", "hash", "n"), "phrases")


def _read(docs: DataFrame, reached: np.ndarray, counts: DataFrame) -> DataFrame:
    """lang, phrase and n of all phrases in ``counts``.

    What is frequent turns up in a part of the texts already; the rest of them
    is only searched for what did not.
    """
    counts = saved(counts, "counts")
    in_part = F.pmod(F.xxhash64("text"), F.lit(PARTS)) == 0
    first = _texts(docs.filter(in_part), reached, counts)
    rest = _texts(docs.filter(~in_part), reached, counts.join(first, "hash", "left_anti"))
    return first.unionByName(rest).drop("hash")


def _scored(found: DataFrame) -> DataFrame:
    """Phrases with their weakest cut: lang, phrase, a, l, r and score; ``found`` has lang, phrase and n."""
    split = found.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    size = F.size("words")
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": part(F.lit(1), F.col("cut")), "tail": part(F.col("cut") + 1, size - F.col("cut"))})
    for side, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Exact: the product may need more than 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(28, 0)) div (l + r) as bigint)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inner(found: DataFrame) -> DataFrame:
    """lang, phrase and ``longer``: the count of the most frequent longer phrase around each phrase."""
    split = found.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 2)
    sizes = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    at = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at")
    parts = split.select("lang", "n", "words", sizes).select("lang", "n", "words", "size", at)
    phrase = F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")
    return parts.groupBy("lang", phrase).agg(F.max("n").alias("longer"))


def collocations(
    docs: DataFrame, least: int = 30, listed: int = 2000, shards: int = SHARDS, place_bits: int = PLACE_BITS
) -> DataFrame:
    """The ``listed`` phrases of each language whose words keep together most.

    Words are separated by spaces and tabs, A-Z are taken as a-z, and no phrase
    goes across ``.,;:!?`` or a line break.  Of phrases that occur ``least``
    times, the score is 2,000,000 times the count, divided by the counts of the
    two parts it is cut into, at the cut where that is least.  Phrases that
    mostly (80%) occur inside one longer phrase are left out.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n
    (words of the language) and score.  Texts without a language are put under
    ``und``; null and empty texts have no words.  Repeated rows count each time,
    and very long texts are worked through in parts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = _shards(texts, shards)
    sizes = saved(words.groupBy("lang").agg(F.sum("n").alias("all")), "languages")
    total = sizes.agg(F.sum("all")).first()[0] or 0
    counts, reached = _frequent(words, total, least, shards, place_bits)
    found = _read(texts, reached, counts)
    kept = _scored(found).join(_inner(found), ["lang", "phrase"], "left")
    kept = kept.filter("longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= listed)
    # One row per language.
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")


def stored_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the stored documents."""
    return collocations(documents(spark, base_dir))
