"""Removal of long passages that occur more than once, found by hashes of windows.

Sorting all suffixes through their first ``length`` bytes would bring equal
windows of that length together, but takes a row for every byte of text.  Only
the groups are wanted, not their order, so windows are grouped by hashes, from
coarse parts to fine ones, and whatever is alone after a pass drops out:

1. Windows are dealt out by an anchor, the 50-byte string of lowest hash in
   them.  Equal windows have the same anchor at the same place.  One row
   stands for all windows of an anchor, which follow one another.
2. Rows that share an anchor but not all text around it are split into blocks
   of 32 window starts.
3. Blocks that share their common bytes but not all of them are split into
   single windows.

In each pass ``core`` is a hash of the bytes that all windows of a row have in
common, and ``span`` one of all bytes they cover.  A core that occurs once has
no repeated window.  A span that occurs again has only repeated ones.  Rows
between the two go on to the next pass, with one row of every repeated span of
the same core to compare with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.shingles import mix
from rollstream.llm.tables import beside, documents, saved

ANCHOR = 50
BLOCK = 32

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class RollingHash:
    """64-bit hashes of any parts of a text, from running sums."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, text: bytes):
        cls, n = type(self), len(text)
        if len(cls._powers) <= n:
            size = 2 * n + 1
            cls._powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, dtype=np.uint64)])
            cls._inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, dtype=np.uint64)])
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, dtype=np.uint8)] * cls._powers[:n], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverses[start])


Rows = dict[str, np.ndarray]


def _rows(hashes: RollingHash, length: int, at: np.ndarray, first: np.ndarray, last: np.ndarray, core: np.ndarray) -> Rows:
    """Rows for the windows starting from ``first`` to ``last`` around the anchors ``at``."""
    bounds = ((at - first) * (1 << 20) + (at - last)).astype(np.uint64)
    span = mix(hashes.part(first, last + length) + bounds)
    return {"at": at, "first": first, "last": last, "core": core.view(np.int64), "span": span.view(np.int64)}


def around_anchors(text: bytes, length: int) -> Rows | None:
    """Pass 1: one row per anchor of the text."""
    n = len(text)
    if n < length:
        return None
    hashes = RollingHash(text)
    grams = np.arange(n - ANCHOR + 1)
    core = hashes.part(grams, grams + ANCHOR)
    # The position in the low bits makes the leftmost of equal hashes the least.
    low = np.uint64(max(1, int(n).bit_length()))
    least = ((core >> low) << low) | grams.astype(np.uint64)
    wide, width = length - ANCHOR + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: width - wide], least[wide - width :])
    anchor = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    at = anchor[first]
    return _rows(hashes, length, at, first, np.append(first[1:], len(anchor)) - 1, core[at])


def _blocks(text: bytes, length: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[Rows, np.ndarray]:
    """Pass 2: rows for blocks of window starts, and the request each belongs to."""
    hashes, wide = RollingHash(text), length - ANCHOR + 1
    block = np.arange(0, wide, BLOCK)
    which = np.repeat(np.arange(len(at)), len(block))
    near = np.tile(block, len(at))
    far = np.minimum(near + BLOCK, wide) - 1
    a = at[which]
    start, end = np.maximum(a - far, first[which]), np.minimum(a - near, last[which])
    some = start <= end
    which, near, far, a, start, end = (x[some] for x in (which, near, far, a, start, end))
    core = mix(hashes.part(a - near, a - far + length) + near.astype(np.uint64))
    return _rows(hashes, length, a, start, end, core), which


def _windows(text: bytes, length: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[Rows, np.ndarray]:
    """Pass 3: a row for each window."""
    hashes, sizes = RollingHash(text), last - first + 1
    which = np.repeat(np.arange(len(at)), sizes)
    start = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which]
    whole = hashes.part(start, start + length).view(np.int64)
    return {"at": at[which], "first": start, "last": start, "core": whole, "span": whole}, which


ROW = "id bigint, text_key bigint, at int, first int, last int, core bigint, span bigint, weight int"
KEY = ["id", "text_key"]


def _frames(parts: Iterator[tuple], limit: int = 200_000) -> Iterator[pd.DataFrame]:
    """Rows of many texts together, given the key of each text, its rows and their weight."""
    held, size = [], 0

    def frame() -> pd.DataFrame:
        keys, rows, weights = zip(*held)
        sizes = [len(r["at"]) for r in rows]
        columns = {name: np.repeat(np.array(values, dtype=np.int64), sizes) for name, values in zip(KEY, zip(*keys))}
        columns |= {name: np.concatenate([r[name] for r in rows]) for name in rows[0]}
        return pd.DataFrame(columns | {"weight": np.concatenate([np.broadcast_to(w, n) for w, n in zip(weights, sizes)])})

    for part in parts:
        held.append(part)
        size += len(part[1]["at"])
        if size > limit:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def _first_pass(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((r.id, r.text_key, around_anchors(r.text.encode(), length)) for batch in batches for r in batch.itertuples())
        return _frames(((i, text_key), found, 1) for i, text_key, found in rows if found)

    return texts.mapInPandas(run, ROW)


def _next_pass(texts: DataFrame, open_: DataFrame, split: Callable, length: int) -> DataFrame:
    """Rows that ``split`` makes of the open rows of each text."""
    asked = open_.groupBy(*KEY).agg(F.collect_list(F.struct("at", "first", "last", "weight")).alias("asked"))
    asked = saved(asked.select(*KEY, *[F.col(f"asked.{c}").alias(c) for c in ("at", "first", "last", "weight")]), "open-texts")

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for r in batch.itertuples():
                wanted = (np.asarray(x, dtype=np.int64) for x in (r.at, r.first, r.last))
                rows, which = split(r.text.encode(), length, *wanted)
                yield (r.id, r.text_key), rows, np.asarray(r.weight)[which]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(parts(batches))

    return texts.join(beside(asked, "at"), KEY).select(*KEY, "text", "at", "first", "last", "weight").mapInPandas(run, ROW)


def _repeated_cores(rows: DataFrame) -> DataFrame:
    again = rows.groupBy("core").agg(F.sum("weight").alias("n")).filter("n > 1").select("core")
    return rows.join(again, "core")


def _sorted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose windows are all repeated, and those to look at more closely."""
    live = saved(_repeated_cores(rows), "repeated-cores")
    groups = live.groupBy("core", "span").agg(
        F.sum("weight").alias("n"), F.min(F.struct(*KEY, "at", "first", "last")).alias("row")
    )
    groups = saved(groups, "repeated-spans")
    repeated = live.join(groups.filter("n > 1").select("core", "span"), ["core", "span"]).select(*KEY, "first", "last")
    unsure = groups.filter("n = 1").select("core").distinct()
    open_ = groups.join(unsure, "core").select("row.*", F.least("n", F.lit(2)).cast("int").alias("weight"))
    return repeated, open_


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Window starts, as first and last, of all repeated windows in rows of id, text_key and text."""
    wide, open_ = _sorted(saved(_first_pass(texts, length), "anchors"))
    blocks, open_ = _sorted(saved(_next_pass(texts, open_, _blocks, length), "blocks"))
    windows = saved(_next_pass(texts, open_, _windows, length), "windows").select(*KEY, "first", "last", "core", "weight")
    return wide.union(blocks).union(_repeated_cores(windows).select(*KEY, "first", "last"))


def _cut(text: bytes, first, last, length: int) -> tuple[bytes, int]:
    """The text without all windows starting from a ``first`` to its ``last``, and the number of gaps."""
    edge = np.zeros(len(text) + 2, dtype=np.int64)
    np.add.at(edge, np.asarray(first) + 1, 1)
    np.add.at(edge, np.asarray(last) + length + 1, -1)
    gone = np.cumsum(edge)[:-1] > 0
    return np.frombuffer(text, dtype=np.uint8)[~gone[1:]].tobytes(), int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string occurring again anywhere.

    Returns doc_id, n_bytes, n_removed, n_spans (unbroken runs removed) and
    ``kept``, the remaining bytes.  Strings lie within one document and are
    judged on the input, so all occurrences go.  Null counts as empty; shorter
    texts are left alone; a row stored twice repeats itself.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64("doc_id", text).alias("text_key"),
        text.alias("text"),
    )
    spans = repeated_spans(texts.filter(F.octet_length("text") >= length).drop("doc_id"), length).distinct()
    spans = spans.groupBy(*KEY).agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [t.encode() for t in batch["text"]]
            cut = [(t, 0) if f is None else _cut(t, f, l, length) for t, f, l in zip(raw, batch["first"], batch["last"])]
            sizes = np.array([len(t) for t in raw])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_bytes": sizes,
                "n_removed": sizes - [len(k) for k, _ in cut], "n_spans": [n for _, n in cut], "kept": [k for k, _ in cut],
            })

    joined = texts.join(beside(saved(spans, "spans"), "first"), KEY, "left").select("doc_id", "text", "first", "last")
    return joined.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all stored documents without repeated passages of 400 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    cut = remove_repeats(documents(spark, base_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
