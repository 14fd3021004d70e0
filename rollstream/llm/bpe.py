"""Byte-level BPE encoding and decoding with numpy.

Distinct pieces of text become rows of padded matrices, one matrix per length
class.  In every round each row merges its leftmost pair of lowest rank; the
ranks come from a hash table over token pairs, and the matrix then closes up by
one column.  Rows without a pair left are done and leave the matrix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.pieces import ChunkEncoder
from rollstream.llm.tables import documents, tidied, tokenizer_file
from rollstream.llm.wordpiece import rank_file_tokens

NO_RANK = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, in n log n steps.
LONGEST_ROW = 128


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id, which is its rank."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens)}
        pairs = {
            (ids[t[:k]] << 32) | ids[t[k:]]: i
            for t, i in ids.items()
            for k in range(1, len(t))
            if t[:k] in ids and t[k:] in ids
        }
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        key = np.fromiter(pairs.keys(), np.int64, len(pairs))
        rank = np.fromiter(pairs.values(), np.int32, len(pairs))
        at = self._slot(key)
        while len(key):
            free = self.keys[at] == -1
            first = np.zeros(len(key), dtype=bool)
            first[np.unique(at, return_index=True)[1]] = True
            put = free & first
            self.keys[at[put]], self.ranks[at[put]] = key[put], rank[put]
            key, rank, at = key[~put], rank[~put], (at[~put] + (~free)[~put]) & ((1 << self.bits) - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of pairs; NO_RANK where they don't merge or one is padding (-1)."""
        key = (left.astype(np.int64) << 32) | right.astype(np.int64)
        out = np.full(key.shape, NO_RANK, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        at = self._slot(key[open_])
        while len(open_):
            held = self.keys[at]
            hit = held == key[open_]
            out[open_[hit]] = self.ranks[at[hit]]
            on = ~hit & (held != -1)
            open_, at = open_[on], (at[on] + 1) & ((1 << self.bits) - 1)
        return out


class BytePairEncoder:
    """Encodes pieces by the ranks of ``tokens``, which must hold all single bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.table = PairTable(tokens)
        self.chunks = ChunkEncoder(self.encode_pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.chunks.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of every piece as little-endian uint32."""
        raw = [p.encode() for p in pieces]
        out = [b""] * len(raw)
        classes: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            whole = self.ids.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                classes.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for rows in classes.values():
            for some in range(0, len(rows), 50_000):
                self._merge_rows(raw, rows[some : some + 50_000], out)
        return out

    def _merge_rows(self, raw: list[bytes], rows: list[int], out: list[bytes]) -> None:
        width = max(len(raw[i]) for i in rows)
        sizes = np.array([len(raw[i]) for i in rows])
        ids = np.full((len(rows), width), -1, dtype=np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in rows), np.uint8)]
        names = np.array(rows)
        ranks = self.table.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), dtype=np.int64)
            line = np.arange(len(ids))
            best = ranks[line, at] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            done = best == NO_RANK
            if done.any():
                self._write(ids[done], names[done], out)
                ids, ranks, names, at, best = (x[~done] for x in (ids, ranks, names, at, best))
                line = np.arange(len(ids))
                if not len(ids):
                    return
            ids[line, at] = best
            n, width = ids.shape
            stay = np.ones((n, width), dtype=bool)
            stay[line, at + 1] = False
            ids = ids[stay].reshape(n, width - 1)
            stay = np.ones((n, width - 1), dtype=bool)
            stay[line, at] = False
            ranks = ranks[stay].reshape(n, width - 2)
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[some, left[some]] = self.table.rank(ids[some, left[some]], ids[some, left[some] + 1])

    @staticmethod
    def _write(ids: np.ndarray, names: np.ndarray, out: list[bytes]) -> None:
        real = ids >= 0
        data = ids[real].astype("<u4").tobytes()
        ends = (4 * np.cumsum(real.sum(axis=1))).tolist()
        start = 0
        for name, end in zip(names.tolist(), ends):
            out[name] = data[start:end]
            start = end

    def _merge_long(self, piece: bytes) -> bytes:
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.ids:
                    heapq.heappush(heap, (self.ids[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ids[p] for p in parts if p is not None], dtype="<u4").tobytes()


_encoders: dict[int, BytePairEncoder] = {}


def shared_encoder(content: bytes) -> BytePairEncoder:
    """One encoder per worker process for a rank file's content."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(rank_file_tokens(content))
    return _encoders[key]


#: Texts encoded or decoded at once, to bound what is held beside the cache.
TEXTS_AT_ONCE = 250


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every whole text.

    ``ranks`` is the content of a rank file.  Null and empty texts have no ids;
    strings that look like special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for at in tidied(range(0, batch.num_rows, TEXTS_AT_ONCE)):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode([t or "" for t in some.column("text").to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Rows of doc_id and ids with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = rank_file_tokens(shared.value)
        for batch in batches:
            for at in tidied(range(0, batch.num_rows, TEXTS_AT_ONCE)):
                some = batch.slice(at, TEXTS_AT_ONCE)
                lists = some.column("ids")
                flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                texts = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])]
                columns = [some.column("doc_id"), lists, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def read_ranks(tokenizers: str | None = None) -> bytes:
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of all stored documents and of the bytes they decode to.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces)
    and decoded_sha256.
    """
    ranks = read_ranks(tokenizers)
    decoded = decode_ids(encode_texts(documents(spark, base_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
