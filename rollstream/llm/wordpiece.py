"""Counts of word-piece tokens by a linear longest-match automaton.

Greedy word-piece splitting takes, again and again, the longest vocabulary
entry that the rest of the word starts with.  Done literally this reads bytes
more than once.  Here a trie of the vocabulary gets failure links: when no
child fits, the link leads to the node that holds the bytes still open after
the longest pieces were taken off, and a count says how many were.  Following
both in advance for every node and byte gives a table that reads each byte
once and adds up token counts without building a piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rollstream.llm.tables import documents, tokenizer_file

#: Bytes that separate words.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def rank_file_tokens(content: bytes) -> list[bytes]:
    """The tokens of a file of ``base64-token rank`` lines, in rank order."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return [base64.b64decode(t) for t, _ in sorted(pairs, key=lambda p: int(p[1]))]


class PieceCounter:
    """Numbers of greedy pieces for a vocabulary of byte strings.

    A word that the vocabulary cannot spell counts as one unknown token.
    """

    DEAD = 0

    def __init__(self, vocabulary: list[bytes]):
        # Nodes are numbered by depth: 0 is the dead end, 1 the root.
        level: dict[bytes, int] = {b"": 1}
        tokens = set(vocabulary) - {b""}
        nodes = sorted({t[:i] for t in tokens for i in range(1, len(t) + 1)}, key=len)
        level.update((node, n) for n, node in enumerate(nodes, 2))
        size = len(level) + 1
        self.next = np.zeros((size, 256), dtype=np.int32)
        self.popped = np.zeros((size, 256), dtype=np.uint8)
        self.fail = np.zeros(size, dtype=np.int32)
        self.pops = np.zeros(size, dtype=np.int32)
        parent = np.fromiter((level[n[:-1]] for n in nodes), np.int64, len(nodes))
        byte = np.fromiter((n[-1] for n in nodes), np.int64, len(nodes))
        whole = np.fromiter((n in tokens for n in nodes), bool, len(nodes))
        depth = np.fromiter(map(len, nodes), np.int64, len(nodes))
        child = np.zeros((size, 256), dtype=np.int32)
        child[parent, byte] = np.arange(2, size)
        self.next[1] = child[1]
        for d in range(1, int(depth.max(initial=0)) + 1):
            here = np.flatnonzero(depth == d)
            at, up, b = here + 2, parent[here], byte[here]
            # A whole token is taken off at once; any other node continues
            # from its parent's link with its own byte.
            via = self.fail[up]
            self.fail[at] = np.where(whole[here], 1, self.next[via, b])
            taken = self.pops[up] + self.popped[via, b]
            self.pops[at] = np.where(whole[here], 1, taken)
            own = child[at]
            linked = self.fail[at]
            self.next[at] = np.where(own > 0, own, self.next[linked])
            self.popped[at] = np.where(own > 0, 0, self.pops[at][:, None] + self.popped[linked])
        # Pieces still open at the end of a word: follow links to the root.
        self.rest = np.zeros(size, dtype=np.int32)
        self.spelled = np.zeros(size, dtype=bool)
        self.spelled[1] = True
        for n in range(2, size):
            to = self.fail[n]
            self.spelled[n] = to != self.DEAD and self.spelled[to]
            self.rest[n] = self.pops[n] + self.rest[to]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start:start + length]``, all words a byte further at a time."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = starts[order], lengths[order]
        state = np.ones(len(order), dtype=np.int32)
        total = np.zeros(len(order), dtype=np.int64)
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
        for step, n in enumerate(live):
            byte = data[starts[:n] + step]
            total[:n] += self.popped[state[:n], byte]
            state[:n] = self.next[state[:n], byte]
        out = np.empty(len(order), dtype=np.int64)
        out[order] = np.where(self.spelled[state], total + self.rest[state], 1)
        return out


#: Text handled at once inside a batch, to bound the arrays made from it.
BLOCK_BYTES = 4_000_000


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``limit`` bytes together; a longer one stands alone."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > limit:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def count_pieces(counter: PieceCounter, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words and tokens of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    tokens = np.concatenate([[0], np.cumsum(counter.count(data, starts, ends - starts))])
    edges = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    return np.diff(edges), np.diff(tokens[edges])


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Word-piece counts of whole texts for a vocabulary given as the content of a rank file.

    Returns doc_id, n_words and n_tokens; 0 for null and for texts without a
    word.  Every word is split on its own, greedily from its first byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(rank_file_tokens(shared.value))
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            counts = [count_pieces(_counters[key], b) for b in blocks(texts)]
            words, tokens = (np.concatenate(c) for c in zip(*counts)) if counts else ([], [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    rows = docs.select("doc_id", "text").selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInPandas(run, "doc_id bigint, n_words bigint, n_tokens bigint")


def counted_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece token counts of all stored documents, with the byte vocabulary as pieces."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), "rb") as f:
        return count_tokens(documents(spark, base_dir), f.read())
