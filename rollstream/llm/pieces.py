"""Encoding whole texts through their distinct pieces.

The split pattern of byte-level BPE never joins text across a single space
between two other characters that are not blank: the space opens the next
piece.  What lies between such spaces, a chunk, can be encoded on its own.  The
same chunks occur again and again, and most are a word with ASCII punctuation
behind it, which are two pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split_pieces = regex.compile(SPLIT_PATTERN).findall

_CHUNK = re.compile(r"(?<=\S)(?= \S)")
#: With no letter behind it, punctuation is one piece, apostrophes included.
_WORD = r"^(?P<word> ?\p{L}+)(?P<rest>[!-/:-@\[-`{-~]*)\z"


def _stands_alone(chunk: str) -> bool:
    """Whether a chunk with its leading space is split as it is within its text: no other blank is at its ends."""
    return len(chunk) > 1 and not (chunk[1].isspace() or chunk[-1].isspace())


class ChunkEncoder:
    """Ids of texts, given a function that encodes a list of distinct pieces.

    The cache of pieces is bounded: when ``most`` are held, those not used since
    the last such moment are dropped.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], most: int = 150_000):
        self.encode_pieces = encode_pieces
        self.most = most
        self.cache = {"": b""}
        self.older: dict[str, bytes] = {}

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        missing = set(pieces).difference(self.cache)
        known = missing.intersection(self.older)
        self.cache.update(zip(known, map(self.older.__getitem__, known)))
        new = list(missing.difference(known))
        self.cache.update(zip(new, self.encode_pieces(new)))
        found = list(map(self.cache.__getitem__, pieces))
        if len(self.cache) > self.most:
            self.cache, self.older = {"": b""}, self.cache
        return found

    def _encode_any(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks of any form."""
        pieces = [split_pieces(c) for c in chunks]
        ids = iter(self._look_up([p for some in pieces for p in some]))
        return [b"".join([next(ids) for _ in some]) for some in pieces]

    def _encode_chunks(self, chunks: pa.Array, n_opening: int) -> pa.Array:
        """Ids of chunks; null where blanks at an end need the text around, save for the last ``n_opening``."""
        parts = pc.extract_regex(chunks, _WORD)
        ids = []
        for part in parts.flatten():
            part = part.dictionary_encode()
            ids.append(pa.array(self._look_up(part.dictionary.to_pylist()), pa.binary()).take(part.indices))
        ids = pc.binary_join_element_wise(*ids, b"")
        other = parts.is_null()
        if not parts.null_count:
            return ids
        rest = chunks.filter(other).to_pylist()
        opening = pc.sum(other.slice(len(chunks) - n_opening)).as_py() or 0
        alone = [i >= len(rest) - opening or _stands_alone(c) for i, c in enumerate(rest)]
        found = iter(self._encode_any([c for c, a in zip(rest, alone) if a]))
        return pc.replace_with_mask(ids, other, pa.array([next(found) if a else None for a in alone], pa.binary()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """uint32 ids of each text."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        first, chunks = split.offsets.to_numpy(), split.values.dictionary_encode()
        # Each distinct chunk is encoded once; the first of a text has no space before it.
        at = chunks.indices.to_numpy().copy()
        at[first[:-1]] = np.arange(len(chunks.dictionary), len(chunks.dictionary) + len(texts))
        spaced = pc.binary_join_element_wise(" ", chunks.dictionary, "")
        opening = pa.array([text.partition(" ")[0] for text in texts], pa.string())
        ids = self._encode_chunks(pa.concat_arrays([spaced, opening]), len(texts)).take(pa.array(at))
        data = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4")
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int32)[first] // 4
        out = [data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        if ids.null_count:  # blanks beside a space
            loose = np.unique(np.searchsorted(first, np.flatnonzero(ids.is_null()), side="right") - 1)
            for i in loose.tolist():
                out[i] = np.frombuffer(b"".join(self._encode_any(_CHUNK.split(texts[i]))), dtype="<u4")
        return out
