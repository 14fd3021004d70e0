"""Sets of hashed word shingles, made for many texts at once with numpy."""

from __future__ import annotations

import numpy as np

from rollstream.llm.wordpiece import BLANK

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
STEP = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(data: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the runs of bytes between blank ones, A-Z in lower case.

    The first and the last byte must be blank.
    """
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    sizes = ends - starts
    letters = _BYTES[_LOWER[data[~blank]]]
    at = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    scale = np.cumprod(np.full(int(sizes.max()), STEP))
    return mix(np.add.reduceat(letters * scale[at], np.cumsum(sizes) - sizes)), starts, ends


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the first word of each text in them."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    hashes, starts, _ = run_hashes(data, BLANK[data])
    return hashes, np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words has one shingle with all of them, one without words none.
    """
    words, first = word_hashes(texts)
    rolled = words.copy()
    for k in range(1, width):
        rolled = mix(rolled[: len(words) - k] * STEP + words[k:]) if len(words) > k else rolled[:0]
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = words[a : a + 1]
            for w in words[a + 1 : b]:
                whole = mix(whole * STEP + w)
            out.append(whole + np.uint64(b - a))
        else:
            out.append(words[:0])
    return out


class Signer:
    """MinHash signatures and the keys of a multi-index search over them.

    A signature has ``chunks`` x ``places`` positions of 16 bits.  If two
    signatures differ in fewer than 2 * ``chunks`` positions, some chunk has one
    error at most (pigeonhole), so leaving out each position of each chunk in
    turn gives the two texts a key in common.
    """

    def __init__(self, chunks: int = 8, places: int = 6):
        self.chunks, self.places = chunks, places
        n = chunks * places
        self.factor = mix(np.arange(1000, 1000 + n, dtype=np.uint64)) | np.uint64(1)
        self.offset = mix(np.arange(5000, 5000 + n, dtype=np.uint64))
        self.names = mix(np.arange(9000, 9000 + n, dtype=np.uint64))

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row per set, none of them empty."""
        values = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets)])[:-1]
        out = np.empty((len(sets), len(self.factor)), dtype=np.uint64)
        room = np.empty_like(values)
        for k, (a, b) in enumerate(zip(self.factor, self.offset)):
            np.multiply(values, a, out=room)
            room += b
            out[:, k] = np.minimum.reduceat(room, starts)
        return mix(out) >> np.uint64(48)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        marks = mix(signatures + self.names).reshape(len(signatures), self.chunks, self.places)
        rest = marks.sum(axis=2, keepdims=True, dtype=np.uint64) - marks
        return mix(rest.reshape(len(signatures), -1) + self.names).view(np.int64)
