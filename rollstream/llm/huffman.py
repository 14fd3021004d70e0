"""Canonical length-limited Huffman codes over token ids, with numpy.

Codes are at most ``MAX_BITS`` long, so one table lookup decodes an id.  A
block of ids is a bit string with the bit offset of every ``STEP``-th id; from
these checkpoints all stretches of a block are decoded side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
STEP = 128


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, leaves = weights, []
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        sort = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(sort < len(weights)))
        level = merged[sort]
    take = 2 * len(order) - 2
    for counted in reversed(leaves):
        own = counted[take - 1] if take else 0
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    lengths[order[:take]] += 1
    return lengths


class Codebook:
    """Encoder and decoder for the canonical code of given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        sizes = np.int64(1) << (MAX_BITS - self.lengths[order])
        starts = np.cumsum(sizes) - sizes
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[order] = starts >> (MAX_BITS - self.lengths[order])
        self.symbols = np.zeros(1 << MAX_BITS, dtype=np.uint32)
        self.symbols[: sizes.sum()] = np.repeat(order, sizes)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
        """The bits of each run of ``ids``, ``sizes`` ids in each, and the offset of every ``STEP``-th id."""
        bits = self.lengths[ids]
        ends = np.cumsum(np.concatenate([[0], bits]))
        edges = np.cumsum(np.concatenate([[0], sizes]))
        run_bytes = (np.diff(ends[edges]) + 7) // 8
        run_starts = np.cumsum(run_bytes) - run_bytes
        # Every run begins at a whole byte.
        starts = ends[:-1] + np.repeat(8 * run_starts - ends[edges[:-1]], sizes)
        window = self.codes[ids] << (32 - bits - (starts & 7))
        byte = starts >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        data = np.zeros(int(run_bytes.sum()) + 4, dtype=np.uint8)
        if len(ids):
            joined, at = np.bitwise_or.reduceat(window, first), byte[first]
            for k in range(4):
                data[at + k] |= ((joined >> (24 - 8 * k)) & 255).astype(np.uint8)
        raw = data.tobytes()
        return [
            (raw[b : b + n], starts[i:j:STEP] - 8 * b)
            for b, n, i, j in zip(run_starts, run_bytes, edges, edges[1:])
        ]

    def decode(self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of a block of encoded runs joined at whole bytes, ``sizes`` ids in each.

        ``checkpoints`` has the offsets of all runs, counted from the block's start.
        """
        raw = np.frombuffer(data + b"\0" * 4, dtype=np.uint8).astype(np.uint32)
        words = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        stretches = (sizes + STEP - 1) // STEP
        left = np.full(len(checkpoints), STEP)
        full = sizes > 0
        left[np.cumsum(stretches)[full] - 1] = sizes[full] - STEP * (stretches[full] - 1)
        # Longest stretches first, so that those still open stay at the front.
        order = np.argsort(-left, kind="stable")
        at, begin = checkpoints[order].astype(np.int64), (np.cumsum(left) - left)[order]
        open_ = np.searchsorted(-left[order], -np.arange(1, STEP + 1), side="right")
        out = np.zeros(int(sizes.sum()), dtype=np.uint32)
        for step, n in enumerate(open_):
            here = at[:n]
            shifted = words[here >> 3] << (here & 7).astype(np.uint32)
            found = self.symbols[shifted >> np.uint32(32 - MAX_BITS)]
            out[begin[:n] + step] = found
            here += self.lengths[found]
        return out
