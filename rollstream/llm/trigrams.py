"""Boolean trigram queries derived from regular expressions, and an index to answer them.

Every text that a pattern matches contains certain three-byte strings.
``trigram_query`` works them out as an AND of ORs of ANDs; ``TrigramIndex``
lists, for a block of texts, which texts hold each trigram that the queries
name.  Letters are compared in lower case, which only widens the candidates.
"""

from __future__ import annotations

import re

import numpy as np

#: Any of these alternatives must hold; each is a set of trigrams that must all occur.
Clause = frozenset[frozenset[bytes]]

MOST_STRINGS = 64


def _exact(item) -> set[bytes] | None:
    """All strings a parsed element can match, if they are few."""
    kind, value = item
    name = str(kind)
    if name == "LITERAL":
        return {chr(value).lower().encode()}
    if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower().encode() for _, v in value}
    if name == "SUBPATTERN":
        return _exact_sequence(value[3])
    if name == "BRANCH":
        parts = [_exact_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] in (0, 1):
        inside = _exact_sequence(value[2])
        return inside if inside is None or value[0] else inside | {b""}
    if name == "AT":
        return {b""}
    return None


def _exact_sequence(items) -> set[bytes] | None:
    runs = {b""}
    for item in items:
        found = _exact(item)
        if found is None or len(runs) * len(found) > MOST_STRINGS:
            return None
        runs = {a + b for a in runs for b in found}
    return runs


def _clause(strings: set[bytes]) -> Clause:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _sequence_clauses(items) -> set[Clause]:
    clauses, runs = set(), {b""}
    for item in items:
        found = _exact(item)
        if found is not None and len(runs) * len(found) <= MOST_STRINGS:
            runs = {a + b for a in runs for b in found}
            continue
        clauses.add(_clause(runs))
        runs = found or {b""}
        kind, value = str(item[0]), item[1]
        if found is None and kind == "SUBPATTERN":
            clauses |= _sequence_clauses(value[3])
        elif found is None and kind == "MAX_REPEAT" and value[0] > 0:
            clauses |= _sequence_clauses(value[2])
    clauses.add(_clause(runs))
    return clauses


def trigram_query(pattern: str) -> set[Clause]:
    """Clauses that every text matching ``pattern`` fulfils; none if no trigram is mandatory."""
    parsed = re._parser.parse(pattern)
    return {c for c in _sequence_clauses(parsed) if frozenset() not in c}


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class TrigramIndex:
    """Postings of the trigrams in ``wanted`` over a block of texts."""

    def __init__(self, texts: list[bytes], wanted: np.ndarray):
        """``wanted`` is a table of 2**24 flags, one per trigram."""
        data = LOWER[np.frombuffer(b"\0\0\0".join([*texts, b""]), dtype=np.uint8)]
        codes = data[:-2].astype(np.int32) << 16 if len(data) > 2 else np.zeros(0, np.int32)
        codes |= data[1:-1].astype(np.int32)[: len(codes)] << 8
        codes |= data[2:][: len(codes)]
        at = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(t) + 3 for t in texts])
        pairs = np.unique(np.stack([codes[at], np.searchsorted(ends, at, side="right")]), axis=1)
        self.size = len(texts)
        self.codes, first = np.unique(pairs[0], return_index=True)
        self.texts = np.split(pairs[1], first[1:]) if len(first) else []

    def posting(self, trigram: bytes) -> np.ndarray:
        code = int.from_bytes(trigram, "big")
        at = np.searchsorted(self.codes, code)
        found = np.zeros(self.size, dtype=bool)
        if at < len(self.codes) and self.codes[at] == code:
            found[self.texts[at]] = True
        return found

    def candidates(self, query: set[Clause]) -> np.ndarray:
        """Numbers of the texts that fulfil all clauses; all texts for an empty query."""
        hits = np.ones(self.size, dtype=bool)
        for clause in query:
            hits &= np.any([np.all([self.posting(t) for t in grams], axis=0) for grams in clause], axis=0)
        return np.flatnonzero(hits)


def flags(queries: list[set[Clause]]) -> np.ndarray:
    """The ``wanted`` table of an index that answers ``queries``."""
    table = np.zeros(1 << 24, dtype=bool)
    for query in queries:
        for clause in query:
            for gram in frozenset().union(*clause):
                table[int.from_bytes(gram, "big")] = True
    return table
