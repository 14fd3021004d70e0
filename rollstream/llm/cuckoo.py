"""An index of live digests: a cuckoo filter whose buckets also hold the contents."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

SLOTS = 4
MAX_KICKS = 200


class DigestIndex:
    """Values by digest, with insertion, replacement and deletion.

    A digest leaves a 16-bit mark in one of two buckets, with its digest and
    value in the same slot.  A lookup reads the marks of the two buckets; the
    digest behind a matching mark tells a hit from a coincidence.
    """

    def __init__(self, capacity: int = 1024):
        self._empty(max(4, 1 << (capacity * 5 // 4 // SLOTS).bit_length()))

    def _empty(self, buckets: int) -> None:
        self.buckets, self.live = buckets, 0
        self.marks = array("H", bytes(2 * SLOTS * buckets))
        self.contents: list[tuple[bytes, tuple] | None] = [None] * (SLOTS * buckets)

    def __len__(self) -> int:
        return self.live

    def _place(self, digest: bytes) -> tuple[int, int]:
        """The mark of a digest, never 0, and its first bucket."""
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:10], "little") & (self.buckets - 1)

    def _other(self, bucket: int, mark: int) -> int:
        # Works both ways: the other bucket of the other bucket is this one.
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def _slot(self, digest: bytes) -> int | None:
        mark, bucket = self._place(digest)
        for start in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
            for at in range(start, start + SLOTS):
                if self.marks[at] == mark and self.contents[at][0] == digest:
                    return at
        return None

    def _settle(self, bucket: int, mark: int, content: tuple[bytes, tuple]) -> bool:
        """Take a free slot of ``bucket``, if it has one."""
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.marks[at]:
                self.marks[at], self.contents[at] = mark, content
                self.live += 1
                return True
        return False

    def _insert(self, content: tuple[bytes, tuple]) -> tuple[bytes, tuple] | None:
        """Store a new digest; returns the content left without a slot when the table is too full."""
        mark, bucket = self._place(content[0])
        if self._settle(bucket, mark, content):
            return None
        for kick in range(MAX_KICKS):
            bucket = self._other(bucket, mark)
            if self._settle(bucket, mark, content):
                return None
            at = bucket * SLOTS + kick % SLOTS
            mark, self.marks[at] = self.marks[at], mark
            content, self.contents[at] = self.contents[at], content
        return content

    def get(self, digest: bytes) -> tuple | None:
        at = self._slot(digest)
        return None if at is None else self.contents[at][1]

    def put(self, digest: bytes, value: tuple) -> None:
        """Insert a digest, or give a live one another value."""
        at = self._slot(digest)
        if at is not None:
            self.contents[at] = (digest, value)
            return
        left = self._insert((digest, value))
        if left:
            self._grow(left)

    def delete(self, digest: bytes) -> tuple:
        """Remove a live digest and return its value."""
        at = self._slot(digest)
        if at is None:
            raise KeyError(digest)
        value = self.contents[at][1]
        self.marks[at], self.contents[at] = 0, None
        self.live -= 1
        return value

    def __iter__(self) -> Iterator[bytes]:
        """All live digests; the index must not change meanwhile."""
        return (content[0] for content in self.contents if content)

    def _grow(self, left: tuple[bytes, tuple]) -> None:
        """Move the stored contents, and the one left over, to a table with enough room."""
        stored = [content for content in self.contents if content] + [left]
        buckets = self.buckets
        while True:
            buckets *= 2
            self._empty(buckets)
            if not any(map(self._insert, stored)):
                return
