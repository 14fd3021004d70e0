"""Plain-Python statements of what the message jobs compute, for tests.

These run on small tables only and state the semantics row by row, the way
a reader would check them by hand.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq


def java_split(text: str, sep: str = " ") -> list[str]:
    """Java's String.split on a literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def messages(path: str, topics=None) -> list[dict]:
    """Decoded messages, one per (topic, partition, offset), tombstones dropped."""
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        if r["value"] is None:
            continue
        if topics is not None and r["topic"] not in topics:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen[k] = {
                "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                "timestamp": r["timestamp"], "text": r["value"].decode("utf-8", "replace"),
            }
    return sorted(seen.values(), key=lambda m: (m["topic"], m["partition"], m["offset"]))


def word_tokens(path: str) -> list[tuple]:
    out = []
    for m in messages(path, ["chatter"]):
        for i, w in enumerate(java_split(m["text"])):
            out.append((m["partition"], m["offset"], i, w))
    return out


def running_counts(keyed: list[tuple]) -> list[tuple]:
    """``keyed`` rows end with the key; returns each row plus its running count."""
    seen = Counter()
    out = []
    for row in keyed:
        seen[row[-1]] += 1
        out.append(row + (seen[row[-1]],))
    return out


class _Raw(str):
    """A JSON number kept as written."""


class _Object(list):
    """A JSON object as its (key, value) pairs, in order."""


def _render(v) -> str:
    if isinstance(v, _Raw):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, _Object):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _render(x) for k, x in v) + "}"
    return "[" + ",".join(_render(x) for x in v) + "]"


def json_name(text: str):
    """``(accepted, name)`` for one message text."""
    try:
        doc = json.loads(text, parse_float=_Raw, parse_int=_Raw, object_pairs_hook=_Object)
    except ValueError:
        return False, None
    if not isinstance(doc, _Object):
        return False, None
    found = [v for k, v in doc if k == "name"]
    if not found:
        return False, None
    v = found[-1]
    if v is None:
        return True, None
    if isinstance(v, str) and not isinstance(v, _Raw):
        return True, v
    return True, _render(v)


def profile_names(path: str) -> list[tuple]:
    out = []
    for m in messages(path, ["profiles"]):
        ok, name = json_name(m["text"])
        if ok:
            out.append((m["partition"], m["offset"], name))
    return out


def rejected_profiles(path: str) -> list[tuple]:
    out = []
    for m in messages(path, ["profiles"]):
        ok, _ = json_name(m["text"])
        if not ok:
            try:
                doc = json.loads(m["text"], object_pairs_hook=_Object)
                reason = "no_name" if isinstance(doc, _Object) else "malformed"
            except ValueError:
                reason = "malformed"
            out.append((m["partition"], m["offset"], m["text"], reason))
    return out
