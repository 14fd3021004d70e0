"""The trie of conversations against one built in plain Python; all turns are made up."""

import hashlib
import random
import re

import pytest

from rollstream.llm.turn_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string"


def plain(conversations):
    """``conversations``: a list of turns (role, text) for each id."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(found), len(path), parent, len(found), len(children), leaves, saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_a_plain_trie(spark, seed):
    rng = random.Random(seed)
    conversations = {
        c: [(rng.choice(["user", ""]), rng.choice(["", "a", "a  b\n c"])) for _ in range(rng.choice([1, 2, 3, 4, 7, 33]))]
        for c in rng.sample(range(-5, 9000), 60)
    }
    copied = list(conversations)
    for c in copied[:30]:
        conversations[c] = conversations[copied[30]][: rng.randint(1, 33)]
    rows = [
        (c, k if k else None, role or None, text or None, "x", "y")
        for c, turns in conversations.items() for k, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    conversations |= {9001: [], -6: []}
    turns = numbered_turns(spark.createDataFrame([*rows, (None, 1, "user", "left out", "x", "y")], SCHEMA).repartition(9))
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert sorted(map(tuple, prefix_trie(turns, everyone).collect()), key=str) == plain(conversations)


def test_long_conversation_and_repeated_rows(spark):
    long = spark.range(3000).selectExpr("5L conv_id", "id turn", "'user' role", "'word ' text")
    short = spark.createDataFrame([(7, 0, "user", "word "), (7, 1, "user", "word "), (7, 1, "user", "word ")], long.schema)
    found = {(r.conv_id, r.depth): r for r in prefix_trie(numbered_turns(long.union(short).repartition(5))).collect()}
    assert len(found) == 3001
    assert (found[5, 0].n_convs, found[5, 0].n_leaves, found[5, 0].saved_tokens) == (2, 1, 3)
    assert [found[5, d].n_convs for d in (1, 3, 4, 3000)] == [2, 2, 1, 1]
    assert found[5, 3].ends_sha256 == hashlib.sha256(b"7").hexdigest()


def test_no_conversations(spark):
    assert prefix_trie(numbered_turns(spark.createDataFrame([], SCHEMA))).count() == 0
