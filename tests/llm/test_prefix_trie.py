"""The prefix trie against one built in plain Python."""

import numpy as np
import pytest

from farelake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(turns, more=()):
    """{node: (parent, members, children, leaves, saved)} and {node: conversations that end there}."""
    talks = {c: [] for c in more if c is not None}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()}
    members = {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members.setdefault(talks[conv][:depth], []).append(conv)
    name = {p: (m[0], len(p)) for p, m in members.items()}
    inner = {p[:-1] for p in members if p}
    nodes = {}
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        nodes[name[p]] = (name[p[:-1]][0] if p else None, len(m), sum(len(q) == len(p) + 1 for q in below),
                          sum(q not in inner for q in below),
                          sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q))
    ends = {name[p]: [c for c in m if talks[c] == p] for p, m in members.items()}
    return nodes, {k: v for k, v in ends.items() if v}


def read(found):
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in found.nodes.collect()}
    ends = {}
    for r in sorted(found.endings.collect(), key=lambda r: (r.shard, r.piece)):
        ends.setdefault((r.conv_id, r.depth), []).extend(r.members)
    return nodes, ends


@pytest.fixture(scope="module")
def talks():
    """Made-up turns: few words, so that many starts are shared, some long talks and one talk held by many."""
    draw = np.random.default_rng(1)
    rows = []
    for conv in range(300):
        length = 70 + conv % 5 if conv % 60 == 0 else int(draw.integers(1, 7))
        for turn in range(length):
            word = "same" if conv % 3 == 0 else ["yes", "no", "ça"][int(draw.integers(3))]
            rows.append((conv * 7 % 300, turn, "user" if turn % 2 else None, word, "mine"))
    return rows


@pytest.mark.parametrize("per_shard", [50, 1 << 19])
def test_nodes_and_endings(spark, talks, monkeypatch, per_shard):
    """Also where nodes go on over many shards, and where a node's conversations fill several rows."""
    monkeypatch.setattr(trie, "TURNS_PER_SHARD", per_shard)
    monkeypatch.setattr(trie, "PIECE", 4)
    more = [(1000,), (1001,), (5,)]
    found = trie.prefix_trie(spark.createDataFrame(talks, SCHEMA), spark.createDataFrame(more, "conv_id long"))
    assert read(found) == plain_trie(talks, [c for c, in more])


def test_odd_turns(spark):
    """Nulls, a repeated row, turns with one number, an empty text beside a null one, a long text."""
    rows = [(1, None, None, None, ""), (1, 2, "user", "b", ""), (1, 2, "user", "a", ""), (2, 0, "", "", ""), (2, 1, "user", "a", ""),
            (3, 0, "user", "x" * 200_000, ""), (3, 0, "user", "x" * 200_000, ""), (None, 0, "user", "lost", ""), (4, 0, "us", "er", "")]
    given = spark.createDataFrame(rows, SCHEMA)
    assert read(trie.prefix_trie(given)) == plain_trie(rows)
    assert read(trie.prefix_trie(given.limit(0))) == ({}, {})
    turnless = trie.prefix_trie(given.limit(0), spark.createDataFrame([(8,), (9,)], "conv_id long"))
    assert read(turnless) == ({(8, 0): (None, 2, 0, 1, 0)}, {(8, 0): [8, 9]})
