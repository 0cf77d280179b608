"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _told(conversations):
    """Rows of conversations, given as {conv_id: [text, ...]}."""
    return [(c, i, "user" if i % 2 else None, text, "x") for c, texts in conversations.items() for i, text in enumerate(texts)]


def _plain(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, texts in conversations.items():
        path = tuple(x or "" for x in texts)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                 sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1].encode()) for x in below if x),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("width", [1, 3, 8])
def test_nodes_match_a_trie_built_turn_by_turn(spark, monkeypatch, width):
    monkeypatch.setattr(conversation_trie.prefix_trie, "__defaults__", (None, width))
    choose = random.Random(width)
    conversations = {c: [choose.choice(["a", "bé", None, "a longer text"]) for _ in range(choose.choice([0, 1, 2, 3, 5, 9]))]
                     for c in range(60)}
    conversations |= {100 + c: conversations[7] for c in range(5)} | {-3: ["a"] * 11, 5000: ["a"] * 11, 9000: ["a"] * 11}
    turns = spark.createDataFrame(_told(conversations) + [(None, 1, "user", "no conversation", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in queries.conversation_prefixes(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(conversations)


def test_order_repeats_and_nothing(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, "user", "a", ""), (1, 2, "user", "b", ""), (2, 0, "user", "a", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes = {(r.depth, r.conv_id, r.n_convs, r.saved_bytes) for r in conversation_trie.prefix_trie(turns).nodes.collect()}
    assert nodes == {(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0), (3, 1, 1, 0)}
    assert conversation_trie.prefix_trie(turns.where("1 = 0")).nodes.isEmpty()
