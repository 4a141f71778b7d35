"""The conversation trie against a plain dictionary of prefixes, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kursmart.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n_convs string"


def plain_trie(turns, others=()) -> set:
    conversations = {c: [] for c in others}
    for conv, turn, role, text, *_ in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return rows


def nodes(spark, turns, others=None):
    ids = None if others is None else spark.createDataFrame([(i,) for i in others], "conv_id long")
    found = conversation_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), ids).collect()
    assert sorted(r.entered for r in found) == sorted({r.entered for r in found})
    return {tuple(r)[:-1] for r in found}


@pytest.fixture
def tiny_batches(spark):
    """Batches of a few nodes, so that most steps of the tour lead from one batch to another."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def test_random_conversations(spark, tiny_batches):
    rng = random.Random(3)
    turns = [
        (conv * 37 % 5000, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "ccc"]), 1, "x")
        for conv in range(200)
        for turn in range(rng.randint(1, 6))
    ]
    assert nodes(spark, turns) == plain_trie(turns)


def test_a_long_conversation_and_many_copies(spark):
    long = [(7, turn, "user", f"made-up {turn % 5}", 1, "x") for turn in range(2500)]
    copies = [(conv, turn, "user", f"made-up {turn}", 1, "x") for conv in range(10, 3000, 2) for turn in range(2)]
    assert nodes(spark, long + copies) == plain_trie(long + copies)


def test_odd_rows(spark):
    turns = [
        (1, None, None, None, None, None),  # comes first, and counts as empty
        (1, 0, "user", "made-up", 1, "x"),
        (2, -5, "", "", 1, "x"),
        (2, 3, "user", "made-up", 1, "x"),
        (3, 1, "user", "same", 1, "x"),
        (3, 1, "user", "same", 1, "x"),  # a repeated row is a turn of its own
        (None, 1, "user", "no conversation", 1, "x"),
    ]
    assert nodes(spark, turns, [3, 8, 9, None, 9]) == plain_trie(turns, [8, 9])
    assert nodes(spark, [], [4]) == {(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())}
    assert nodes(spark, []) == set()
