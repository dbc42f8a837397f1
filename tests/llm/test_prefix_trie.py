"""The trie of openings against a plain one. All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

from classbook.llm import prefix_trie


def expected(conversations):
    """conversations: each id's list of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = {}
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children[node]]
        ends = ",".join(str(i) for i in sorted(i for i in members[node] if len(conversations[i]) == len(node)))
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                      sum(r[5] for r in below) or 1, saved + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=repr)


def grown(count, deepest, seed):
    random.seed(seed)
    conversations = {0: []}
    for conv_id in random.sample(range(1, 9 * count), count):
        start = random.choice(list(conversations.values()))
        start = start[:random.randint(0, len(start))] if random.random() < 0.8 else start
        conversations[conv_id] = start + [(random.choice(["user", ""]), random.choice(["", "a", "é1", "ab"])) for _ in range(random.choice([0, 1, 2, deepest]))]
    return conversations


def trie(spark, conversations):
    rows = [(conv_id, n, role, text) for conv_id, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return prefix_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids)


def test_short_conversations(spark):
    conversations = grown(300, 5, 1)
    assert sorted(map(tuple, trie(spark, conversations).collect()), key=repr) == expected(conversations)


def test_halves_that_span_rows(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 4)
    monkeypatch.setattr(prefix_trie, "IDS", 8)
    conversations = grown(60, 27, 2)
    assert max(map(len, conversations.values())) > 32
    assert sorted(map(tuple, trie(spark, conversations).collect()), key=repr) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "b", 0), (1, 0, None, None, 0), (1, 0, None, None, 0), (1, None, "user", "a", 0), (2, 5, "user", "a", 0), (None, 1, "user", "a", 0), (2, 6, "user", "b", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    want = {1: [("user", "a"), ("user", "b"), ("", ""), ("", "")], 2: [("user", "a"), ("user", "b")]}
    assert sorted(map(tuple, prefix_trie.build_trie(turns).collect()), key=repr) == expected(want)
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
