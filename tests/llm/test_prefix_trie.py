"""The prefix trie against a plain one in memory, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

from logpulse.llm.prefix_trie import prefix_trie, turns_in_order

COLUMNS = "conv_id bigint, turn int, role string, text string, depth string, node int"  # the last two clash with inner names
FIELDS = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"


def plain_trie(conversations):
    """The expected rows for ``conv_id -> [(role, text), ...]``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, totals = {}, {}
    for prefix in members:
        if prefix:
            children[prefix[:-1]] = children.get(prefix[:-1], 0) + 1
    for prefix, convs in members.items():
        own = (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves, saved = totals.get(prefix[:depth], (0, 0))
            totals[prefix[:depth]] = leaves + (prefix not in children), saved + own
    ends = {prefix: ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix)) for prefix, convs in members.items()}
    return sorted((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children.get(p, 0), *totals[p], hashlib.sha256(ends[p].encode()).hexdigest())
                  for p, convs in members.items())


def found(trie):
    return sorted(tuple(row[name] for name in FIELDS) for row in trie.collect())


def table(spark, conversations):
    rows = [(conv, turn, role, text, "d", 1) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(2)
    long = [("user", f"turn é {i}") for i in range(37)]
    conversations = {1: long, 2: long[:33], 3: long[:32] + [("user", "other")], 4: long[:16], -5: long[:9], 70_000: long[:9], 6: [("", "")], 7: [("u", "ser")], 8: [("us", "er")]}
    conversations |= {100 + i: [(draw.choice(("user", "assistant")), draw.choice("ab") * draw.randint(0, 1)) for _ in range(draw.randint(1, 6))] for i in range(60)}
    turns = turns_in_order(table(spark, conversations).repartition(5))
    assert found(prefix_trie(turns)) == plain_trie(conversations)
    conversations |= {9: [], 10: []}
    everyone = spark.createDataFrame([(conv,) for conv in conversations], "conv_id bigint")
    assert found(prefix_trie(turns, everyone)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (1, 2, "user", "x"), (2, 5, "", "first"), (2, 9, "user", ""), (None, 1, "user", "y")]
    odd = spark.createDataFrame([(*row, "d", 1) for row in rows], COLUMNS)
    want = {1: [("", "first"), ("user", ""), ("user", ""), ("user", "x")], 2: [("", "first"), ("user", "")]}
    assert found(prefix_trie(turns_in_order(odd))) == plain_trie(want)


def test_no_conversations_and_only_empty_ones(spark):
    turns = turns_in_order(table(spark, {1: [("user", "x")]}).limit(0))
    assert found(prefix_trie(turns)) == []
    assert found(prefix_trie(turns, spark.createDataFrame([(4,), (12,)], "conv_id int"))) == plain_trie({4: [], 12: []})
