"""The prefix trie against a plain trie on small conversations made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from ledgerspark.llm.prefix_trie import WORD, conversation_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix int"


def plain_trie(conversations):
    """Every node's row from the members of each prefix."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.append(
            (
                min(convs),
                len(prefix),
                min(members[prefix[:-1]]) if prefix else None,
                len(convs),
                sum(len(p) == len(prefix) + 1 for p in below),
                sum(not any(q[:-1] == p and q for q in below) for p in below),
                sum((len(members[p]) - 1) * len(re.findall(WORD, p[-1][1])) for p in below if p),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def turn_rows(conversations):
    return [
        (conv, number, role, text, "x", 1)
        for conv, turns in conversations.items()
        for number, (role, text) in enumerate(turns)
    ]


def test_random_conversations(spark):
    rng = random.Random(5)
    conversations = {}
    for conv in range(-3, 60):
        length = rng.choice([1, 2, 3, 9])
        conversations[conv] = [(rng.choice("ua"), rng.choice(["hi all", "", "so it is"])) for _ in range(length)]
    long = [("u", f"turn {i}") for i in range(300)]
    conversations |= {70: long, 71: long[:150], 72: long[:149] + [("u", "other")], 73: long, 74: []}
    rows = turn_rows(conversations)
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), conversations=ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_nulls_and_no_rows(spark):
    rows = [(1, None, None, "a b", None, None), (1, 0, "u", None, None, None), (None, 0, "u", "x", None, None)]
    rows += [(2, 3, "", "a b", None, None), (2, 3, "", "a b", None, None)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    expected = plain_trie({1: [("", "a b"), ("u", "")], 2: [("", "a b"), ("", "a b")]})
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chain_with_side_branches(spark):
    """A long path with a leaf at every node: chains appear only once the leaves are gone."""
    schema = "conv_id long, depth long, parent_conv_id long, parent_depth long, n long"
    rows = [(0, d, 0 if d else None, d - 1 if d else None, 1) for d in range(500)]
    rows += [(d, d + 1, 0, d, 1) for d in range(1, 499)]
    found = subtree_sums(spark.createDataFrame(rows, schema), ["n"]).collect()
    assert len(found) == len(rows)
    for row in found:
        below = 500 - row.depth + sum(d >= max(row.depth, 1) for d in range(1, 499))
        assert row.n == (1 if row.conv_id else below)
