"""The conversation trie against a plain one of dictionaries, on conversations made up for this test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from martworks.llm import prefix_trie as module

COLUMNS = "conv_id long, turn long, role string, text string, code string, path long"  # the last two clash with inner names


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed: int, size: int) -> list[tuple]:
    """Many conversations that start alike or are equal, with NULL turns, roles and texts, and one very long."""
    draw, rows = random.Random(seed), []
    for conversation in range(size):
        turns = [0] * 4 if conversation % 3 == 0 else [draw.randrange(3) for _ in range(draw.randrange(1, 7))]
        rows += [(conversation, k or None, "user" if k % 2 else None, [None, "é" * 9, "no"][t], "x", 1) for k, t in enumerate(turns)]
    return rows + [(size, k, "user", "on and on", None, None) for k in range(500)]


@pytest.mark.parametrize("shard", [{}, {"shard_turns": 30, "least_rows": 4}])
def test_trie_equals_a_plain_one(spark, shard):
    rows = made_up(1, 120)
    plain: dict[int, list] = {}
    for conversation, turn, role, text, *_ in rows:
        plain.setdefault(conversation, []).append((turn or -1, role or "", text or ""))
    plain = {c: [t[1:] for t in sorted(turns)] for c, turns in plain.items()}
    got = module.prefix_trie(module.collected_turns(spark.createDataFrame(rows, COLUMNS)), **shard)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(plain)


def test_conversations_without_turns_or_id(spark):
    some = spark.createDataFrame([(4, None), (2, []), (None, [("user", "lost")])], "conv_id long, turns array<struct<role:string,text:string>>")
    assert [tuple(r) for r in module.prefix_trie(some).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
    assert module.prefix_trie(some.limit(0)).count() == 0


def test_closing_parentheses():
    draw = random.Random(3)
    opens, depth = [], 0
    for _ in range(5000):
        step = depth == 0 or draw.random() < (0.8 if len(opens) % 1000 < 500 else 0.3)
        depth += 1 if step else -1
        opens.append(step)
    opens = np.array([True, *opens, *[False] * (depth + 1)])
    stack, partner = [], {}
    for at, opening in enumerate(opens):
        if opening:
            stack.append(at)
        else:
            partner[stack.pop()] = at
    at = np.flatnonzero(opens)
    assert module.Parentheses(opens).find_close(at).tolist() == [partner[k] for k in at.tolist()]
