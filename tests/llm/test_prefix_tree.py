"""The tree of conversation openings against a brute-force version."""

import hashlib
import random
from collections import defaultdict

import pytest

from cardwash.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, found in turns.items():
        sequence = tuple((r, t) for _, _, r, t in sorted(found))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append((conv, len(sequence) == depth))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = (sum(x[0] for x in below) if below else 1, own + sum(x[1] for x in below))
    return sorted(
        (min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]), len(children[node]),
         *sums[node], hashlib.sha256(",".join(str(c) for c, end in sorted(members[node]) if end).encode()).hexdigest())
        for node in members
    )


def found(spark, rows, more=None):
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return sorted(map(tuple, prefix_tree.opening_tree(spark.createDataFrame(rows, TURNS), ids).collect()), key=lambda r: (r[0], r[1]))


# All turns here are made up for the tests.
def made_up(seed, conversations=60):
    pick = random.Random(seed)
    rows = []
    for conv in range(-3, conversations):
        for turn in range(pick.choice([1, 2, 3, 4, 9])):
            text = pick.choice(["yes", "no", "tell me more", "", None, " two  words\n"])
            rows.append((conv, turn, pick.choice(["user", "user", None]), text))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_tree, "ID_BLOCK", 5)
    rows = made_up(shard_turns)
    rows += rows[:9] + [(None, 0, "user", "lost"), (7, None, "user", "first"), (100, 0, "user", "yes")]
    rows += [(c, t, "user", "same") for c in range(200, 260) for t in range(3)]
    assert found(spark, rows, [500, 501, None, 3]) == brute_force(rows, [500, 501])


def test_tables_without_turns(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4, 2]) == brute_force([], [2, 4])


def test_double_array_gives_back_its_sequences():
    pick = random.Random(5)
    sequences = sorted({tuple(pick.choices(range(40), k=pick.randint(0, 6))) for _ in range(3000)})
    trie = prefix_tree.build([list(s) for s in sequences])
    nodes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    ends = {tuple(trie.walk(list(s))) for s in nodes}
    assert len(trie.slot) == len(nodes) == len(ends) and all(len(e) <= 7 for e in ends)
    assert len(list(trie.walk([99, 1]))) == 1
