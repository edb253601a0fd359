"""The conversation trie against a plain one, on chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgate.llm import prefix_trie


def plain_nodes(convs):
    """Every node by brute force over all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in convs:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    ends = defaultdict(list)
    for conv_id, turns in convs:
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(b[6] for b in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), sum(b[5] for b in below) or 1, saved, digest)
    return sorted(out.values(), key=str)


def made_up(seed, count):
    rng = random.Random(seed)
    convs = []
    for i in range(count):
        size = rng.choice([0, 1, 2, 3, 5, 8])
        convs.append((i * 7, [(rng.choice("ab"), rng.choice(["hi", "hello there", "", "what?"])) for _ in range(size)]))
    convs += [(5000 + i, [("a", "hi"), ("b", "a very common conversation")]) for i in range(300)]
    convs += [(9000 + i, [("a", "hi"), ("b", f"own {i}"), ("a", "bye")]) for i in range(200)]
    return convs + [(20_000, [("b", f"turn {i % 40}") for i in range(700)])]


@pytest.mark.parametrize("shard_turns", [400_000, 60, 9])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    convs = made_up(shard_turns, 250)
    frame = spark.createDataFrame(convs, "conv_id long, turns array<struct<role: string, text: string>>")
    keyed = frame.select("conv_id", F.transform("turns", lambda t: prefix_trie.turn_key(t["role"], t["text"])).alias("turns"))
    found = prefix_trie.prefix_nodes(keyed.repartition(4), shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(convs)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "second"), (1, None, "a", "first"), (1, 10, None, None), (2, 0, "", ""), (None, 1, "a", "lost")]
    turns = prefix_trie.gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [t.chars for t in r.turns] for r in turns.collect()}
    assert found == {1: [5, 6, 0], 2: [0]}
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_nodes(turns).collect()}
    assert nodes.keys() == {(1, 0), (1, 1), (1, 2), (1, 3), (2, 1)}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.gathered(none)).count() == 0


def test_double_array_holds_what_was_put_in_and_stays_dense():
    rng = np.random.default_rng(5)
    sequences = [rng.integers(0, 3000, rng.integers(1, 9)) for _ in range(4000)]
    flat, edges = np.concatenate(sequences), np.r_[0, np.cumsum([len(s) for s in sequences])]
    trie = prefix_trie.Trie(flat, edges)
    nodes = {tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)}
    seen = {}
    for d, (rows, at, _) in enumerate(trie.walk(), 1):
        for row, node in zip(rows, at):
            assert node > 0 and seen.setdefault(int(node), tuple(sequences[row][:d])) == tuple(sequences[row][:d])
    assert set(seen.values()) == nodes
    assert trie.array.child(np.zeros(1, int), np.array([2999 + 10])).tolist() == [-1]
    assert np.flatnonzero(trie.array.check >= 0)[-1] < len(nodes) + 2 * 3000
