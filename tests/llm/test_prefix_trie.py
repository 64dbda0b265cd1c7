"""Prefix trie against a plain trie built in memory, on made-up conversations."""

import hashlib
import random

import pytest

from strata.llm import prefix_trie


def plain_trie(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for key, members in nodes.items():
        below = [k for k in nodes if k[:len(key)] == key]
        ends = sorted(c for c in members if len(conversations[c]) == len(key))
        out.add((min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members),
                 sum(len(k) == len(key) + 1 for k in below),
                 sum(not any(j[:-1] == k for j in nodes if j) for k in below),
                 sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in below if k),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("height", [2, 3, 32])
def test_nodes_match_a_plain_trie(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 2)
    rng = random.Random(height)
    conversations = {c: [] for c in range(-2, 40)}
    for c in conversations:  # made-up turns from few texts, so that starts repeat
        length = 21 if c % 13 == 0 else rng.randrange(0, 9)
        conversations[c] = [(rng.choice("ua"), rng.choice(["", "é", "yes"])) if rng.random() < 0.3 or c % 13 else ("u", "same")
                            for _ in range(length)]
    rows = [(c, k, r or None, t or None, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(turns), members).collect()
    assert {tuple(r) for r in got} == plain_trie(conversations) and len(got) == len({tuple(r) for r in got})


def test_turns_are_numbered_with_null_first_and_repeats_kept(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (1, 2, "u", "b"), (1, 2, "a", None), (None, 1, "u", "x"), (2, 5, None, "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {tuple(r) for r in prefix_trie.numbered_turns(turns).collect()}
    assert got == {(1, 1, "u", "a"), (1, 2, "a", ""), (1, 3, "u", "b"), (1, 4, "u", "b"), (2, 1, "", "z")}


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.numbered_turns(turns)).collect() == []
