"""The prefix trie against one built turn by turn in memory. The chat turns are made up."""

import hashlib
import random

import pytest

from topicflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def simple_trie(conversations):
    """Rows of the trie over lists of (role, text) by conversation id."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def under(node):
        return [n for n in members if n[:len(node)] == node]

    children = {node: [n for n in members if n and n[:-1] == node] for node in members}
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[n] for n in under(node)),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under(node) if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_prefix_trie(spark, band):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no it is  not", "", "why\tnot"]))
    conversations = {i: [turn() for _ in range(rng.randrange(1, 5))] for i in range(60)}
    conversations |= {100 + i: [("user", f"step {j // 4}") for j in range(40 - i)] for i in range(3)}
    conversations |= {i: conversations[3] for i in range(200, 240)}
    rows = [(i, None if place == 0 else place, role or None, text or None, "x", None)
            for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None, None)], SCHEMA)
    silent = spark.createDataFrame([(500,), (3,), (501,), (None,)], "conv_id long")
    got = prefix_trie(frame, silent, band).collect()
    assert sorted(map(tuple, got), key=repr) == simple_trie(conversations | {500: [], 501: []})


def test_trie_of_repeated_rows_and_of_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, "user", "a b"), (1, 1, "user", "a b"), (2, 7, "user", "a b")],
                                 "conv_id long, turn long, role string, text string")
    got = sorted((r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in prefix_trie(rows).collect())
    assert got == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 0)]
    assert prefix_trie(rows.filter("false")).count() == 0
