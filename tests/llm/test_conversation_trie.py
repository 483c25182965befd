"""The prefix tree against a literal one, on chat turns that the test makes up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tripline.llm.conversation_trie import prefix_trie, subtree_totals

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth string, up string"


def wanted(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            kids[node[:-1]] += 1
    for node, here in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += kids[node] == 0
            saved[node[:d]] += (len(here) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return [
        (here[0], len(node), members[node[:-1]][0] if node else None, len(here), kids[node], leaves[node], saved[node], digest(ends[node]))
        for node, here in members.items()
    ]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple(-1 if x is None else x for x in r))


def made():
    r = random.Random(4)
    turn = lambda: (r.choice(["user", "assistant", ""]), "ünï " * r.randint(0, 3) + r.choice("abcd"))
    out = {n: [turn() for _ in range(r.randint(0, 4))] for n in range(60)}
    long = [turn() for _ in range(150)]
    out |= {100: long, 101: long[:140], 102: long[:140] + [turn()]}
    return out | {70_000 * n: long[:3] for n in range(1, 40)}


def test_trie(spark):
    conversations = made()
    rows = [(c, n - 1 if n else None, *t, "x", "x", "x") for c, turns in conversations.items() for n, t in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", "x", "x", "x"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert ordered(map(tuple, found)) == ordered(wanted(conversations))


def test_null_texts_are_empty_and_repeated_turns_count(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (2, 0, "", "")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert ordered(map(tuple, found)) == ordered(wanted({1: [("", "")] * 2, 2: [("", "")]}))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "comb"])
def test_subtree_totals(spark, tmp_path, shape):
    r = random.Random(3)
    parent = {"chain": lambda n: n - 1, "star": lambda n: 0, "random": lambda n: r.randrange(n), "comb": lambda n: max(0, n - 1 - n % 2)}[shape]
    ups = [None] + [parent(n) for n in range(1, 300)]
    name = lambda n: None if n is None else bytearray(n.to_bytes(16, "big"))
    rows = [(name(n), name(up), n, 1) for n, up in enumerate(ups)]
    want = [[n, 1] for n in range(300)]
    for n in range(299, 0, -1):
        want[ups[n]] = [a + b for a, b in zip(want[ups[n]], want[n])]
    tree = spark.createDataFrame(rows, "node binary, up binary, a bigint, b bigint")
    found = {int.from_bytes(x["node"], "big"): [x["a"], x["b"]] for x in subtree_totals(tree, ["a", "b"], str(tmp_path / "work")).collect()}
    assert found == dict(enumerate(want))
