"""The prefix trie equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from tradeflow.llm.conversations import ROOT, member_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, others=()):
    """(conv_id, depth, parent's conv_id, members, children, leaves, saved) and the ids that end there, per node."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn), (role or "", text or "")))
    paths = {c: tuple(t for _, t in sorted(of, key=lambda x: x[0])) for c, of in turns.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node], leaves[node], saved[node],
         ",".join(str(c) for c in sorted(of) if len(paths[c]) == len(node))) for node, of in members.items())


def rows_of(trie):
    ends = defaultdict(list)
    for conv, node in trie.ends.collect():
        ends[bytes(node)].append(conv)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Counter((*(row[c] for c in columns), ",".join(map(str, sorted(ends[bytes(row.node)])))) for row in trie.nodes.collect())


def test_equals_plain_trie(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(300):
        # Chat turns made up for the test: few distinct ones, so that many openings are shared.
        for turn in range(draw.choice([0, 1, 3, 4, 5, 8, 9, 14])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "x" * draw.choice([1, 1, 1, 1, 1, 2]) if turn % 4 else "opening"))
    others = [1000, 1001, 7]
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in others], "conv_id long"))
    assert rows_of(trie) == plain_trie(rows, others)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", None), (1, 0, None, "a"), (1, 1, "user", "é" * 5000),  # nulls first; null content is empty
        (2, None, None, None), (2, 0, None, "a"),
        (3, 0, "user", "b"), (3, 0, "user", "b"),  # a repeated row is a turn of its own
        (4, 0, "user", "b"), (None, 0, "user", "b"),
    ] + [(9, turn, "user", "long") for turn in range(41)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", node string")  # a column name that the trie uses itself
    assert rows_of(prefix_trie(turns)) == plain_trie(rows)


def test_empty_table(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_member_digests(spark):
    ends = spark.createDataFrame([(c, ROOT if c % 3 else b"n") for c in range(30)], "conv_id long, node binary")
    got = {bytes(row.node): row.ends_sha256 for row in member_digests(ends).collect()}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got == {ROOT: digest(c for c in range(30) if c % 3), b"n": digest(range(0, 30, 3))}
