"""Exact search and source mixing against direct computation."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tradeflow.llm.mixing import mix_sources, step_tilts
from tradeflow.llm.search import top_k

VECTOR = "vec_id long, embedding array<float>"


def best(rows, k):
    """The k best neighbours of every fifth vector; a repeated query id asks once."""
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for i, v in sound:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in sound if j != i and len(v) == len(w))
            out[i] = [(j, -s) for s, j in scored[:k]]
    return {i: found for i, found in out.items() if found}


def neighbours(table):
    out = defaultdict(list)
    for r in sorted(table.collect(), key=lambda r: (r.query_id, r.rank)):
        out[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return dict(out)


def test_search_matches_all_pairs_with_ties_and_odd_vectors(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-1.0, -0.37, 0.0, 0.5, 0.99]) for _ in range(4)]) for i in range(120)]
    rows += [(200, None), (205, []), (210, [1.0, None, 0.0, 0.0]), (215, [float("nan")] * 4), (220, [float("inf"), 0.0, 0.0, 0.0]), (225, [1.0, 2.0]), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows, VECTOR).withColumns({"id": F.lit(1), "low": F.lit(2)})
    assert neighbours(top_k(vectors, F.col("vec_id") % 5 == 0, k=7)) == best(rows, 7)


def test_a_repeated_query_asks_once(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(3)]) for i in range(60)]
    rows += [rows[10], rows[10], rows[15]]
    assert neighbours(top_k(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 5 == 0, k=9)) == best(rows, 9)


def test_search_with_few_or_no_vectors(spark):
    few = [(5, [1.0]), (6, [2.0]), (7, [-1.0])]
    assert neighbours(top_k(spark.createDataFrame(few, VECTOR), F.col("vec_id") % 5 == 0)) == {5: [(6, 8192), (7, -4096)]}
    assert top_k(spark.createDataFrame([], VECTOR), F.col("vec_id") % 5 == 0).count() == 0


def shared_targets(words):
    """Targets by handing out shares again and again until no source is above three times its size."""
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(words.values()) - sum(3 * words[s] for s in full)
        open_ = [s for s in order if s not in full]
        share = left / sum(weight[s] for s in open_) if open_ else 0
        over = {s for s in open_ if weight[s] * share > 3 * words[s]}
        if not over:
            return {s: 3 * words[s] if s in full else weight[s] * share for s in order}
        full |= over


def test_mix_meets_its_targets(documents):
    draw = random.Random(4)
    rows = [(k, "w " * draw.randrange(1, 60), draw.choice(["b", "b", "b", "b", "a", "é", "Z", "", None])) for k in range(900)]
    rows += [(1000, None, "b"), (1001, "", "tiny"), (1002, "one", "tiny"), (1003, " \n", "blank"), (None, "no id", "b"), (2000, "again", "b"), (2000, "again", "b")]
    docs = documents(rows).withColumns({"key": F.lit("x"), "n": F.lit(1), "size": F.lit(9)})
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and sorted(map(repr, found)) == sorted(map(repr, mix_sources(docs).collect()))
    words, source = defaultdict(int), {}
    for i, text, name in rows:
        words[name] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source[i] = name
    targets, taken = shared_targets(words), defaultdict(int)
    for r in found:
        name = source[r.doc_id]
        assert r.source_size == words[name] and math.isclose(r.target, targets[name], abs_tol=1e-6) and 0 <= r.taken <= 3 * r.size
        taken[name] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(5, 0.01 * targets[s]) for s in words)


def test_each_step_of_the_mix_adds_one_join(spark, capsys):
    classes = spark.createDataFrame([("=a", 3, 5), ("=a", 7, 2), ("=b", 4, 6)], "key string, size long, n long")
    state = spark.createDataFrame([("=a", 40.0, 29, 4.1, -1e4, 1e4, 0.3), ("=b", 13.0, 24, 4.0, -1e4, 1e4, -0.6)],
                                  "key string, target double, words long, mean double, low double, high double, tilt double")
    for _ in range(4):
        state = step_tilts(classes, state.drop("off"))
    capsys.readouterr()
    state.explain("simple")
    assert capsys.readouterr().out.count("Join ") == 4
    assert all(r.off < 0.01 for r in state.collect())


def test_mix_of_nothing(documents):
    assert mix_sources(documents([])).count() == 0
    assert [(r.size, r.taken) for r in mix_sources(documents([(1, None, None), (2, "", "a")])).collect()] == [(0, 0), (0, 0)]
