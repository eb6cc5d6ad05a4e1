"""Ranked search returns what scoring every document for every query in plain Python returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tradeflow.llm import lexical
from tradeflow.llm.lexical import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scored(docs, items, k):
    counts = [(doc[0], terms(doc[1])) for doc in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items:
        found = []
        for doc, c in counts:
            damping = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * damping))
                for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def sample(draw, n, vocabulary=400):
    return " ".join(f"w{int(draw.paretovariate(0.7)) % vocabulary}" for _ in range(n))


def test_equals_scoring_everything(spark, documents, monkeypatch):
    draw = random.Random(3)
    docs = [(i, sample(draw, draw.choice([0, 3, 30, 30, 2000]))) for i in range(1500)]
    docs += [(i + 5000, docs[i % 40][1]) for i in range(200)]  # equal texts tie
    items = [(i, sample(draw, 12)) for i in range(30)]
    assert sorted(map(tuple, ranked_search(documents(docs), spark.createDataFrame(items, ITEMS), k=7).collect())) == scored(docs, items, 7)
    monkeypatch.setattr(lexical, "BATCH_TERMS", 50)  # several passes
    assert sorted(map(tuple, ranked_search(documents(docs), spark.createDataFrame(items, ITEMS), k=7).collect())) == scored(docs, items, 7)


def test_odd_rows(spark, documents):
    docs = [(1, None), (2, ""), (3, "---"), (4, "Grün GRÜN grün x1"), (None, "grün"), (6, "word " * 300_000), (7, "grün"), (7, "grün")]
    items = [(1, "GRün x1"), (2, None), (3, "?"), (4, "word"), (5, "absent")]
    asked = spark.createDataFrame([*items, (None, "grün"), (4, "word")], ITEMS)
    assert sorted(map(tuple, ranked_search(documents(docs), asked).collect())) == scored(docs, items, 10)


def test_empty_tables(spark, documents):
    some, none = spark.createDataFrame([(1, "a")], ITEMS), spark.createDataFrame([], ITEMS)
    assert ranked_search(documents([]), some).count() == 0
    assert ranked_search(documents([(1, "a")]), none).count() == 0
