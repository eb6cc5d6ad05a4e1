"""Shards are even, slots have no gaps, and linked documents stay together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from tradeflow.llm.sharding import shard_documents


def line(draw):
    return "".join(draw.choice("abcdefgh ") for _ in range(70))


def check(docs, rows, shards):
    """Rows match the documents and slots are gapless; returns the bytes of each shard."""
    expected = Counter((doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in docs)
    assert Counter((row.doc_id, row["size"], row.text_crc32) for row in rows) == expected
    slots, held = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        held[row.shard] += row["size"]
    assert all(sorted(of) == list(range(len(of))) for of in slots.values()) and set(slots) <= set(range(shards))
    return held


def test_even_shards_keep_links(spark, documents):
    draw = random.Random(1)
    docs, families = [], {}
    for family in range(150):
        shared = [line(draw) for _ in range(6)]
        for _ in range(4):  # near copies: five of six lines in common
            families[len(docs)] = family
            docs.append((len(docs), "\n".join([*draw.sample(shared, 5), line(draw)])))
    for _ in range(600):
        docs.append((len(docs), "\n".join(line(draw) for _ in range(draw.randint(1, 9)))))
    rows = shard_documents(documents(docs), shards=4).collect()
    held = check(docs, rows, 4)
    assert max(held.values()) - min(held.values()) < 1000
    together = defaultdict(Counter)
    for row in rows:
        if row.doc_id in families:
            together[families[row.doc_id]][row.shard] += 1
    kept = sum(max(of.values()) for of in together.values()) / len(families)
    assert kept > 0.9  # 0.47 when dealt at random
    assert sorted(map(tuple, shard_documents(documents(docs), shards=4).collect())) == sorted(map(tuple, rows))


def test_equal_texts(spark, documents):
    draw = random.Random(2)
    crowd = line(draw)
    docs = [(i, crowd) for i in range(600)] + [(i, line(draw)) for i in range(600, 1200)]
    docs += [(1200 + i, docs[600 + i // 5][1]) for i in range(300)]
    rows = shard_documents(documents(docs), shards=4).collect()
    held = check(docs, rows, 4)
    assert max(held.values()) < 1.05 * min(held.values())
    text, places = dict(docs), defaultdict(set)
    for row in rows:
        places[text[row.doc_id]].add(row.shard)
    assert len(places.pop(crowd)) < 4  # two fifths of all bytes need two shards
    assert all(len(shards) == 1 for shards in places.values())


def test_odd_rows(spark, documents):
    docs = [(1, None), (2, ""), (None, "a"), (4, "é" * 100_000), (5, "b"), (5, "b"), (6, "\n" * 50)]
    check(docs, shard_documents(documents(docs).withColumnRenamed("lang", "node"), shards=3).collect(), 3)
    assert shard_documents(documents([])).count() == 0
