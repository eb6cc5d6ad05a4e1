"""Near duplicates against all pairs compared by brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tradeflow.llm.graphs import components
from tradeflow.llm.near_duplicates import band_rows, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(text) for i, text in rows}
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if label[a] != label[b] and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(words, draw, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def result(table):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in table.collect()}


def test_groups_match_all_pairs(documents):
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two three four"), (7, "One two three four"), (8, "one two")]
    for group in range(6):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 120, 400]))]
        rows += [(100 * group + 10 + k, edited(base, draw, draw.choice([0, 1, 2, 4]))) for k in range(14)]
    assert result(near_duplicates(documents(rows))) == expected(rows)


def test_a_large_crowd_is_compared_in_blocks(documents):
    draw = random.Random(6)
    base = [f"w{k}" for k in range(150)]
    rows = [(k, edited(base, draw, draw.choice([1, 2]))) for k in range(300)]
    assert result(near_duplicates(documents(rows))) == expected(rows)


def test_crowds_of_apart_groups_match_all_pairs(documents):
    """Groups that share half of their words, so that bands connect groups whose documents are not alike enough."""
    draw = random.Random(7)
    common = [f"w{k}" for k in range(120)]
    rows = []
    for group in range(12):
        base = common + [f"g{group}x{k}" for k in range(draw.choice([12, 25]))]
        rows += [(len(rows) + k, edited(base, draw, draw.choice([0, 1, 2, 3]))) for k in range(60)]
    draw.shuffle(rows)
    assert result(near_duplicates(documents(rows))) == expected(rows)


def test_texts_that_repeat_an_id_count_as_one_document(documents):
    texts = {name: " ".join(f"{name}{k}" for k in range(20)) for name in "abc"}
    rows = [(3, texts["a"]), (5, texts["a"]), (5, texts["b"]), (7, texts["b"]), (5, texts["b"]), (8, texts["c"])]
    found = near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(3, 3, True), (5, 3, False), (5, 3, False), (5, 3, False), (7, 3, False), (8, 8, True)]


def test_the_corpus_drops_documents_that_are_four_fifths_alike(spark, documents):
    words = [f"w{k}" for k in range(110)]
    docs = documents([(1, " ".join(words[:100])), (2, " ".join(words[10:110])), (3, " ".join(words[:50]))])  # 86 of 106 shingles are common to 1 and 2
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [1, 3]
    assert (band_rows(85), band_rows(80)) == (7, 6)


def test_null_ids_extra_columns_and_empty_tables(documents):
    docs = documents([(None, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")]).withColumn("whole", F.lit(1)).withColumn("band", F.lit(2))
    assert result(near_duplicates(docs)) == {None: (2, None, True), 3: (2, 2, False), 2: (2, 2, True)}
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(201)}, 500: 500, 501: 500}
