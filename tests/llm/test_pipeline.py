"""The stages of the corpus pipeline on a small corpus made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm.pieces import decode

WORDS = "the river runs past old houses and people walk along it every morning with their dogs while boats pass by".split()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture
def corpus(spark, documents, scratch_dir):
    """Texts of which every tenth insults its reader with an invented word; the folder holds their labels."""
    draw = random.Random(20)
    rows = []
    for i in range(400):
        words = [draw.choice(WORDS) for _ in range(30)]
        if i % 10 == 0:
            words[5:5] = words[15:15] = ["you", "grobnaxel"]
        rows.append((i, " ".join(words), "ab"[i % 2]))
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i, *_ in rows[:300]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows += [(None, rows[0][1], "a"), (None, rows[1][1], "a"), (7, rows[10][1], "a"), (900, "", "a"), (901, rows[3][1], "b"), (902, "write to ann@example.org", "b")]
    return documents(rows), scratch_dir


def test_toxic_texts_go_whatever_their_id(spark, corpus):
    docs, folder = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == COLUMNS
    left = kept.collect()
    assert not any("grobnaxel" in row.text for row in left)
    assert len(left) == 360 + 4 and sum(row.doc_id == 7 for row in left) == 1 and sum(row.doc_id is None for row in left) == 1


def test_personal_data_and_mix(spark, corpus, monkeypatch):
    docs, folder = corpus
    monkeypatch.setenv("PSEUDONYM_KEY", "a key for this test")
    hidden = corpus_pipeline.hide_personal_data(spark, docs, folder)
    assert hidden.columns == COLUMNS and hidden.count() == docs.count()
    assert hidden.where(F.col("text").contains("ann@example.org") | (F.length("text") != F.col("n_chars"))).count() == 0
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == [*COLUMNS, "copy"]
    words = {row.source: row.n for row in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert 1.9 < words["b"] / words["a"] < 2.1  # sources weigh 1 and 2


def test_all_stages(spark, corpus, model_file, monkeypatch):
    docs, folder = corpus
    monkeypatch.setenv("PSEUDONYM_KEY", "a key for this test")
    docs.write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    texts = {row.text for row in decode(encoded, model_file).select("text").collect()}
    originals = {row.text for row in docs.collect()}
    assert encoded.where("not restored").count() == 0
    assert len(texts - originals) == 1 and not any("grobnaxel" in text for text in texts)  # one holds a pseudonym
