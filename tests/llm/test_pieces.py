"""Token counts and encodings against the sentencepiece library."""

from __future__ import annotations

import random

import sentencepiece
from pyspark.sql import functions as F

from tradeflow.llm.pieces import decode, encode, token_counts

ODD = [None, "", " ", "  ", " a", "a ", "a  b   c ", "\ta\nb\r\n", "x▁y", "▁▁ ▁a", "<s>hi</s><unk>", "<0x41>", "日本語 テキスト", "ﬁ Ａ\x00", "🙂 ok", "word " * 5000]


def texts():
    draw = random.Random(1)
    return ODD + ["".join(draw.choice("abest ▁\n.,é1日") for _ in range(draw.randint(1, 60))) for _ in range(300)]


def test_counts_equal_the_library(documents, model_file):
    rows = list(enumerate(texts()))
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(rows), model_file).collect()}
    sizes = {i: len(model.encode(text or "")) for i, text in rows}
    assert found == {i: (len((text or "").encode()), sizes[i], sizes[i] > 4096) for i, text in rows}


def test_dropout_varies_the_cut_and_decodes_to_the_same_text(documents, model_file):
    rows = list(enumerate(texts() + ["international understanding of everything"] * 20))
    encoded = encode(documents(rows), model_file, dropout=0.3)
    back = {r.doc_id: r for r in decode(encoded, model_file).collect()}
    assert {i: back[i].text for i, _ in rows} == {i: text or "" for i, text in rows}
    assert all(r.restored and r.n_tokens == len(r.piece_ids) for r in back.values())
    assert len({tuple(back[i].piece_ids) for i, _ in rows[-20:]}) > 1
    assert {r.doc_id: r.piece_ids for r in encode(documents(rows), model_file, dropout=0.3).collect()} == {i: r.piece_ids for i, r in back.items()}


def test_dropout_cuts_every_occurrence_and_copy_anew(documents, model_file):
    rows = [(k, "international understanding") for k in range(60)] + [(100, " ".join(["understanding"] * 200)), (101, "abcdefgh" * 300)]
    docs = documents(rows)
    copies = docs.withColumn("copy", F.lit(1)).union(docs.withColumn("copy", F.lit(2)))
    found = {}
    for r in encode(copies, model_file, copy_col="copy").collect():
        assert r.restored
        found.setdefault(r.doc_id, []).append(r.piece_ids)
    assert len({tuple(found[k][0]) for k in range(60)}) > 4
    assert found[100][0] != found[100][0][: len(found[100][0]) // 200] * 200
    assert all(found[k][0] != found[k][1] for k in (100, 101))


def test_full_dropout_leaves_single_characters(documents, model_file):
    assert [r.n_tokens for r in encode(documents([(1, "some words")]), model_file, dropout=1.0).collect()] == [11]


def test_no_dropout_gives_the_standard_pieces(documents, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(i, text) for i, text in enumerate(texts()) if "▁" not in (text or "")]
    found = {r.doc_id: r.piece_ids for r in encode(documents(rows), model_file, dropout=0.0).collect()}
    assert found == {i: model.encode(text or "") for i, text in rows}
