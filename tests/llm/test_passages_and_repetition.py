"""Passage removal and repetition rules against direct counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tradeflow.llm.passages import crowded_anchors, maximal_repeats, remove_passages
from tradeflow.llm.repetition import repetition_rules
from tradeflow.llm.suffixes import common_prefixes, suffix_array


def removed(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        marks = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                marks[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        out[i] = (len(data), sum(marks), len(re.findall(b"\1+", bytes(marks))), bytes(c for c, m in zip(data, marks) if not m))
    return out


def passage_rows():
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (99, 100, 101, 250, 900)]
    rows = [(1, None), (2, ""), (3, "x" * 99), (4, "x" * 350), (5, "ab" * 300)]
    for k in range(10, 50):
        parts = [text(draw.randrange(120)) for _ in range(3)]
        rows.append((k, parts[0] + draw.choice(shared) + parts[1] + draw.choice(shared)[draw.randrange(40) :] + parts[2]))
    return [*rows, (60, rows[-1][1]), (61, rows[-1][1])]


def test_removal_matches_direct_search(documents):
    rows = passage_rows()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_passages(documents(rows)).collect()}
    assert found == removed(rows)


def test_removal_spreads_the_strings_of_a_common_passage(documents):
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(300)
    rows = [(1000 + k, text(90) + passage[draw.randrange(3) :] + text(90)) for k in range(80)] + passage_rows()
    for crowd in (0, 3000):  # all groups are too large, or only those of the common passage
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_passages(documents(rows), crowd=crowd).collect()}
        assert found == removed(rows)


def test_crowded_anchors_are_summed_over_batches():
    batch = lambda *rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32())], ["anchor", "strings"])
    batches = [batch((1, 50), (2, 50)), batch(), batch((2, 50)), batch((2, 50), (3, 77), (4, 1)), batch((4, 1), (4, 1), (4, 1))]
    assert [a for found in crowded_anchors(400)(iter(batches)) for a in found.column(0).to_pylist()] == [2, 4]


def test_removal_keeps_rows_without_an_id_and_empty_tables(documents):
    text = "y" * 150
    rows = remove_passages(documents([(None, text), (None, text)])).collect()
    assert [(r.doc_id, r.n_removed) for r in rows] == [(None, 0), (None, 0)]
    assert remove_passages(documents([])).count() == 0


def test_maximal_repeats_have_all_occurrences():
    data = np.frombuffer(b"xabcyabczabc|bc", np.uint8)
    ends = np.full(len(data), len(data))
    order, levels = suffix_array(data.astype(np.int64), 1, ends)
    assert [bytes(data[p:]) for p in order] == sorted(bytes(data[p:]) for p in range(len(data)))
    left = np.concatenate([[-1], data[:-1].astype(int)])
    found = {(size, tuple(sorted(places))) for size, places in maximal_repeats(order, common_prefixes(order, levels, ends), left, 2)}
    assert found == {(3, (1, 5, 9)), (2, (2, 6, 10, 13))}


def test_repetition_matches_direct_counts(documents):
    draw = random.Random(4)
    rows = [(1, None), (2, ""), (3, "one # two|three"), (4, "a b c d e " * 60), (5, "line one\nline two\nline one\n \n \n"), (6, "é ü\x0bß " * 4)]
    rows += [(k, " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(5, 90)))) for k in range(10, 60)]
    rows += [(70, " ".join(f"w{k}" for k in range(300)))]
    found = {r.doc_id: r for r in repetition_rules(documents(rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert found[70].kept and not found[4].kept
    assert repetition_rules(documents([])).count() == 0
