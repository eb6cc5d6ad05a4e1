"""Toxicity scores, license scans and pseudonyms on small texts, all made up for these tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from tradeflow.llm.licenses import LICENSES, _fields, scan_licenses
from tradeflow.llm.pseudonyms import check_digit, hide, permute, pseudonymise
from tradeflow.llm.toxicity import STEM_FROM, TermMatcher, learn_toxicity, score_toxicity

CALM = "the river runs past old houses and people walk along it every morning with their dogs".split()
RUDE = ["grobnaxel", "fliddermok"]  # invented insults


def toxic_rows():
    """Every third document insults its reader."""
    draw = random.Random(8)
    rows = []
    for i in range(300):
        words = [draw.choice(CALM) for _ in range(40)]
        if i % 3 == 0:
            for _ in range(3):
                words.insert(draw.randrange(40), "you " + draw.choice(RUDE))
        rows.append((i, " ".join(words)))
    return rows


def test_toxicity_finds_unseen_misspelled_terms_and_spares_quotations(spark, documents):
    rows = toxic_rows()
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rows] + [(5000, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = learn_toxicity(documents(rows), labels, F.col("doc_id") < 200)
    calm = " ".join(CALM)
    odd = [(900, None), (901, ""), (902, f"{calm} you grobnxel and you flidermok you {calm}"), (903, f'{calm} they wrote the word "grobnaxel" {calm}'), (904, f"{calm} you grobnaxel {calm}"), (None, calm)]
    found = {r.doc_id: r for r in score_toxicity(documents(rows[200:] + odd).withColumn("score", F.lit(7)), model).collect()}
    assert all(found[i].predicted == int(i % 3 == 0) for i, _ in rows[200:])
    assert found[902].n_terms == 2 and found[902].score > found[None].score
    assert found[903].n_quoted == 1 and found[903].score < found[904].score
    assert found[900].score == found[901].score and found[900].predicted == 0
    assert all(0 <= r.score <= 1 for r in found.values())


def edits(a, b):
    """Levenshtein distance by its recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, before = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, before[j + 1] + 1, before[j] + (x != y)))
    return row[-1]


def test_term_matches_equal_plain_edit_distance():
    draw = random.Random(12)
    word = lambda low, high: "".join(draw.choice("abc") for _ in range(draw.randrange(low, high)))
    for _ in range(60):
        terms = {word(4, 8) + draw.choice(["", "*"]): draw.randrange(1, 9) for _ in range(5)}
        matcher = TermMatcher(tuple(terms.items()))
        whole = {t: w for t, w in terms.items() if t[-1] != "*"}
        stems = {t[:-1]: w for t, w in terms.items() if t[-1] == "*"}
        for _ in range(60):
            x = word(3, 11)
            exact = [w for t, w in whole.items() if t == x] + [w for t, w in stems.items() if x.startswith(t)]
            near = [w for t, w in whole.items() if edits(t, x) <= 1]
            near += [w for t, w in stems.items() if len(t) >= STEM_FROM and any(c == t[-1] and edits(x[:k], t[:-1]) <= 1 for k, c in enumerate(x))]
            found = matcher.match(x)
            assert found[0] == max(exact, default=0) and max(found) == max(exact + near, default=0), (x, terms)


def test_toxicity_finds_misspelled_short_terms_but_spares_proper_words(spark, documents):
    """The insult "zorb" and its neighbour "sorb", a word of clean texts, are invented."""
    draw = random.Random(13)
    rows = [(i, " ".join([draw.choice(CALM) for _ in range(30)] + (["you zorb"] * 3 if i % 3 == 0 else ["sorb"]))) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = learn_toxicity(documents(rows), labels, F.lit(True))
    calm = " ".join(CALM)
    found = {r.doc_id: r.n_terms for r in score_toxicity(documents([(1, f"{calm} you zorrb"), (2, f"{calm} sorb"), (3, f"{calm} zrb, xorb!")]), model).collect()}
    assert found == {1: 1, 2: 0, 3: 2} and "sorb" in model.proper


def test_toxicity_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    model = learn_toxicity(documents([(1, "fine")]), labels, F.lit(True))
    assert [(r.predicted, r.score < 0.01) for r in score_toxicity(documents([(1, "fine")]), model).collect()] == [(0, True)]
    assert score_toxicity(documents([]), model).count() == 0


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    found = [(k, label) for label, phrase in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_license_phrases_match_direct_search(documents):
    draw = random.Random(9)
    parts = ["MIT", "license", "License", "apache", "GENERAL", "general public license", "public", "\n", "-", "é", "x1", "Apache License, Version 2.0"]
    texts = [None, "", "license", "mit-license mit\nlicense", "MIT License. " * 400] + [draw.choice([" ", "-"]).join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(150)]
    found = {r.doc_id: r for r in scan_licenses(documents(list(enumerate(texts))).withColumn("found", F.lit(1))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_places(text), text
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_license_rules_and_suppression(documents):
    texts = {
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "released under the terms of the Mozilla Public License": "mpl",
        "GNU Affero General Public Licence": "agpl",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "no notice of any kind": "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))
    assert scan_licenses(documents([])).count() == 0


def example(pattern):
    """A text that a license pattern matches: without optional parts, with the first of all choices."""
    before = None
    while before != pattern:
        before, pattern = pattern, re.sub(r"\(\?:[^()]*\)\?", "", pattern)
    pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", pattern)
    pattern = re.sub(r"\[(.)[^]]*\]\+?", r"\1", re.sub(r"\[[^]]*\]\*", "", pattern))
    return re.sub(r".\?", "", pattern).replace("\\", "")


def test_every_license_rule_finds_a_text_that_holds_nothing_else(documents):
    cases = []
    for line in LICENSES.splitlines():
        label, _, name, spdx, address = _fields(line)
        cases += [(label, text) for text in (example(name), f"provided under {example(name)}", f"SPDX-License-Identifier: {example(spdx)}", example(address))]
    cases += [("mit", "Expat License"), ("lgpl", "GNU Library General Public License"), ("python", "PSF license")]
    found = {r.doc_id: r.labels.split(",") for r in scan_licenses(documents([(k, text) for k, (_, text) in enumerate(cases)])).collect()}
    assert [case for k, case in enumerate(cases) if case[0] not in found[k]] == []


def test_license_addresses_may_name_a_version(documents):
    texts = {
        "https://www.gnu.org/licenses/gpl-3.0.html": "gpl",
        "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html": "lgpl",
        "https://www.gnu.org/licenses/agpl-3.0.html": "agpl",
        "https://www.eclipse.org/legal/epl-2.0": "epl",
        "http://www.eclipse.org/legal/epl-v10.html": "epl",
        "https://www.boost.org/LICENSE_1_0.txt": "boost",
        "https://mariadb.com/bsl11/": "busl",
        "https://www.mongodb.com/licensing/server-side-public-license": "sspl",
        "https://www.perlfoundation.org/artistic-license-20.html": "artistic",
        "https://www.gnu.org/licenses/gpl-faq.html": "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_pseudonyms_keep_formats_and_link_equal_values(documents):
    card = "4000 1234 5678 901" + str(check_digit("400012345678901"))
    assert len(card) == 19
    values = ["ann.example@mail.example.org", card, "2021-03-04", "10.20.30.40", "078-05-1120"]  # invented, and a number known to be void
    rows = [(1, "; ".join(values)), (2, " and ".join(reversed(values))), (3, None), (4, ""), (5, "no data here"), (6, "2021-02-31 300.1.1.1 4000 1234 5678 9999")]
    docs = documents(rows).withColumn("pii_counts", F.lit(1))
    found = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    new = found[1].text.split("; ")
    assert new == found[2].text.split(" and ")[::-1] and not set(new) & set(values)
    shape = lambda text: re.sub(r"[a-z]", "a", re.sub(r"[0-9]", "0", text))
    assert shape(new[0]) == shape(values[0]) and shape(new[1]) == shape(card) and shape(new[2]) == "0000-00-00" and shape(new[4]) == "000-00-0000"
    digits = new[1].replace(" ", "")
    assert check_digit(digits[:-1]) == int(digits[-1])
    assert all(int(part) < 256 for part in new[3].split("."))
    assert [found[k].text for k in (3, 4, 5)] == [None, "", "no data here"] and found[3].pii_counts == {}
    assert found[6].text.startswith("2021-02-31 300.1.1.1")
    assert {r.text for r in pseudonymise(documents(rows[:1]), "other").collect()} != {found[1].text}
    assert pseudonymise(documents([]), "key").count() == 0


def test_card_numbers_beside_other_numbers_are_hidden():
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005"]  # void numbers for trials
    for card in cards:
        for text in ("{} 12/26", "{} 123", "{}-1226", "7 {}", "2026 {} 04 28", "12-{}", "{} 999 {}"):
            hidden, counts = hide(text.format(card, card), b"key")
            assert card not in hidden and counts["card"] == text.count("{}"), (text, card, hidden)
            assert re.sub("[0-9]", "0", hidden) == re.sub("[0-9]", "0", text.format(card, card))
    hidden, counts = hide("078-05-1120 4111111111111111 2021-03-04", b"key")  # invented, and a number known to be void
    assert counts == {"ssn": 1, "card": 1, "date": 1}
    assert hide("078-05-1120 12345", b"key")[1] == {"ssn": 1}
    assert hide("4000 1234 5678 9999", b"key") == ("4000 1234 5678 9999", {})


def test_license_texts_and_short_names(documents):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "the tool is GPLv3": "gpl", "GPL-3.0-only": "gpl", "an MIT-licensed tool": "mit", "LGPL v2.1+": "lgpl", "under Apache 2.0": "apache",
        "a permit granted by a person who may use the gplfoo and summit-licensed": "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_many_license_mentions(documents):
    """Places are right and take time in proportion: comparing all matches would take hours."""
    text = "See the MIT License or the GNU Lesser General Public License. " * 50_000
    found = scan_licenses(documents([(1, text), (2, text), (3, "none")])).where("doc_id = 2").first()
    spans = [(d.label, text[d.start : d.end]) for d in found.detections]
    assert found.n_base == 100_000 and found.labels == "gpl,lgpl,mit"
    assert spans == [("mit", "the MIT License"), ("lgpl", "the GNU Lesser General Public License")] * 50_000


def test_pseudonyms_take_time_in_proportion():
    draw = random.Random(12)
    word = "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+") for _ in range(1_000_000))  # as in base64
    started = time.monotonic()
    assert hide(word + " ann@example.org", b"key")[1]["email"] == 1
    hidden, counts = hide(f'token = "{word[:200_000]}"', b"key")
    assert counts == {"secret": 1} and len(hidden) == 200_010 and word[5_000:5_100] not in hidden
    assert time.monotonic() - started < 30


def test_tables_of_numbers_stay():
    draw = random.Random(13)
    for separator in (" ", "-", " \n"):
        numbers = [str(draw.randrange(1000, 10_000)) for _ in range(20_000)]
        table = separator.join(numbers)
        assert sum(hide(table, b"key")[1].values()) < 20
    # Void numbers for trials, some beside other numbers.
    for text in ("call 020 7946 0123 or 020 7946 0456", "555-010-4477, 555-010-4478", "+44 20 7946 0123 12", "(020) 7946 0123", "write to 020 7946 0123."):
        assert hide(text, b"key")[1] == {"phone": 2 if " or " in text or "," in text else 1}, text


def test_permutation_is_reversible():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(value, size, b"key", "test") for value in range(size)) == list(range(size))
    even = [value for value in range(500) if value % 2 == 0]
    assert sorted(permute(value, 500, b"key", "test", lambda x: x % 2 == 0) for value in even) == even
