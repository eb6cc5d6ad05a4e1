"""License detection by ordered signature rules, in DataFrame operations only.

Every license below gives four rules: its SPDX tag, its address, a grant ("licensed under
...") and a bare mention, in falling priority; more rules know the wording of common license
texts and short names such as GPLv3. A rule's regular expression runs only on texts
that hold its keyword. Where detections overlap, one that lies inside another of at least its
priority is dropped: "general public license" inside "lesser general public license" is no GPL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# label | keyword | name | SPDX identifiers | address
LICENSES = """
mit| licen|(?:the )?(?:mit|expat|x11) licen[cs]e|mit(?:-0)?|opensource\\.org/licenses?/mit
apache|apache|(?:the )?apache (?:software )?licen[cs]e(?:,? ?(?:version|v\\.?)? ?[12]\\.[01])?|apache-[12]\\.[01]|apache\\.org/licenses?
lgpl|general public|(?:the )?(?:gnu )?(?:lesser|library) general public licen[cs]e|lgpl-[23]\\.[01][a-z+-]*|gnu\\.org/licenses?/(?:old-licenses/)?lgpl
agpl|affero|(?:the )?(?:gnu )?affero general public licen[cs]e|agpl-[13]\\.0[a-z+-]*|gnu\\.org/licenses?/agpl
gpl|general public|(?:the )?(?:gnu )?general public licen[cs]e|gpl-[123]\\.0[a-z+-]*|gnu\\.org/licenses?/(?:old-licenses/)?gpl
gfdl|free documentation|(?:the )?(?:gnu )?free documentation licen[cs]e|gfdl-1\\.[123][a-z+-]*|gnu\\.org/licenses?/fdl
bsd-3-clause|bsd|(?:the )?(?:3-clause|three-clause|new|modified|revised) bsd licen[cs]e|bsd-3-clause[a-z-]*|opensource\\.org/licenses?/bsd-3-clause
bsd-2-clause|bsd|(?:the )?(?:2-clause|two-clause|simplified|freebsd) bsd licen[cs]e|bsd-2-clause[a-z-]*|opensource\\.org/licenses?/bsd-2-clause
bsd|bsd|(?:the )?bsd(?:-style)? licen[cs]e|(?:bsd-[14]-clause[a-z-]*|0bsd)|opensource\\.org/licenses?/bsd-license
mpl|mozilla|(?:the )?mozilla public licen[cs]e|mpl-[12]\\.[01][a-z-]*|mozilla\\.org/(?:[a-z-]+/)?mpl
epl|eclipse|(?:the )?eclipse public licen[cs]e|epl-[12]\\.0|eclipse\\.org/legal/epl
edl|eclipse|(?:the )?eclipse distribution licen[cs]e|edl-1\\.0|eclipse\\.org/org/documents/edl
cddl|common development|(?:the )?common development and distribution licen[cs]e|cddl-1\\.[01]|opensource\\.org/licenses?/cddl
cpl|common public|(?:the )?common public licen[cs]e|cpl-1\\.0|opensource\\.org/licenses?/cpl
isc|isc|(?:the )?isc licen[cs]e|isc|opensource\\.org/licenses?/isc
zlib|zlib|(?:the )?zlib(?:/libpng)? licen[cs]e|zlib|zlib\\.net/zlib_license
libpng|libpng|(?:the )?libpng licen[cs]e|libpng(?:-2\\.0)?|libpng\\.org/pub/png/src/libpng-license
boost|boost|(?:the )?boost software licen[cs]e|bsl-1\\.0|boost\\.org/license
artistic|artistic|(?:the )?artistic licen[cs]e|artistic-[12]\\.0[a-z0-9-]*|perlfoundation\\.org/artistic
python| licen|(?:the )?(?:python software foundation|psf|python) licen[cs]e|(?:psf|python)-2\\.0|python\\.org/psf/license
php|php|(?:the )?php licen[cs]e|php-3\\.0?1?|php\\.net/license
ruby|ruby|(?:the )?ruby licen[cs]e|ruby|ruby-lang\\.org/[a-z/]*license
openssl|openssl|(?:the )?openssl licen[cs]e|openssl|openssl\\.org/source/license
postgresql|postgresql|(?:the )?postgresql licen[cs]e|postgresql|postgresql\\.org/about/licen[cs]e
ncsa|ncsa|(?:the )?(?:university of illinois/)?ncsa (?:open source )?licen[cs]e|ncsa|otm\\.illinois\\.edu/[a-z_]*
unlicense|unlicense|(?:the )?unlicense|unlicense|unlicense\\.org
wtfpl|what the|(?:the )?do what the f[a-z*]+ you want to public licen[cs]e|wtfpl|wtfpl\\.net
cc0|cc0|(?:creative commons )?cc0(?: 1\\.0)?(?: universal)?|cc0-1\\.0|creativecommons\\.org/publicdomain/zero
cc-by-nc-sa|nc-sa|(?:creative commons )?cc[ -]by-nc-sa(?: [1-4]\\.[05])?|cc-by-nc-sa-[1-4]\\.[05]|creativecommons\\.org/licenses?/by-nc-sa
cc-by-nc-nd|nc-nd|(?:creative commons )?cc[ -]by-nc-nd(?: [1-4]\\.[05])?|cc-by-nc-nd-[1-4]\\.[05]|creativecommons\\.org/licenses?/by-nc-nd
cc-by-nc|by-nc|(?:creative commons )?cc[ -]by-nc(?: [1-4]\\.[05])?|cc-by-nc-[1-4]\\.[05]|creativecommons\\.org/licenses?/by-nc
cc-by-nd|by-nd|(?:creative commons )?cc[ -]by-nd(?: [1-4]\\.[05])?|cc-by-nd-[1-4]\\.[05]|creativecommons\\.org/licenses?/by-nd
cc-by-sa|by-sa|(?:creative commons )?cc[ -]by-sa(?: [1-4]\\.[05])?|cc-by-sa-[1-4]\\.[05]|creativecommons\\.org/licenses?/by-sa
cc-by|by|(?:creative commons )?cc[ -]by(?: [1-4]\\.[05])?|cc-by-[1-4]\\.[05]|creativecommons\\.org/licenses?/by
cc-other|creative commons|(?:a |the )?creative commons licen[cs]e|cc-[a-z0-9.-]+|creativecommons\\.org/licenses?
odbl|open database|(?:the )?open database licen[cs]e|odbl-1\\.0|opendatacommons\\.org/licenses?/odbl
odc-by|open data commons|(?:the )?open data commons attribution licen[cs]e|odc-by-1\\.0|opendatacommons\\.org/licenses?/by
pddl|public domain dedication|(?:the )?public domain dedication and licen[cs]e|pddl-1\\.0|opendatacommons\\.org/licenses?/pddl
ofl|open font|(?:the )?(?:sil )?open font licen[cs]e|ofl-1\\.[01][a-z-]*|scripts\\.sil\\.org/ofl
eupl|european union|(?:the )?european union public licen[cs]e|eupl-1\\.[012]|joinup\\.ec\\.europa\\.eu/[a-z/]*eupl
ms-pl|microsoft public|(?:the )?microsoft public licen[cs]e|ms-pl|opensource\\.org/licenses?/ms-pl
ms-rl|microsoft reciprocal|(?:the )?microsoft reciprocal licen[cs]e|ms-rl|opensource\\.org/licenses?/ms-rl
upl|universal permissive|(?:the )?universal permissive licen[cs]e|upl-1\\.0|opensource\\.org/licenses?/upl
afl|academic free|(?:the )?academic free licen[cs]e|afl-[123]\\.[012]|opensource\\.org/licenses?/afl
osl|open software|(?:the )?open software licen[cs]e|osl-[123]\\.[01]|opensource\\.org/licenses?/osl
qpl|q public|(?:the )?q public licen[cs]e|qpl-1\\.0|opensource\\.org/licenses?/qpl
sleepycat|sleepycat|(?:the )?sleepycat licen[cs]e|sleepycat|opensource\\.org/licenses?/sleepycat
sspl|server side|(?:the )?server side public licen[cs]e|sspl-1\\.0|mongodb\\.com/licensing/server-side
busl|business source|(?:the )?business source licen[cs]e|busl-1\\.1|mariadb\\.com/bsl
elastic|elastic|(?:the )?elastic licen[cs]e|elastic-2\\.0|elastic\\.co/licensing/elastic-license
mulan|mulan|(?:the )?mulan (?:permissive software|public) licen[cs]e|mulanpsl-[12]\\.0|license\\.coscl\\.org\\.cn
openrail|rail|(?:the )?(?:bigscience |creativeml )?open ?rail(?:-m|\\+\\+-m)? licen[cs]e|openrail[a-z+-]*|bigscience\\.huggingface\\.co/blog/[a-z-]*rail
""".strip()

# label | keyword | sentence of the license's own text
WORDINGS = """
mit|hereby granted|permission is hereby granted, free of charge, to any person obtaining a copy of this software
boost|hereby granted|permission is hereby granted, free of charge, to any person or organi[sz]ation obtaining a copy of the software
isc|hereby granted|permission to use, copy, modify,? (?:and/or|and) distribute this software for any purpose with or without fee is hereby granted
bsd|redistribution and use|redistribution and use in source and binary forms, with or without modification, are permitted
gpl|free software|(?:is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu general public license|everyone is permitted to copy and distribute verbatim copies of this license document)
lgpl|free software|is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu (?:lesser|library) general public license
agpl|free software|is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu affero general public license
zlib|warranty|this software is provided 'as-is', without any express or implied warranty
unlicense|unencumbered|this is free and unencumbered software released into the public domain
apache|apache|you may not use this file except in compliance with the license. you may obtain a copy of the license at https?://www.apache.org
mpl|mozilla|this source code form is subject to the terms of the mozilla public license
""".strip()

# label | keyword | short names that need no other word
SHORT_NAMES = r"""
gpl|gpl|(?:gnu )?gpl(?:[ -]?v(?:ersion )?\.? ?[123](?:\.0)?\+?|-[123]\.0(?:-only|-or-later|\+)?|-?[123])
lgpl|lgpl|(?:gnu )?lgpl(?:[ -]?v(?:ersion )?\.? ?[23](?:\.[01])?\+?|-[23]\.[01](?:-only|-or-later|\+)?|-?[23])
agpl|agpl|(?:gnu )?agpl(?:[ -]?v(?:ersion )?\.? ?[13](?:\.0)?\+?|-[13]\.0(?:-only|-or-later|\+)?|-?3)
mpl|mpl|mpl[ -]?(?:v(?:ersion )?)?[12]\.[01]
apache|apache|apache[ -]?(?:v(?:ersion )?)?2\.0
bsd-3-clause|bsd|(?:bsd[ -]3[ -]clause|3[ -]clause bsd)
bsd-2-clause|bsd|(?:bsd[ -]2[ -]clause|2[ -]clause bsd)
mit|mit|mit[ -]licen[cs]ed
apache|apache|apache[ -]licen[cs]ed
bsd|bsd|bsd[ -]licen[cs]ed
gpl|gpl|gpl(?:'d|[ -]licen[cs]ed)
""".strip()

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
VERSION = r"(?:[_-](?:public[_-])?licen[cs]e)?(?:[_-]?v?[0-9]+(?:[._-][0-9]+)*(?:-standalone)?)?"  # may end an address
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules as (label, keyword, pattern, priority), strongest first."""
    rules = []
    for line in LICENSES.splitlines():
        label, keyword, name, spdx, address = _fields(line)
        rules += [
            (label, "spdx-license-identifier", rf"spdx-license-identifier:\s*\(?{spdx}(?![\w.-])", 100),
            (label, _host(address), rf"(?:https?://)?(?:www\.)?{address}{VERSION}(?![\w-])", 90),
            (label, keyword, rf"(?:licensed|released|distributed|available|published|provided)\s+(?:under|by)\s+(?:the\s+terms\s+of\s+)?{name}(?![\w-])", 80),
            (label, keyword, rf"(?<![\w-]){name}(?![\w-])", 60),
        ]
    for line in WORDINGS.splitlines():
        label, keyword, sentence = _fields(line)
        # Lines of a license text may be broken anywhere and begin with a comment sign.
        rules.append((label, keyword, sentence.replace(" ", r"[\s*#/]+"), 95))
    for line in SHORT_NAMES.splitlines():
        label, keyword, name = _fields(line)
        rules.append((label, keyword, rf"(?<![\w-]){name}(?![\w-])", 60))
    return sorted(rules, key=lambda rule: -rule[3])


def hint() -> str:
    """A pattern found in every text that any rule matches: the word license, a name without it, or the host of an address."""
    names, hosts = {"licen[cs]e"}, set()
    for line in LICENSES.splitlines():
        _, _, name, _, address = _fields(line)
        if "licen[cs]e" not in name:
            names.add(re.sub(r"\(\?:[^()]*\)\?", "", name))
        hosts.add(_host(address))
    names |= {_fields(line)[1].replace(" ", r"[\s*#/]+") for line in [*WORDINGS.splitlines(), *SHORT_NAMES.splitlines()]} - {"apache", "mozilla", "mit"}
    names |= {r"apache[ -]?v?(?:ersion )?2"}
    ends = {host.rpartition(".")[2] for host in hosts}
    # Hosts are looked up backwards from their last dot, as few characters are dots.
    return rf"(?i){'|'.join(sorted(names))}|\.(?:{'|'.join(sorted(ends))})(?<={'|'.join(re.escape(host) for host in sorted(hosts))})"


def _host(address: str) -> str:
    return address.partition("/")[0].replace("\\", "")


def _fields(line: str) -> list[str]:
    """The fields of a line; a bar inside brackets belongs to its pattern."""
    fields, depth, start = [], 0, 0
    for k, c in enumerate(line):
        depth += (c == "(") - (c == ")")
        if c == "|" and depth == 0:
            fields.append(line[start:k])
            start = k + 1
    return [*fields, line[start:]]


def _matches(text: Column, rule: Column) -> Column:
    """Matches of a rule in their order: array of (rule, label, priority, place, gap to the match before, length)."""
    # Arrays are zipped, not looked up inside the function, which would compute them anew for every match.
    sizes = F.zip_with(
        F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.split(text, rule["pattern"], -1),
        lambda match, before: F.struct(F.length(before).alias("gap"), F.length(match).alias("length")))
    return F.transform(sizes, lambda size, k: F.struct(
        rule["number"].alias("rule"), rule["label"].alias("label"), rule["priority"].alias("priority"), k.alias("place"), size["gap"].alias("gap"), size["length"].alias("length")))


def detect(texts: DataFrame) -> DataFrame:
    """What the rules find in each distinct text, from rows (key, text) with A-Z in lower case: (key, detections).

    Matches become rows: running sums give their places, and running maxima of their ends tell which
    lie inside others, so the work grows with the number of matches and not with its square.
    """
    rules = signature_rules()
    names = ("number", "label", "keyword", "pattern", "priority")
    table = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, (number, *rule)))) for number, rule in enumerate(rules)))
    gated = F.filter(table, lambda rule: F.contains(F.col("text"), rule["keyword"]))
    matches = F.flatten(F.transform(gated, lambda rule: _matches(F.col("text"), rule)))
    rows = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "key", F.inline(matches)).where("length is not null")
    up_to = Window.partitionBy("row", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(up_to).cast("int")
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    in_text = Window.partitionBy("row").orderBy("start")
    earlier, so_far = in_text.rangeBetween(Window.unboundedPreceding, -1), in_text.rangeBetween(Window.unboundedPreceding, 0)
    inside = F.lit(False)
    for priority in sorted({rule[3] for rule in rules}):
        strong = F.when(F.col("priority") >= priority, F.col("end"))
        held = F.coalesce(F.max(strong).over(earlier) >= F.col("end"), F.lit(False)) | (F.max(strong).over(so_far) > F.col("end"))
        inside = inside | ((F.col("priority") == priority) & held)
    kept = placed.withColumn("inside", inside).where("not inside")
    found = kept.groupBy("row", "key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "label", "priority"))).alias("detections"))
    return found.groupBy("key").agg(F.first("detections").alias("detections"))


def _phrase_places(words: Column) -> Column:
    """Places of the base phrases in a word array: array of (label, start)."""
    longest = max(len(phrase.split()) for phrase in BASE)
    none = F.lit(None).cast("string")
    # Each word beside those before it.
    runs = F.arrays_zip(*[F.concat(F.array(*[none] * n), words).alias(f"back{n}") if n else words.alias("back0") for n in range(longest)])

    def place(run: Column, k: Column) -> Column:
        choice = F.when(F.lit(False), F.lit(None))
        for phrase, label in BASE.items():
            match = F.lit(True)
            for n, word in enumerate(reversed(phrase.split())):
                match = match & (run[f"back{n}"] == word)
            choice = choice.when(match, F.struct(F.lit(label).alias("label"), (k - len(phrase.split()) + 1).cast("long").alias("start")))
        return choice

    return F.filter(F.transform(runs, place), lambda found: found.isNotNull())


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases and notices in every text.

    Returns one row per row of `docs`: the id, `n_words`, `n_base` (places of the phrases in
    BASE, whose words stand next to each other), `first_word` and `last_word` (smallest and
    largest start of those, from 0), `base_labels`, `labels` (those and the rules' own),
    `detections` (label, priority and span of what the rules found) and `score`: the highest
    priority found, from 0 to 1. Letters A-Z count as lower case. A null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    small = F.translate(text, CAPITALS, SMALL)
    key = F.struct(F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("crc")).alias("key")
    rows = docs.select(F.col(id_col).alias("id"), key, F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(small.contains("license"), small).alias("text"))
    rows = rows.withColumn("places", F.when(F.col("text").isNotNull(), _phrase_places(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))).drop("text")
    rows = rows.join(detect(docs.where(text.rlike(hint())).select(key, small.alias("text"))), "key", "left")
    labels = lambda name: F.coalesce(F.transform(name, lambda x: x["label"]), F.array().cast("array<string>"))
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    strongest = F.greatest(F.when(F.size("places") > 0, 60), F.array_max(F.transform("detections", lambda x: x["priority"])))
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.greatest(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["start"])).alias("first_word"), F.array_max(F.transform("places", lambda x: x["start"])).alias("last_word"),
        joined(labels("places")).alias("base_labels"), joined(F.concat(labels("places"), labels("detections"))).alias("labels"),
        "detections", F.coalesce(strongest / 100.0, F.lit(0.0)).alias("score"),
    )
