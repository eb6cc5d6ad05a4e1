"""Quality rules on repetition within a document, from a suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.hashing import SEPARATOR, PolynomialHash, text_blocks, word_ranges
from tradeflow.llm.suffixes import common_prefixes, covered, suffix_array

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
BLANKS = b" \t\n\v\f\r"
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def repeated_lengths(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each word, the longest run of words from it on that also starts elsewhere in its text.

    `words` are word hashes of texts one after the other; `before` has the number of words
    before each text. The longest common prefix with either neighbour in suffix order is it.
    """
    sizes = np.diff(before)
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, ids = np.unique(words, return_inverse=True)
    ends = np.repeat(before[1:], sizes)
    order, levels = suffix_array(text * (len(words) + 1) + ids, 1, ends)
    shared = common_prefixes(order, levels, ends)
    longest = np.zeros(len(words), np.int64)
    longest[order] = np.maximum(shared, np.append(shared[1:], 0))
    return longest


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measures(batches: Iterator[pa.RecordBatch], short: int, long: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            starts, ends, before = word_ranges(data, offsets)
            per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            per_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[before])
            longest = repeated_lengths(PolynomialHash(data).ranges(starts, ends), before) if len(starts) else np.zeros(0, np.int64)
            spans = lambda least: covered(np.flatnonzero(longest >= least), longest[longest >= least], len(longest))
            top = np.zeros(len(offsets) - 1, np.int64)
            np.maximum.at(top, np.repeat(np.arange(len(top)), np.diff(before)), longest)
            values = [
                np.diff(before),
                per_text(~SEPARATOR[data] & ((data & 0xC0) != 0x80)),
                per_text(SYMBOL[data]),
                np.array([duplicate_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64),
                per_word(spans(short)),
                per_word(spans(long)),
                top,
            ]
            ids = batch.column(0).slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(v, pa.int64()) for v in values)], ["id", *FIELDS])


def repetition_rules(
    docs: DataFrame, min_words: int = 10, window: int = 5, max_repeated: float = 0.2, passage: int = 10, max_passages: float = 0.15,
    max_longest: int = 50, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Measure each text's repetition and decide whether to keep it.

    Maximal repeated runs of words come from the common-prefix lengths of a suffix array per
    text; their spans are united. `base_failed`: fewer than `min_words` words, or more than
    `max_repeated` of them in repeats of `window` words or longer. Others are dropped when
    repeats of at least `passage` words cover more than `max_passages` of the text, or when
    one repeat is longer than `max_longest` words. A null or empty text has no words and fails.
    Returns one row per row of `docs`.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = narrow.mapInArrow(lambda batches: measures(batches, window, passage), "id long, " + ", ".join(f"{name} long" for name in FIELDS))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words") + 1e-9)
    passes = (F.col("n_long_repeat_words") <= max_passages * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return measured.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn("kept", ~failed & passes)
