"""Exact removal of repeated passages across documents, by suffix arrays of the contested text.

Every string of `LEAST` bytes holds an anchor: its 24-byte gram with the smallest hash. Equal
strings have equal anchors, so a text is cut into stretches whose strings share one anchor,
and only stretches with the same anchor can hold equal strings. Stretches that are equal as a
whole are settled by their first occurrence. The others, where a repeat begins or ends, meet in
an enhanced suffix array, whose common-prefix intervals give the maximal repeats. Where one
anchor has too many of them for one task, the earliest place of each string is found by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.hashing import PolynomialHash, mix, text_blocks
from tradeflow.llm.suffixes import common_prefixes, covered, suffix_array

LEAST = 100
GRAM = 24
CHUNK = 3 << 20  # bytes of contested text per suffix array
STRETCH = "anchor long, whole long, id long, start int, strings int, settled boolean"
NAMES = ["anchor", "whole", "id", "start", "strings", "settled"]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches: (anchor hash, hash of the stretch, text, first string, number of strings)."""
    size = len(data)
    if size < LEAST:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = PolynomialHash(data)
    at = np.arange(size - GRAM + 1)
    grams = hashes.ranges(at, at + GRAM)
    places = np.uint64(max(1, size - 1).bit_length())
    least = (grams >> places << places) | at.astype(np.uint64)
    width, target = 1, LEAST - GRAM + 1
    while width < target:  # the minimum of a window from those of two shorter ones
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(at[: len(least)] + LEAST <= offsets[1:][owner])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = (least[starts] & np.uint64((1 << int(places)) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[starts[1:]] != owner[starts[:-1]])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    begin, anchors = starts[first], anchors[first]
    whole = mix(hashes.ranges(begin, begin + counts + LEAST - 1) ^ mix((anchors - begin).astype(np.uint64) * np.uint64(1 << 20) + counts.astype(np.uint64)))
    text = owner[begin]
    return grams[anchors].view(np.int64), whole.view(np.int64), text, begin - offsets[:-1][text], counts


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of (id, text) rows. One that repeats an earlier one of its block is settled at once."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column(1)):
            anchor, whole, text, start, count = stretches(data, offsets)
            owner = ids[first + text] if len(text) else np.zeros(0, np.int64)
            order = np.lexsort((start, owner, whole, anchor))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]])
            anchor = np.where(again, mix(owner.astype(np.uint64)).view(np.int64), anchor)  # settled ones go anywhere
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(whole), pa.array(owner), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(again)], NAMES)


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by anchor, whole, id and start, keep those that repeat or are contested.

    All but the first of equal stretches are settled. First ones stay open if their anchor has
    another stretch; to know that, the last row of a batch waits for the next one.
    """
    held: pa.RecordBatch | None = None
    earlier = (None, None)  # anchor and whole of the last row that was judged

    def judge(rows: pa.RecordBatch, following: tuple | None) -> pa.RecordBatch:
        anchor, whole, settled = (rows.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 5))
        same_anchor, same_whole = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
        same_anchor[1:] = anchor[1:] == anchor[:-1]
        same_whole[1:] = same_anchor[1:] & (whole[1:] == whole[:-1])
        same_anchor[0] = anchor[0] == earlier[0]
        same_whole[0] = same_anchor[0] and whole[0] == earlier[1]
        next_anchor = np.append(same_anchor[1:], following is not None and anchor[-1] == following)
        removed = settled | same_whole
        keep = removed | same_anchor | next_anchor
        return pa.RecordBatch.from_arrays([*rows.columns[:5], pa.array(removed)], NAMES).filter(pa.array(keep))

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            yield judge(held, batch.column(0)[0].as_py())
            earlier = (held.column(0)[-1].as_py(), held.column(1)[-1].as_py())
        held = batch
    if held is not None:
        yield judge(held, None)


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (id, text, open stretches): each stretch with its bytes and the byte before it, if any."""
    for batch in batches:
        for part in range(0, len(batch), 200):
            out: dict[str, list] = {"anchor": [], "id": [], "start": [], "strings": [], "bytes": []}
            rows = batch.slice(part, 200)
            for i, text, spans in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                for span in spans:
                    begin = span["start"]
                    out["anchor"].append(span["anchor"])
                    out["id"].append(i)
                    out["start"].append(begin)
                    out["strings"].append(span["strings"])
                    out["bytes"].append(text[begin : begin + span["strings"] + LEAST - 1])
            yield pa.RecordBatch.from_arrays([pa.array(out["anchor"], pa.int64()), pa.array(out["id"], pa.int64()), pa.array(out["start"], pa.int32()), pa.array(out["strings"], pa.int32()), pa.array(out["bytes"], pa.binary())], list(out))


def maximal_repeats(order: np.ndarray, shared: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, list[int]]]:
    """Maximal repeats of at least `least` symbols: (length, all places where it starts).

    Scans the common-prefix lengths of a suffix array with a stack of open intervals. An
    interval is reported when its occurrences have different symbols to the left, so that no
    longer repeat holds them all; `left[p]` is the symbol before p, negative if there is none.
    """
    hits = shared >= least
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        places = order[a - 1 : b].tolist()
        lengths = [*shared[a:b].tolist(), 0]
        before = left[order[a - 1 : b]]
        changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))]).tolist()
        stack: list[tuple[int, int]] = []  # (length, first place) of the intervals that are open
        for k, length in enumerate(lengths):
            begin = k
            while stack and stack[-1][0] > length:
                size, begin = stack.pop()
                if changes[k] > changes[begin]:
                    yield size, places[begin : k + 1]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, begin))


def string_hashes(sizes: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of some stretches: (which stretch, place in it, hash)."""
    last = sizes - LEAST + 1
    owner = np.repeat(np.arange(len(texts)), last)
    place = np.arange(len(owner)) - (np.cumsum(last) - last)[owner]
    at = place + (np.cumsum(sizes) - sizes)[owner]
    return owner, place, PolynomialHash(np.frombuffer(b"".join(texts), np.uint8)).ranges(at, at + LEAST)


def hold_repeats(sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Stretches with a string whose hash occurs again among them; no other can hold a repeat."""
    owner, _, hashes = string_hashes(sizes, texts)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(texts), bool)
    found[owner[order[1:][same]]] = True
    found[owner[order[:-1][same]]] = True
    return found


def crowded_anchors(most: int):
    """From (anchor, strings) of open stretches sorted by anchor: anchors with more than `most` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the last anchor, which may go on
        for batch in batches:
            anchors = np.concatenate([anchor, batch.column(0).to_numpy()])
            sizes = np.concatenate([size, batch.column(1).to_numpy().astype(np.int64) + LEAST])
            if len(anchors):
                first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                anchors, sizes = anchors[first], np.add.reduceat(sizes, first)
                yield pa.RecordBatch.from_arrays([pa.array(anchors[:-1][sizes[:-1] > most])], ["anchor"])
                anchor, size = anchors[-1:], sizes[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(anchor[size > most])], ["anchor"])

    return run


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (id, text, open stretches): every string of the stretches, by its anchor and hash."""
    for batch in cut_stretches(batches):
        for part in range(0, len(batch), 5000):
            rows = batch.slice(part, 5000)
            anchors, ids, starts = (rows.column(k).to_numpy() for k in range(3))
            texts = rows.column(4).to_pylist()
            owner, place, hashes = string_hashes(np.array([len(t) for t in texts]), texts)
            columns = [anchors[owner], hashes.view(np.int64), ids[owner], (starts[owner] + place).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "string", "id", "start"])


def resolve(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, strings: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """Strings of open stretches that start earlier elsewhere, as runs (id, start, strings)."""
    held = hold_repeats(np.array([len(t) for t in texts]), texts)
    ids, starts = ids[held], starts[held]
    texts = [t for t, keep in zip(texts, held) if keep]
    if not texts:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["id", "start", "strings"])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    total = int(bounds[-1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    ends = bounds[1:][owner]
    words = np.zeros(total, np.uint64)
    for k in range(8):
        inside = np.arange(total) + k < ends
        words |= np.where(inside, data[k : total + k], 0).astype(np.uint64) << np.uint64(56 - 8 * k)
    order, levels = suffix_array(words, 8, ends)
    shared = common_prefixes(order, levels, ends)
    a, b = order[:-1], order[1:]
    for _ in range(7):  # the rest of the last word
        at = shared[1:]
        fits = (a + at < ends[a]) & (b + at < ends[b])
        grow = fits & (data[np.where(fits, a + at, 0)] == data[np.where(fits, b + at, 0)]) & (at % 8 != 7)
        fresh = grow if _ == 0 else grow & last
        shared[1:] += fresh
        last = fresh
    left = np.concatenate([[-1], data[: total - 1].astype(np.int64)])
    left[bounds[:-1]] = -1
    offset = np.arange(total) - bounds[:-1][owner]
    rank = np.empty(total, np.int64)
    rank[np.lexsort((starts[owner] + offset, ids[owner]))] = np.arange(total)
    begins, lengths = [], []
    for length, places in maximal_repeats(order, shared, left, LEAST):
        where = np.array(places)
        again = where[rank[where] != rank[where].min()]
        begins.append(again)
        lengths.append(np.full(len(again), length - LEAST + 1))
    if not begins:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["id", "start", "strings"])
    found = covered(np.concatenate(begins), np.concatenate(lengths), total)
    first = found.copy()
    first[1:] &= ~found[:-1] | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(first)
    length = np.add.reduceat(found, runs) if len(runs) else runs
    which = owner[runs]
    return pa.RecordBatch.from_arrays([pa.array(ids[which]), pa.array((starts[which] + offset[runs]).astype(np.int32)), pa.array(length.astype(np.int32))], ["id", "start", "strings"])


def resolve_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve open stretches sorted by anchor, as many anchors at a time as fill a chunk."""
    rows: list[pa.RecordBatch] = []

    def settle(table: pa.Table) -> pa.RecordBatch:
        return resolve(*(table[k].to_numpy() for k in range(4)), table[4].to_pylist())

    size = 0
    for batch in batches:
        for part in range(0, len(batch), 5000):
            piece = batch.slice(part, 5000)
            rows.append(piece)
            size += int(np.sum(piece.column(3).to_numpy())) + LEAST * len(piece)
            if size >= CHUNK:
                table = pa.Table.from_batches(rows)
                anchors = table[0].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield settle(table.slice(0, cut))
                    rows = table.slice(cut).to_batches()
                    size = sum(int(np.sum(r.column(3).to_numpy())) + LEAST * len(r) for r in rows)
    if size:
        yield settle(pa.Table.from_batches(rows))


def apply_removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (id, text, spans of strings to remove): what was removed, and what is left."""
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    for batch in batches:
        for part in range(0, len(batch), 1000):
            rows = batch.slice(part, 1000)
            out: list[list] = [[], [], [], []]
            for text, spans in zip(rows.column(1).to_pylist(), rows.column(2)):
                text = text or b""
                kept, reached, removed, runs, last = [], 0, 0, 0, -1
                if spans.is_valid and len(spans.values):
                    pairs = sorted(zip(spans.values.field(0).to_pylist(), spans.values.field(1).to_pylist()))
                    for start, strings in pairs:
                        end = start + strings + LEAST - 1
                        if start > last:
                            runs += 1
                            kept.append(text[reached:start])
                        removed += max(0, end - max(start, reached))
                        reached = last = max(reached, end)
                kept.append(text[reached:])
                for column, value in zip(out, (len(text), removed, runs, b"".join(kept))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary())], names)


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CHUNK) -> DataFrame:
    """Remove every byte that lies in a string of 100 bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; strings are
    judged on the input and never cross documents. Returns one row per row of `docs`: the id,
    `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes) and `kept_bytes`, the rest of the
    text as UTF-8 bytes (a cut may fall inside a character). A null text counts as empty. Rows
    without an id are returned whole and not compared; rows that repeat an id share what is
    removed at a place. Open stretches with one anchor meet in one task up to `crowd` bytes;
    the strings of larger groups are spread over all tasks.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = narrow.where("id is not null")
    found = known.mapInArrow(find_stretches, STRETCH)
    dealt = found.repartition("anchor").sortWithinPartitions("anchor", "whole", "id", "start")
    judged = dealt.mapInArrow(compare_stretches, STRETCH).checkpoint()

    contested = judged.where("not settled").select("anchor", "id", "start", "strings")
    removed = judged.where("settled").select("id", "start", "strings")
    with_spans = lambda spans: known.join(spans.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("spans")), "id")

    # `judged` keeps each anchor's rows together, so its sizes need no shuffle.
    crowded = contested.select("anchor", "strings").mapInArrow(crowded_anchors(crowd), "anchor long").checkpoint()
    if not crowded.isEmpty():
        strings = with_spans(contested.join(F.broadcast(crowded), "anchor", "left_semi")).mapInArrow(hash_strings, "anchor long, string long, id long, start int")
        first = strings.groupBy("anchor", "string").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
        later = strings.join(first, ["anchor", "string"]).where(F.struct("id", "start") > F.col("first"))
        removed = removed.union(later.select("id", "start", F.lit(1).alias("strings")))
        contested = contested.join(F.broadcast(crowded), "anchor", "left_anti")

    cut = with_spans(contested).mapInArrow(cut_stretches, "anchor long, id long, start int, strings int, bytes binary")
    resolved = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(resolve_stretches, "id long, start int, strings int")
    removed = removed.union(resolved)
    removed = removed.groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    # `known` is joined by id here as above, so both joins read one shuffle of the texts.
    outcome = known.join(removed, "id", "left").select("id", "text", "spans")
    outcome = outcome.union(narrow.where("id is null").withColumn("spans", F.lit(None)))
    return outcome.mapInArrow(apply_removal, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary").withColumnRenamed("id", id_col)
