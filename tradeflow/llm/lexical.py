"""Ranked lexical search: sketches of term weights bound every document's score, and exact scoring follows the bounds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.hashing import LOWER, PolynomialHash, text_blocks, word_ranges

WIDTH = 2048  # coordinates of a sketch
ROWS = 512  # documents that are bounded together
STEP = 16  # documents scored exactly before the threshold is looked at again
BATCH_TERMS = 20_000  # terms of the queries that one pass over the documents answers

# All ASCII characters but letters and digits separate terms.
BREAKS = np.zeros(256, bool)
BREAKS[:128] = [not chr(byte).isalnum() for byte in range(128)]


def term_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: index of its first text, terms of each text with repeats, and all distinct (text, term, times)."""
    for first, data, offsets in text_blocks(texts):
        starts, ends, before = word_ranges(data, offsets, BREAKS)
        terms = PolynomialHash(LOWER[data]).ranges(starts, ends)
        lengths = np.diff(before)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        new = np.ones(len(terms), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
        at = np.flatnonzero(new)
        yield first, lengths, rows[at], terms[at], np.diff(np.append(at, len(terms)))


class Queries(NamedTuple):
    """A batch of queries: their ids, all their terms in order, and for each query the places of its terms."""

    ids: np.ndarray
    terms: np.ndarray
    places: list[np.ndarray]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `terms` occur in a query, and their places."""
        place = np.searchsorted(self.terms, terms)
        place[place == len(self.terms)] = 0
        known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return known, place[known]


def query_batches(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in batches of about BATCH_TERMS terms; the driver holds one batch at a time."""

    def batch(ids: list, terms: list[np.ndarray]) -> Queries:
        known = np.unique(np.concatenate(terms)) if terms else np.zeros(0, np.uint64)
        return Queries(np.array(ids, np.int64), known, [np.searchsorted(known, t) for t in terms])

    ids, terms = [], []
    once = queries.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(text_col).alias("text"))
    for row in once.toLocalIterator():
        found = [t for _, _, _, t, _ in term_blocks(pa.array([row["text"]], pa.string()))][0]
        if ids and sum(map(len, terms)) + len(found) > BATCH_TERMS:
            yield batch(ids, terms)
            ids, terms = [], []
        ids.append(row[id_col])
        terms.append(found)
    if ids:
        yield batch(ids, terms)


def count_terms(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count documents with a term (place -2), their terms (-1), and the documents that hold each query term (its place)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in term_blocks(batch.column(1)):
                found[:2] += np.count_nonzero(lengths), lengths.sum()
                found[2:] += np.bincount(queries.find(terms)[1], minlength=len(queries.terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found)) - 2), pa.array(found)], ["place", "n"])

    return count


def impact(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs so many times in a document adds to the score, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class Best:
    """The k best documents found so far for every query; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries)  # a document below this can't be among the best

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids[scores > 0]), np.append(self.scores[query], scores[scores > 0])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def search_partition(queries: Queries, weights: np.ndarray, documents: int, total: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the k best documents of a partition for every query, as (query, id, score).

    A document's sketch keeps, for each coordinate, the greatest impact of the terms hashed to it.
    One product with the queries' weights then bounds all scores from above. For each query,
    documents are scored exactly from the highest bound down, until the k-th best score found
    in this partition is above the next bound.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k)
        asked = np.zeros((WIDTH, len(queries.ids)), np.float32)
        coordinates = (queries.terms % np.uint64(WIDTH)).astype(np.int64)
        for query, places in enumerate(queries.places):
            np.add.at(asked[:, query], coordinates[places], weights[places])
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            for first, lengths, rows, terms, times in term_blocks(batch.column(1)):
                damping = 100 - 90 + 90 * lengths * documents // total
                impacts = impact(times, damping[rows])
                for low in range(0, len(lengths), ROWS):
                    part = slice(*np.searchsorted(rows, (low, low + ROWS)))
                    ids = all_ids[first + low : first + min(low + ROWS, len(lengths))]
                    rank_block(best, queries, weights, asked, ids, rows[part] - low, terms[part], impacts[part])
        found = [len(ids) for ids in best.ids]
        columns = [np.repeat(queries.ids, found), np.concatenate(best.ids), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return search


def rank_block(best: Best, queries: Queries, weights: np.ndarray, asked: np.ndarray, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
    """Add a block of documents to the best ones."""
    sketch = np.zeros(len(ids) * WIDTH, np.float32)
    np.maximum.at(sketch, rows * WIDTH + (terms % np.uint64(WIDTH)).astype(np.int64), impacts.astype(np.float32))
    # Single precision rounds a sum by less than the added share.
    bounds = (sketch.reshape(-1, WIDTH) @ asked) * np.float32(1.0005)
    near = bounds >= best.least
    wanted = np.flatnonzero(near.any(axis=1))
    if not len(wanted):
        return
    # Exact impacts of the query terms, for documents that some query may want.
    line = np.full(len(ids), -1)
    line[wanted] = np.arange(len(wanted))
    known, places = queries.find(terms)
    kept = line[rows[known]] >= 0
    exact = np.zeros((len(wanted), len(queries.terms)), np.int32)
    exact[line[rows[known]][kept], places[kept]] = impacts[known][kept]
    for query in np.flatnonzero(near.any(axis=0)):
        rows_near = np.flatnonzero(near[:, query])
        rows_near = rows_near[np.argsort(-bounds[rows_near, query], kind="stable")]
        own = queries.places[query]
        for start in range(0, len(rows_near), STEP):
            some = rows_near[start : start + STEP]
            if bounds[some[0], query] < best.least[query]:
                break
            best.add(query, ids[some], exact[np.ix_(line[some], own)].astype(np.int64) @ weights[own])


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The k best documents for each query text, by summed term weights with saturating term counts.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased from A-Z. Rare terms
    weigh more, repeats add less and less, and long documents are damped. Returns the query's id,
    `rank` (from 1), the document's id and `score` (above 0); equal scores go by id. Both ids are integers.
    A document without an id counts in the statistics but can't be found; a query without an id
    asks nothing, and one whose id repeats asks once, with its smallest text. Null and empty texts have no terms.

    Two passes over the documents answer a batch of queries: one counts documents per query term,
    one searches. Each task returns at most k documents per query.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    names = f"{query_id_col} long, rank int, {id_col} long, score long"
    result = docs.sparkSession.createDataFrame([], names)
    for batch in query_batches(queries, query_id_col, query_text_col):
        counts = np.zeros(len(batch.terms) + 2, np.int64)
        for place, n in texts.mapInArrow(count_terms(batch), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            counts[place + 2] = n
        documents, total, holding = int(counts[0]), int(counts[1]), counts[2:]
        if not documents:
            continue
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        found = texts.where("id is not null").mapInArrow(search_partition(batch, weights, documents, total, k), "query long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
        result = result.union(ranked.select("query", "rank", "id", "score"))
    return result
