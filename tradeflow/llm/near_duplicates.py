"""Near-duplicate documents: circulant MinHash, banding and exact verification.

Two permutations of one table of positions make the whole signature: the first scatters the
shingles, and the second, shifted by one place per coordinate, ranks them. The ranks of a
shingle under all shifts lie side by side in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.graphs import components
from tradeflow.llm.hashing import BASE, mix, shingle_sets

POSITIONS = 1 << 20
WIDTH = 252  # coordinates of a signature
MISSED = 1e-5  # share of pairs of the least similarity that may have no band in common
BLOCK = 256  # documents compared at once
COLUMNS = 4096  # shingles compared at once


@lru_cache(1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and a view whose row p holds the ranks of position p under all shifts."""
    random = np.random.Generator(np.random.PCG64(20_011))
    scatter = random.permutation(POSITIONS).astype(np.uint32)
    ranks = random.permutation(POSITIONS).astype(np.uint32)
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: WIDTH - 1]]), WIDTH)


def band_rows(percent: int) -> int:
    """Coordinates per band: as many as still find pairs that are `percent` % alike."""
    return next((rows for rows in (7, 6, 4, 3, 2) if (1 - (percent / 100) ** rows) ** (WIDTH // rows) < MISSED), 1)


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of the signature of a set of shingle hashes."""
    scatter, shifted = permutations()
    places = scatter[(shingles % np.uint64(POSITIONS)).astype(np.int64)]
    signature = np.full(WIDTH, POSITIONS, np.uint32)
    for k in range(0, len(places), 2048):
        np.minimum(signature, shifted[places[k : k + 2048]].min(axis=0), out=signature)
    keys = np.arange(WIDTH // rows, dtype=np.uint64)
    for column in signature.reshape(-1, rows).astype(np.uint64).T:
        keys = mix(keys * BASE + column)
    return keys.view(np.int64)


def fingerprints(height: int):
    """For each (id, text): the number of shingles, a hash of the whole set, and the keys of bands of `height` coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 2000):
                rows = batch.slice(part, 2000)
                sizes, wholes, bands = [], [], []
                for shingles in shingle_sets(rows.column(1)):
                    sizes.append(len(shingles))
                    one, two = mix(shingles + BASE), mix(shingles ^ BASE)
                    wholes.append(np.array([one.sum(), two.sum()], np.uint64).tobytes() if len(shingles) else None)
                    bands.append(band_keys(shingles, height).tolist() if len(shingles) else [])
                arrays = [rows.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "n_shingles", "whole", "bands"])

    return run


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each (id, team, low, high, text): the text's shingle set instead of the text."""
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.slice(part, 500)
            sets = pa.array([s.tobytes() for s in shingle_sets(rows.column(4))], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:4], sets], ["id", "team", "low", "high", "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    sizes = [len(s) for s in sets]
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    order = np.argsort(column, kind="stable")
    order = order[shared[column[order]]]
    column, owner = (np.cumsum(shared) - 1)[column[order]], owner[order]
    counts = np.diag(np.array(sizes, np.float32))
    diagonal = counts.copy()
    counts[:] = 0
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        counts += has @ has.T
    np.fill_diagonal(counts, np.diag(diagonal))
    return counts


def block_links(percent: int):
    """Links between the documents that meet in a group, as one star per connected part."""

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets], np.int64)
        common = common_counts(sets).astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(ids))
        while True:
            lower = np.where(linked, label[None, :], len(ids)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[label[moved]], "b": ids[moved]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def compare(texts: DataFrame, seats: DataFrame, percent: int) -> DataFrame:
    """Links among the documents that have a seat (`id`, `team`, `low`, `high`) in the same group."""
    seated = texts.join(seats, "id").select("id", "team", "low", "high", "text")
    sets = seated.mapInArrow(shingle_rows, "id long, team long, low int, high int, shingles binary")
    return sets.groupBy("team", "low", "high").applyInArrow(block_links(percent), "a long, b long")


def blocks_for(rows: str) -> Column:
    return F.ceil(F.expr(rows) / BLOCK).cast("int")


def seat(blocks: str | Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def first_seats(shared: DataFrame, crowds: DataFrame) -> DataFrame:
    """A seat for every document of a crowd, at which it meets most of those that it resembles.

    A crowd that fits into a block is one group. In larger ones, documents with the same
    smallest band neighbour make a team, which is dealt into blocks that this neighbour joins too.
    `whole` tells whether the group is the whole crowd.
    """
    small = crowds.groupBy("crowd").agg((F.count("*") <= BLOCK).alias("whole"))
    leaders = shared.groupBy(F.col("node").alias("id")).agg(F.min("first").alias("leader"))
    teamed = crowds.join(small, "crowd").join(leaders, "id").select("id", "whole", F.when(F.col("whole"), F.col("crowd")).otherwise(F.col("leader")).alias("team"))
    teams = teamed.groupBy("team", "whole").agg(blocks_for("count(*)").alias("blocks"))
    return teamed.join(teams, ["team", "whole"]).select("id", "team", "whole", "blocks", seat(F.col("blocks")).alias("low"))


def last_seats(shared: DataFrame, seats: DataFrame, linked: DataFrame) -> DataFrame:
    """Seats at which all documents meet that share a band, but neither a group nor a component so far.

    Bands with such documents make crowds anew. A crowd's largest component need not be compared
    with itself, so its blocks meet only the blocks of the other documents.
    """
    placed = seats.where("not whole").join(linked, "id", "left").select(F.col("id").alias("node"), "team", "low", F.coalesce("component", "id").alias("part"))
    spread = lambda c: F.min(c) < F.max(c)
    bands = shared.join(placed, "node").groupBy("band").agg(((spread("team") | spread("low")) & spread("part")).alias("open")).where("open")
    again = shared.join(bands, "band", "left_semi")
    crowds = components(again.select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed("component", "team")
    parted = crowds.join(placed.select(F.col("node").alias("id"), "part"), "id")
    parts = parted.groupBy("team", "part").agg(F.count("*").alias("n"))
    teams = parts.groupBy("team").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), blocks_for("sum(n) - max(n)").alias("others"), blocks_for("max(n)").alias("blocks"))
    inside = F.col("part") == F.col("largest")
    own = F.when(inside, F.col("others") + seat(F.col("blocks"))).otherwise(seat(F.col("others")))
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("blocks")) - 1
    met = parted.join(teams, "team").select("id", "team", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other")).where("own <> other")
    return met.select("id", "team", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least `percent` % alike (Jaccard).

    Returns one row per row of `docs`: the id, `n_shingles`, `component_id` (the smallest id
    reachable over links, its own included) and `kept` (true for that smallest id). Words are
    lower-cased from A-Z; a text of fewer than five words is one shingle; a null, blank or
    empty text has none and links with nothing. Rows without an id link with nothing and are
    kept. Rows that repeat an id count as one document.

    Equal sets are collapsed first. Documents that share a band key with the key's first
    document form crowds, whose documents are compared on their full sets: first in groups of
    similar ones, then those that share a band and are still apart. So the work grows with a crowd's
    size where its documents are linked, and with its square only where they are alike but not enough.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = narrow.mapInArrow(fingerprints(band_rows(percent)), "id long, n_shingles long, whole binary, bands array<long>").checkpoint()

    known = marks.where("whole is not null and id is not null")
    classes = known.groupBy("whole").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = banded.join(first.select("band", "first"), "band").checkpoint()
    crowds = components(shared.select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed("component", "crowd")

    seats = first_seats(shared, crowds).checkpoint()
    led = seats.where("blocks > 1").select("team", "blocks").distinct().select(F.col("team").alias("id"), "team", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"))
    met = seats.select("id", "team", "low").union(led)
    texts = narrow.join(seats.select("id"), "id", "left_semi").checkpoint()  # those of crowds, often few
    links = compare(texts, met.withColumn("high", F.col("low")), percent)
    several = known.groupBy("id").agg((F.min("whole") < F.max("whole")).alias("several")).where("several")
    same_id = known.join(several, "id").join(classes, "whole").select(F.col("node").alias("a"), F.col("id").alias("b"))
    linked = components(links.union(same_id))
    if not seats.where("not whole").isEmpty():
        more = compare(texts, last_seats(shared, seats, linked), percent)
        linked = components(linked.select(F.col("component").alias("a"), F.col("id").alias("b")).union(more))

    linked = linked.withColumnRenamed("id", "node")
    merged = classes.select("whole", "node").join(linked, "node", "left").select("whole", F.coalesce("component", "node").alias("component"))
    found = marks.select("id", "n_shingles", "whole").join(merged, "whole", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
