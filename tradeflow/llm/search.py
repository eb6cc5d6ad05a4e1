"""Exact top-k search by inner product, with thresholds from global score histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = 1024  # vectors per block
BINS = 4096  # histogram bins per refinement


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (id, low, dim, vector) of one dimension into blocks of ROWS integer vectors."""
    for batch in batches:
        dims = batch.column(2).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            for part in range(0, len(rows), ROWS):
                block = rows.slice(part, ROWS)
                values = block.column(3).flatten().to_numpy().astype(np.int64)
                one = lambda x: pa.array([x.astype(np.int64).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([int(dim)], pa.int32()), one(block.column(0).to_numpy()), one(block.column(1).to_numpy()), one(values)], ["dim", "ids", "lows", "vectors"])


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in the fastest type that holds them."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def block_scores(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each pair of blocks: query ids, their thresholds, and the best k scores of each query with their ids."""
    for batch in batches:
        for dim, *columns in zip(*(c.to_pylist() for c in batch.columns)):
            queries, lows, q, ids, v = (np.frombuffer(c, np.int64) for c in columns)
            found = scores(q.reshape(-1, dim), v.reshape(-1, dim))
            found[queries[:, None] == ids[None, :]] = np.iinfo(np.int64).min  # not its own neighbour
            order = np.argsort(ids, kind="stable")
            found, ids = found[:, order], ids[order]
            if found.shape[1] > k:
                # All above the k-th score, and of those equal to it the smallest ids.
                least = np.partition(found, -k, axis=1)[:, -k][:, None]
                above = found > least
                room = k - above.sum(axis=1)[:, None]
                ties = found == least
                chosen = above | ties & (np.cumsum(ties, axis=1) <= room)
            else:
                chosen = np.ones(found.shape, bool)
            chosen &= found > np.iinfo(np.int64).min
            row, column = np.nonzero(chosen)
            yield queries[row], lows[row], found[row, column], ids[column]


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best neighbours of each query vector by integer inner product.

    Components become floor(scale * x). Queries are the rows for which the column condition
    `is_query` holds, and candidates are all other rows. Vectors that are null, empty, or hold a
    null or non-finite component take no part, and only vectors of equal length are compared.
    A query id that repeats asks once, with its smallest vector; a candidate that repeats is found as often.
    Returns `query_id`, `rank` (from 1), the neighbour's id and `score`; ties go to the smaller id.

    Each turn scores all pairs in blocks and counts scores in a histogram per query, which
    narrows where the query's k-th best score lies, until its value is known. A last turn
    returns what reaches it.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & sound)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), F.lit(0).cast("long").alias("low"), F.size(vector_col).alias("dim"), whole.alias("vector"))
    packed = "dim int, ids binary, lows binary, vectors binary"
    blocks = rows.select("id", "low", "dim", "vector").mapInArrow(pack, packed).checkpoint()
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = blocks.select("dim", F.pmod(F.xxhash64("ids"), F.lit(slots)).alias("slot"), F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))

    asked_once = F.min(F.struct("dim", "vector")).alias("query")
    queries = rows.where("asks").groupBy("id").agg(asked_once).select("id", "query.*").checkpoint()
    largest = rows.agg(F.max(F.col("dim") * F.pow(F.array_max(F.transform("vector", F.abs)).cast("double"), 2.0))).first()[0]
    bound = int(largest or 0) + 1

    def pairs(lows: DataFrame) -> DataFrame:
        asked = queries.join(lows, "id").select("id", "low", "dim", "vector").mapInArrow(pack, packed)
        spread = asked.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
        return spread.join(candidates, ["dim", "slot"]).select("dim", "ids", "lows", "vectors", "c_ids", "c_vectors")

    lows = queries.select("id", F.lit(-bound).cast("long").alias("low"))
    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)

        def count(batches, width=width):
            for query, low, score, _ in block_scores(batches, k):
                bins = np.clip((score - low) // width, -1, BINS)
                found, times = np.unique(np.stack([query, bins], axis=1), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(times.astype(np.int64))], ["id", "bin", "n"])

        histogram = pairs(lows).mapInArrow(count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        kth = histogram.withColumn("reached", reached).where(F.col("reached") >= k).groupBy("id").agg(F.max("bin").alias("bin"))
        step = F.coalesce(F.greatest("bin", F.lit(0)), F.lit(0)) * width
        lows = lows.join(kth, "id", "left").select("id", (F.col("low") + step).alias("low")).checkpoint()

    def reach(batches):
        for query, low, score, other in block_scores(batches, k):
            keep = score >= low
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (query, other, score)], ["query_id", "id", "score"])

    best = pairs(lows).mapInArrow(reach, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
