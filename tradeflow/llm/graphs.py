"""Connected components of link tables, by folding bounded parts and contracting between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDED = 1_000_000  # links that one task folds


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id in the links of this partition with the smallest id it is connected to there."""
    links = [np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches if len(batch)]
    if not links:
        return
    ids, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], ["id", "node"])


def components(links: DataFrame) -> DataFrame:
    """Give every id that occurs in `links` (columns `a`, `b`) its component's smallest id.

    Links are dealt into parts of bounded size, and each part is folded into stars by one task.
    While there are several parts, every node then joins the neighbour that comes first in an
    order drawn anew, and the links between the joined nodes go into the next turn; a constant
    share of the nodes goes each turn. Returns `id` and `component`.
    """
    links = links.where("a <> b").select("a", "b").checkpoint()
    members = None
    turn = 0
    while True:
        parts = -(-links.count() // FOLDED)
        folded = links.repartition(max(1, parts)).mapInArrow(fold, "id long, node long")
        if parts > 1:
            stars = folded.where("id <> node").distinct().checkpoint()
            order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("o"), F.col(c).alias("to"))
            both = stars.toDF("id", "other").union(stars.select("node", "id"))
            folded = both.groupBy("id").agg(F.least(F.min(order("other")), F.first(order("id")))["to"].alias("node")).checkpoint()
            to = lambda end: folded.toDF(end, f"{end}_to")
            joined = stars.toDF("a", "b").join(to("a"), "a").join(to("b"), "b").where("a_to <> b_to")
            links = joined.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct().checkpoint()
        if members is None:
            members = folded
        else:
            members = members.join(folded.toDF("node", "to"), "node", "left").select("id", F.coalesce("to", "node").alias("node"))
        members = members.checkpoint()
        if parts <= 1:
            break
        turn += 1
    if turn == 0:
        return members.withColumnRenamed("node", "component")
    smallest = members.groupBy("node").agg(F.min("id").alias("component"))
    return members.join(smallest, "node").select("id", "component")
