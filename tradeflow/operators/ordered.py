"""Ordered scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(x)`` sends every row of a key to one
task. Here the order column is cut into fixed-width chunks: the window runs
inside each (key, chunk), and only one summary row per chunk crosses chunk
borders. Tasks are bounded by the chunk width, not by the size of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _clustered(df: DataFrame, keys: list[str], order: str, width: int) -> DataFrame:
    """Rows with their chunk, clustered by (keys, chunk) with one explicit exchange.

    The window and the per-chunk summary both read this output; being the
    same exchange in both branches, Spark computes it once and reuses it
    instead of evaluating the input twice. Rows with a NULL key or order
    value are dropped here, so no filter is inferred into only one branch.
    """
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    chunked = df.where(present).withColumn("_chunk", _chunk(order, width)).where(F.col("_chunk").isNotNull())
    return chunked.repartition(*keys, "_chunk")


def previous_in_order(df: DataFrame, keys: list[str], order: str, width: int, carry: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` for each ``c`` in ``carry``: the value of the previous row
    of the same ``keys`` in ``order`` (a numeric column), NULL for the first row.
    Rows with a NULL key or order value are left out.

    ``width`` is the chunk width in units of ``order``; rows with equal order
    values are taken in an arbitrary but consistent order.
    """
    d = _clustered(df, keys, order, width)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = d.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    last = d.groupBy(*keys, "_chunk").agg(F.max_by(F.struct(*carry), F.col(order)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    last = last.select(*keys, "_chunk", F.lag("_last").over(wc).alias("_before"))
    d = d.join(last, [*keys, "_chunk"])
    out = d.select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out


def running_max_before(df: DataFrame, keys: list[str], order: str, width: int, value: str,
                       alias: str, inclusive: bool) -> DataFrame:
    """Adds ``alias``: the greatest ``value`` among rows of the same ``keys`` whose
    ``order`` is smaller (``inclusive=False``) or not greater (``inclusive=True``).

    NULL when no such row has a non-null value.
    """
    d = _clustered(df, keys, order, width)
    upper = 0 if inclusive else -1
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_in_chunk", F.max(value).over(w))
    summary = d.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.max("_chunk_max").over(wc).alias("_earlier"))
    d = d.join(summary, [*keys, "_chunk"])
    return d.select(*df.columns, F.greatest("_in_chunk", "_earlier").alias(alias))


def running_sums(df: DataFrame, keys: list[str], order: str, width: int, values: list[str]) -> DataFrame:
    """Adds ``total_<v>`` for each ``v`` in ``values``: its sum over the rows of the same ``keys``
    whose ``order`` is not greater. NULL when all of them are NULL; exact for decimals and integers.
    """
    d = _clustered(df, keys, order, width)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    within = d.select("*", *[F.sum(v).over(w).alias(f"_in_{v}") for v in values])
    summary = d.groupBy(*keys, "_chunk").agg(*[F.sum(v).alias(f"_chunk_{v}") for v in values])
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", *[F.sum(f"_chunk_{v}").over(wc).alias(f"_earlier_{v}") for v in values])
    joined = within.join(summary, [*keys, "_chunk"])
    total = lambda v: F.coalesce(F.col(f"_in_{v}") + F.col(f"_earlier_{v}"), f"_in_{v}", f"_earlier_{v}")
    return joined.select(*df.columns, *[total(v).alias(f"total_{v}") for v in values])
