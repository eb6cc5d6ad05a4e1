"""Approximate distinct counts and quantiles, merged from per-task sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_text, utc_date_of_ms

# HyperLogLog++ relative standard deviation for distinct order counts.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Size of stored price sketches, whose rank error stays well below 1% however many are merged.
SKETCH_SIZE = 2_000


def approx_distinct_orders(ticks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct buy and sell orders per symbol and UTC trade date (estimated), with the exact trade count.

    Copies of a trade share its order ids and trade time, so trades are
    de-duplicated first (one shuffle, balanced by trade id); the count and the
    two sketches are then one aggregation per (symbol, date) with a map-side
    partial step. Asking Spark for an exact distinct count next to the
    sketches would instead keep a sketch per trade in the first phase.
    """
    trades = ticks.groupBy("symbol", "trade_id").agg(
        F.min("trade_time").alias("trade_time"),
        F.min("buyer_order_id").alias("buyer_order_id"),
        F.min("seller_order_id").alias("seller_order_id"),
    )
    return trades.groupBy("symbol", utc_date_of_ms("trade_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.approx_count_distinct("buyer_order_id", rsd).alias("buy_orders"),
        F.approx_count_distinct("seller_order_id", rsd).alias("sell_orders"),
    )


def approx_price_median(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and median of trade prices per symbol and UTC hour, unweighted."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    grouped = trades.groupBy(
        "symbol", F.window("trade_time", interval_text("1 hour"))["start"].alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return grouped.select("symbol", "hour_start", "trades",
                          F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def ingest_latency_quantiles(ticks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Delivery delay (first arrival minus trade time, ms) quantiles per symbol; each trade once."""
    first = ticks.groupBy("symbol", "trade_id").agg(
        F.min("ingest_time").alias("ingest_time"), F.min("trade_time").alias("trade_time")
    )
    micros = F.unix_micros("ingest_time") - F.col("trade_time") * 1000
    delay = F.floor(micros / 1000).cast("double").alias("delay_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    grouped = first.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return grouped.select("symbol", "trades",
                          F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def hourly_price_sketches(trades: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One KLL sketch of the trade prices per symbol and UTC hour, with the exact trade count, to be stored.

    Sketches of later trades of an hour can be stored beside earlier ones; all are merged when read.
    """
    hour = F.window("trade_time", interval_text("1 hour"))["start"].alias("hour_start")
    sketch = F.kll_sketch_agg_double(F.col("price").cast("double"), size)
    return trades.groupBy("symbol", hour).agg(F.count(F.lit(1)).alias("trades"), sketch.alias("prices"))


def price_quantiles(sketches: DataFrame, start: Column | None = None, end: Column | None = None, size: int = SKETCH_SIZE) -> DataFrame:
    """Price quantiles per symbol over the hours from ``start`` up to ``end``, from stored sketches alone.

    Each value is the price of a trade. Without ``start`` or ``end`` the period is open on that side.
    """
    for bound, inside in ((start, F.col("hour_start") >= start), (end, F.col("hour_start") < end)):
        if bound is not None:
            sketches = sketches.where(inside)
    merged = sketches.groupBy("symbol").agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("prices", size).alias("prices"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("prices", F.lit(rank))
    return merged.select("symbol", "trades", *[quantile(rank / 100).alias(f"p{rank:02}") for rank in (5, 25, 50, 75, 95)])
