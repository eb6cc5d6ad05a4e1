"""Order fills, price jumps and bursts of activity, from counted trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms, vwap_ratio
from tradeflow.operators.ordered import previous_in_order

# Per symbol, trade ids and times are cut into chunks of this width for ordered scans.
ID_CHUNK = 1 << 16
TIME_CHUNK = "10 seconds"


def order_fill_summary(trades: DataFrame) -> DataFrame:
    """One row per side and order id: fills, quantity, VWAP, first and last fill and
    whether the order was the maker in all (true), none (false) or some (NULL) of its fills."""
    sides = F.array(
        F.struct(F.lit("buy").alias("side"), F.col("buyer_order_id").alias("order_id"),
                 F.col("buyer_is_maker").alias("maker")),
        F.struct(F.lit("sell").alias("side"), F.col("seller_order_id").alias("order_id"),
                 (~F.col("buyer_is_maker")).alias("maker")),
    )
    fills = trades.select("symbol", "trade_time", "price", "qty", F.inline(sides))
    # Symbol is a grouping key here so every buffer is fixed-width (hash
    # aggregation with a map-side step, which also absorbs very large orders);
    # an order's rows for different symbols are folded in a second, small step.
    per_symbol = fills.groupBy("side", "order_id", "symbol").agg(
        F.count(F.lit(1)).alias("_fills"),
        F.sum("qty").alias("_q"),
        F.sum(F.col("price") * F.col("qty")).alias("_n"),
        F.min("trade_time").alias("_first"),
        F.max("trade_time").alias("_last"),
        F.bool_and("maker").alias("_all"),
        F.bool_or("maker").alias("_any"),
    )
    grouped = per_symbol.groupBy("side", "order_id").agg(
        F.min("symbol").alias("symbol"),
        F.sum("_fills").alias("fills"),
        F.sum("_q").alias("_q"),
        F.sum("_n").alias("_n"),
        F.min("_first").alias("first_fill"),
        F.max("_last").alias("last_fill"),
        F.bool_and("_all").alias("_all"),
        F.bool_or("_any").alias("_any"),
    )
    maker = F.when(F.col("_all"), F.lit(True)).when(~F.col("_any"), F.lit(False))
    return grouped.select(
        "side", "order_id", "symbol", "fills",
        F.col("_q").cast("double").alias("qty"),
        vwap_ratio("_n", "_q").alias("vwap"),
        "first_fill", "last_fill", maker.alias("maker"),
    )


def price_jump_trades(trades: DataFrame, threshold: float = 0.05, id_chunk: int = ID_CHUNK) -> DataFrame:
    """Trades whose price differs from the symbol's previous trade (next smaller trade id)
    by more than ``threshold`` as a relative change."""
    rows = trades.select("symbol", "trade_id", F.col("price").cast("double").alias("price")).where(
        F.col("price").isNotNull())
    paired = previous_in_order(rows, ["symbol"], "trade_id", id_chunk, ["trade_id", "price"])
    change = F.col("price") / F.col("prev_price") - 1
    return paired.where(F.col("prev_trade_id").isNotNull() & (F.abs(change) > threshold)).select(
        "symbol", "trade_id", "prev_trade_id", "price", "prev_price", change.alias("change")
    )


def trade_bursts(trades: DataFrame, gap: str | int = "5 seconds", chunk: str | int = TIME_CHUNK) -> DataFrame:
    """Each symbol's trades grouped into bursts: maximal runs in which every trade follows
    the previous one by less than ``gap``. One row per burst with volume and VWAP.

    One pass over (symbol, time chunk): inside a chunk, a trade starts a burst
    when it follows the previous trade by ``gap`` or more; the chunk's first
    trade is judged against the last trade of the previous non-empty chunk,
    and a trade before any start in its chunk belongs to the latest start of
    an earlier chunk. Only one summary row per chunk crosses chunk borders,
    so no task holds more than one chunk of one symbol.
    """
    gap_ms = interval_ms(gap)
    width = interval_ms(chunk)
    t = F.col("_t")
    rows = trades.select("symbol", "trade_time", "price", "qty", F.unix_millis("trade_time").alias("_t"))
    # One explicit exchange feeds both the window and the chunk summary, so Spark reuses it.
    rows = rows.where(F.col("symbol").isNotNull() & t.isNotNull()).withColumn(
        "_chunk", F.floor(t / F.lit(width)).cast("bigint")).where(F.col("_chunk").isNotNull()).repartition(
        "symbol", "_chunk")
    w = Window.partitionBy("symbol", "_chunk").orderBy("_t")
    placed = rows.select(
        "*", F.row_number().over(w).alias("_pos"), F.lag("_t").over(w).alias("_lag"),
    ).withColumn("_start", F.when((F.col("_pos") > 1) & (t - F.col("_lag") >= gap_ms), t))
    placed = placed.withColumn("_run", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = placed.groupBy("symbol", "_chunk").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_start").alias("_inner"))
    wc = Window.partitionBy("symbol").orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(wc))
    summary = summary.withColumn(
        "_first_starts", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= gap_ms))
    summary = summary.withColumn(
        "_chunk_latest", F.greatest("_inner", F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.select(
        "symbol", "_chunk", "_first", "_first_starts",
        F.max("_chunk_latest").over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = placed.join(summary, ["symbol", "_chunk"])
    burst = F.coalesce(F.col("_run"), F.when(F.col("_first_starts"), F.col("_first")), F.col("_carry"))
    grouped = joined.groupBy("symbol", burst.alias("_burst")).agg(
        F.min("trade_time").alias("session_start"),
        F.max("trade_time").alias("last_trade_time"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty").alias("_q"),
        F.sum(F.col("price") * F.col("qty")).alias("_n"),
    )
    return grouped.select(
        "symbol", "session_start", "last_trade_time", "trades",
        F.col("_q").cast("double").alias("sum_qty"), vwap_ratio("_n", "_q").alias("vwap"),
    )
