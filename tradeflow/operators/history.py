"""Published results and live trades set beside the history of landed trades.

Both are as-of lookups: rows to answer and rows of history go into one ordered stream per
symbol, cut into chunks of time, so a busy symbol is never read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms, vwap_ratio
from tradeflow.functions.results import parse_number
from tradeflow.operators.ordered import running_max_before, running_sums

BEFORE_ALL = -(1 << 50)  # place of messages without a time, ahead of every trade


def published_vwap_audit(results: DataFrame, trades: DataFrame, chunk: str | int = "10 minutes") -> DataFrame:
    """Every published VWAP beside the VWAP of the trades that had arrived by then.

    ``results`` are records of the results topic, ``trades`` counted trades. ``trades``,
    ``recomputed`` and ``ratio`` cover the symbol's trades whose arrival is not after
    ``published_at``; a message without symbol or time has none.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("symbol")), F.lit(""))
    messages = results.select(
        "partition", "offset", F.col("key").cast("string").alias("symbol"), F.col("timestamp").alias("published_at"),
        parse_number(F.col("value").cast("string")).alias("published"),
    )
    asked = messages.select(
        key.alias("_key"), F.coalesce(F.unix_micros("published_at"), F.lit(BEFORE_ALL)).alias("_at"),
        F.struct(*messages.columns).alias("message"), F.lit(0).cast("bigint").alias("n"),
    )
    arrived = trades.where(F.col("symbol").isNotNull()).select(
        key.alias("_key"), F.unix_micros("ingest_time").alias("_at"), F.lit(1).cast("bigint").alias("n"),
        (F.col("price") * F.col("qty")).alias("notional"), "qty",
    )
    stream = asked.unionByName(arrived, allowMissingColumns=True)
    sums = running_sums(stream, ["_key"], "_at", interval_ms(chunk) * 1000, ["n", "notional", "qty"])
    recomputed = vwap_ratio("total_notional", "total_qty")
    return sums.where(F.col("message").isNotNull()).select(
        "message.*", F.col("total_n").alias("trades"), recomputed.alias("recomputed"),
    ).withColumn("ratio", F.try_divide("published", "recomputed"))


def trades_vs_history(trades: DataFrame, history: DataFrame, chunk: str | int = "1 day") -> DataFrame:
    """Parsed topic trades beside the last closed VWAP interval of their symbol.

    ``history`` has one row per symbol and interval (``window_start``, ``window_end``, ``vwap``).
    Each trade takes the row with a VWAP and the greatest ``window_end`` not after its trade
    time; without one, the history columns are NULL. Trades lacking symbol, price or time are left out.
    """
    live = trades.where("symbol is not null and price is not null and trade_time is not null")
    live = live.select("symbol", F.unix_micros("trade_time").alias("_at"), F.struct("partition", "offset", "trade_id", "trade_time", "price").alias("trade"))
    known = history.where(F.col("vwap").isNotNull()).select(
        "symbol", F.unix_micros("window_end").alias("_at"), F.struct("window_end", "window_start", "vwap").alias("past"))
    stream = live.unionByName(known, allowMissingColumns=True)
    found = running_max_before(stream, ["symbol"], "_at", interval_ms(chunk) * 1000, "past", "_latest", inclusive=True)
    return found.where(F.col("trade").isNotNull()).select(
        "trade.partition", "trade.offset", "symbol", "trade.trade_id", "trade.trade_time", "trade.price",
        F.col("_latest.window_start").alias("history_start"), F.col("_latest.vwap").alias("history_vwap"),
        F.try_divide(F.col("trade.price").cast("double"), F.col("_latest.vwap")).alias("price_ratio"),
    )
