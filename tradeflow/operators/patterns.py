"""Price patterns in the order of a symbol's trades, found chunk by chunk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms

CHUNK = "1 minute"


def _latest(c: str | Column, over) -> Column:
    return F.last(c, ignorenulls=True).over(over)


def price_reversals(trades: DataFrame, min_rises: int = 3, chunk: str | int = CHUNK) -> DataFrame:
    """Runs of at least ``min_rises`` rising trades that end in a fall, one row per run.

    Trades go by time and id; one whose price equals the trade before it is left out. A run is
    followed by an automaton whose state is the last low (the latest fall, or the first trade),
    the rises since, and the latest trade. Each chunk of time is scanned on its own, and what a
    chunk does to the state is one row; these rows, one per symbol and chunk, are composed in
    order and give every chunk the state it starts with. The result does not depend on ``chunk``.
    """
    trade = F.struct("trade_id", "price", "trade_time")
    rows = trades.where("symbol is not null and trade_time is not null and trade_id is not null and price is not null").select(
        "symbol", "trade_id", "price", "trade_time", F.floor(F.unix_millis("trade_time") / interval_ms(chunk)).alias("chunk")).repartition("symbol", "chunk")
    order = Window.partitionBy("symbol", "chunk").orderBy("trade_time", "trade_id")
    before = F.lag("price").over(order)
    # The first trade of a chunk has no move yet: it depends on the chunk before.
    rows = rows.select("symbol", "chunk", "trade_time", "trade_id", trade.alias("trade"), before.isNull().alias("first"), F.signum(F.col("price") - before).alias("move"))
    rows = rows.withColumn("rises", F.coalesce(F.sum((F.col("move") > 0).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    low = F.struct("trade", "rises")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.select(
        "symbol", "chunk", "trade", "first", "move", "rises", "trade_time", "trade_id",
        _latest(F.when(F.col("move") < 0, low), earlier).alias("low"), _latest(F.when(F.col("move") != 0, F.col("trade")), earlier).alias("peak"))

    # What each chunk does to the state, apart from its first trade's move.
    last = lambda c, when: F.max_by(c, F.when(when, F.struct("trade_time", "trade_id")))
    chunks = scanned.groupBy("symbol", "chunk").agg(
        F.min_by("trade", F.struct("trade_time", "trade_id")).alias("opening"), F.max_by("trade.price", F.struct("trade_time", "trade_id")).alias("close"),
        F.max("rises").alias("inner_rises"), last(low, F.col("move") < 0).alias("inner_low"), last("trade", F.col("move") != 0).alias("inner_last"))
    along = Window.partitionBy("symbol").orderBy("chunk")
    so_far, until = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(Window.unboundedPreceding, 0)
    previous = F.lag("close").over(along)
    chunks = chunks.withColumn("opening_move", F.when(previous.isNull(), F.lit(None)).otherwise(F.signum(F.col("opening.price") - previous)))
    starts = F.coalesce(F.col("opening_move") < 0, F.lit(True))  # a fall, or the symbol's first trade
    chunks = chunks.withColumn("opening_rise", F.coalesce((F.col("opening_move") > 0).cast("long"), F.lit(0)))
    chunks = chunks.withColumn("total", F.sum(F.col("inner_rises") + F.col("opening_rise")).over(until))
    base = F.col("total") - F.col("inner_rises")  # rises up to and with the opening trade
    chunks = chunks.withColumn("base", base).withColumn("opening_low", F.when(starts, F.struct(F.col("opening").alias("trade"), F.col("base").alias("rises"))))
    inner_low = F.when(F.col("inner_low").isNotNull(), F.struct(F.col("inner_low.trade").alias("trade"), (F.col("inner_low.rises") + F.col("base")).alias("rises")))
    moved = F.when(starts | (F.col("opening_rise") > 0), F.col("opening"))
    chunks = chunks.select(
        "symbol", "chunk", "opening_move", "base", "opening_low", moved.alias("moved"),
        _latest(F.coalesce(inner_low, "opening_low"), so_far).alias("old_low"), _latest(F.coalesce("inner_last", moved), so_far).alias("old_last"))

    joined = scanned.join(chunks, ["symbol", "chunk"])
    shifted = F.when(F.col("low").isNotNull(), F.struct(F.col("low.trade").alias("trade"), (F.col("low.rises") + F.col("base")).alias("rises")))
    start = F.when(F.col("first"), F.col("old_low")).otherwise(F.coalesce(shifted, "opening_low", "old_low"))
    peak = F.when(F.col("first"), F.col("old_last")).otherwise(F.coalesce("peak", "moved", "old_last"))
    falls = joined.where(F.when(F.col("first"), F.col("opening_move")).otherwise(F.col("move")) < 0)
    found = falls.select("symbol", start.alias("start"), peak.alias("peak"), F.col("trade").alias("end"), (F.col("rises") + F.col("base")).alias("rises"))
    found = found.withColumn("rises", F.col("rises") - F.col("start.rises")).where(F.col("rises") >= min_rises)
    return found.select(
        "symbol", F.col("start.trade.trade_id").alias("start_trade_id"), F.col("peak.trade_id").alias("peak_trade_id"), F.col("end.trade_id").alias("end_trade_id"),
        "rises", F.col("start.trade.price").alias("start_price"), F.col("peak.price").alias("peak_price"), F.col("end.price").alias("end_price"),
        F.col("peak.trade_time").alias("peak_time"))
