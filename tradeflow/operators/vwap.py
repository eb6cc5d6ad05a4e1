"""Volume-weighted average prices: per interval, sliding window, cumulative.

VWAP = sum(price x qty) / sum(qty). Sums are exact decimals so the result does
not depend on row order or partitioning; the ratio is taken in double. Spark
splits every aggregation into a map-side partial step and a final step, so a
symbol holding a large share of the trades costs one small partial row per
task, not one hot task.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms, interval_text, utc_date_of_timestamp, vwap_between, vwap_ratio


def vwap_sums(trades: DataFrame, keys: list[str | Column], count_name: str = "trades") -> DataFrame:
    """Trade count, exact notional and quantity sums and the VWAP per group.

    ``trades`` needs decimal ``price`` and ``qty``, quantities not below 0. Rows where
    either is NULL add nothing to either sum (but still count as trades). The VWAP
    lies between the group's lowest and highest price.
    """
    return _with_vwap(trades.groupBy(*keys).agg(*_amount_sums(count_name)), count_name)


def _amount_sums(count_name: str) -> list[Column]:
    amount_ok = F.col("price").isNotNull() & F.col("qty").isNotNull()
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.when(amount_ok, F.col("price") * F.col("qty"))).alias("_sum_notional"),
        F.sum(F.when(amount_ok, F.col("qty"))).alias("_sum_qty"),
        F.min(F.when(amount_ok, F.col("price"))).alias("_lowest"),
        F.max(F.when(amount_ok, F.col("price"))).alias("_highest"),
    ]


def _with_vwap(grouped: DataFrame, count_name: str) -> DataFrame:
    key_names = grouped.columns[: -5]
    return grouped.select(
        *key_names,
        count_name,
        F.col("_sum_notional").cast("double").alias("sum_notional"),
        F.col("_sum_qty").cast("double").alias("sum_qty"),
        vwap_between("_sum_notional", "_sum_qty", "_lowest", "_highest").alias("vwap"),
    )


def _flatten_window(df: DataFrame, first: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in ("window", *first)]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *first, *rest
    )


def interval_vwap(trades: DataFrame, interval: str | int = "10 seconds", time_col: str = "trade_time") -> DataFrame:
    """VWAP per symbol in tumbling, epoch-aligned intervals ``[window_start, window_end)`` of ``time_col``.

    Pass ``time_col="ingest_time"`` to group by arrival instead of trade time,
    as a micro-batch job that ignores event time would.
    """
    grouped = vwap_sums(trades, [F.window(time_col, interval_text(interval)).alias("window"), "symbol"])
    return _flatten_window(grouped, ["symbol"])


def sliding_sums(trades: DataFrame, size: str | int = "10 seconds", slide: str | int = "5 seconds",
                 time_col: str = "trade_time") -> DataFrame:
    """Summed notional, quantity and VWAP per symbol in sliding windows.

    Windows start at every epoch-aligned multiple of ``slide`` and hold
    ``[start, start + size)``, so each trade lies in ``size / slide`` windows.
    Trades are first added up in panes that every window is made of, so it is
    panes and not trades that are repeated per window.
    """
    pane = F.window(time_col, interval_text(gcd(interval_ms(size), interval_ms(slide)))).alias("pane")
    panes = trades.groupBy(pane, "symbol").agg(*_amount_sums("trades"))
    window = F.window("pane.start", interval_text(size), interval_text(slide)).alias("window")
    merged = panes.groupBy(window, "symbol").agg(
        *[F.sum(c).alias(c) for c in ("trades", "_sum_notional", "_sum_qty")], F.min("_lowest").alias("_lowest"), F.max("_highest").alias("_highest"))
    return _flatten_window(_with_vwap(merged, "trades"), ["symbol"])


def cumulative_vwap(trades: DataFrame) -> DataFrame:
    """VWAP per symbol over all trades, with the first and last trade time."""
    grouped = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("qty")).alias("_sn"),
        F.sum("qty").alias("_sq"),
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
    )
    return grouped.select(
        "symbol", "trades",
        F.col("_sn").cast("double").alias("sum_notional"),
        F.col("_sq").cast("double").alias("sum_qty"),
        vwap_ratio("_sn", "_sq").alias("vwap"),
        "first_trade_time", "last_trade_time",
    )


def window_totals(windows: DataFrame) -> DataFrame:
    """Sliding-window sums added up again per symbol, keeping the literal sums of sums.

    With windows of size s sliding by d every trade is counted s/d times, so
    the sums are s/d times the cumulative sums while their ratio equals the
    cumulative VWAP.
    """
    grouped = windows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("sum_notional").alias("window_sum_notional"),
        F.sum("sum_qty").alias("window_sum_qty"),
    )
    return grouped.withColumn("vwap", F.try_divide("window_sum_notional", "window_sum_qty"))


def exact_window_totals(trades: DataFrame, size: str | int = "10 seconds", slide: str | int = "5 seconds") -> DataFrame:
    """``window_totals`` over sliding windows computed with exact decimal sums throughout."""
    window = F.window("trade_time", interval_text(size), interval_text(slide)).alias("window")
    per_window = trades.groupBy(window, "symbol").agg(
        F.sum(F.col("price") * F.col("qty")).alias("_sn"), F.sum("qty").alias("_sq")
    )
    grouped = per_window.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("_sn").alias("_sn"), F.sum("_sq").alias("_sq")
    )
    return grouped.select(
        "symbol", "windows",
        F.col("_sn").cast("double").alias("window_sum_notional"),
        F.col("_sq").cast("double").alias("window_sum_qty"),
        vwap_ratio("_sn", "_sq").alias("vwap"),
    )


def vwap_by_maker_side(trades: DataFrame) -> DataFrame:
    """Daily VWAP and volume per symbol, split by whether the buyer was the market maker."""
    grouped = vwap_sums(trades, [utc_date_of_timestamp("trade_time").alias("trade_date"), "symbol", "buyer_is_maker"])
    return grouped.select("trade_date", "symbol", "buyer_is_maker", "trades", "sum_qty", "sum_notional", "vwap")


def ohlcv_bars(trades: DataFrame, interval: str | int = "1 minute") -> DataFrame:
    """Open, high, low, close, volume and VWAP per symbol in tumbling trade-time intervals.

    Open and close are the prices of the first and last trade of the interval
    by (trade_time, trade_id), so ties in time are broken by the exchange's
    trade sequence; all buffers are fixed-width, so the aggregation keeps its
    map-side step.
    """
    order = F.struct(F.col("trade_time"), F.col("trade_id"))
    grouped = trades.groupBy(F.window("trade_time", interval_text(interval)).alias("window"), "symbol").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty").alias("_q"),
        F.sum(F.col("price") * F.col("qty")).alias("_n"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "symbol",
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        "trades", F.col("_q").cast("double").alias("volume"), vwap_ratio("_n", "_q").alias("vwap"),
    )


def vwap_revisions(trades: DataFrame, interval: str | int = "10 seconds", delay: str | int = "5 seconds") -> DataFrame:
    """Interval VWAPs that late trades touched: those with a trade that first arrived more than ``delay`` after the window's end.

    ``first_vwap`` is the VWAP of the trades in time and ``final_vwap`` that of all, both from one aggregation.
    """
    window = F.window("trade_time", interval_text(interval))
    deadline = F.unix_micros("window.end") + interval_ms(delay) * 1000
    late = F.unix_micros("ingest_time") > deadline
    placed = trades.withColumn("window", window).withColumn("late", F.coalesce(late, F.lit(False)))

    def sums(name: str, of) -> list[Column]:
        price, qty = F.when(of, F.col("price")), F.when(of, F.col("qty"))
        return [F.sum(price * qty).alias(f"{name}_notional"), F.sum(qty).alias(f"{name}_qty"), F.min(price).alias(f"{name}_low"), F.max(price).alias(f"{name}_high")]

    grouped = placed.groupBy("window", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(F.col("late").cast("bigint")).alias("late_trades"), *sums("first", ~F.col("late")), *sums("final", F.lit(True)))
    ratio = lambda name: vwap_between(*[f"{name}_{part}" for part in ("notional", "qty", "low", "high")]).alias(f"{name}_vwap")
    found = _flatten_window(grouped.where("late_trades > 0"), ["symbol"]).select(
        "window_start", "window_end", "symbol", "trades", "late_trades", ratio("first"), ratio("final"))
    return found.withColumn("ratio", F.try_divide("final_vwap", "first_vwap"))


def market_correlation(windows: DataFrame, interval: str | int, least: int = 3) -> DataFrame:
    """Correlation of VWAP changes between every two symbols with at least ``least`` common windows.

    ``windows`` are interval VWAPs. A change is the logarithm of the ratio to the window directly
    before. Work grows with windows and pairs of symbols, not with trades.
    """
    known = windows.where("vwap > 0 and symbol is not null").select("window_start", "symbol", "vwap")
    along = Window.partitionBy("symbol").orderBy("window_start")
    directly = F.unix_millis("window_start") - F.unix_millis(F.lag("window_start").over(along)) == interval_ms(interval)
    moves = known.withColumn("move", F.when(directly, F.log(F.col("vwap") / F.lag("vwap").over(along)))).where(F.col("move").isNotNull())
    side = lambda name: moves.select("window_start", F.col("symbol").alias(f"symbol_{name}"), F.col("move").alias(name))
    # A side that never changes has no deviation to divide by.
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = side("a").join(side("b"), "window_start").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("common_returns"), r.alias("r"), *[(F.max(c) - F.min(c)).alias(f"spread_{c}") for c in "ab"])
    moving = F.least("spread_a", "spread_b") > 1e-12
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.round("r", 9)))
    return pairs.where(F.col("common_returns") >= least).select("symbol_a", "symbol_b", "common_returns", F.when(moving, bounded).alias("correlation"))
