"""Synthetic cross rates: the product of leg symbols' VWAPs per route and interval.

A route (``target``) is the set of distinct (leg_no, symbol) rows of the
routes table. Leg VWAPs come from ``interval_vwap``. The routes table is a
small dimension: Spark broadcasts it when its measured size is below the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_text


def route_legs(routes: DataFrame) -> DataFrame:
    """Distinct (target, leg_no, symbol) rows; repeated rows count once."""
    return routes.select("target", "leg_no", "symbol").distinct()


def leg_symbols(routes: DataFrame) -> DataFrame:
    """The symbols that appear as a leg of any route."""
    return routes.select("symbol").distinct()


def _legs_per_target(legs: DataFrame) -> DataFrame:
    return legs.groupBy("target").agg(F.count(F.lit(1)).cast("int").alias("legs_total"))


def leg_vwaps(vwaps: DataFrame, legs: DataFrame) -> DataFrame:
    """Interval VWAPs of each route leg: one row per target, leg and window where the leg symbol traded."""
    return vwaps.select("window_start", "window_end", "symbol", "vwap").join(legs, "symbol")


def _per_target_window(vwaps: DataFrame, legs: DataFrame) -> DataFrame:
    return leg_vwaps(vwaps, legs).groupBy("target", "window_start", "window_end").agg(
        F.count("vwap").cast("int").alias("legs_present"),
        F.product("vwap").alias("_product"),
        F.sum("vwap").alias("_sum"),
    )


def cross_rate(vwaps: DataFrame, routes: DataFrame, require_all_legs: bool = True) -> DataFrame:
    """Cross rate per target and interval = product of its legs' non-null VWAPs.

    With ``require_all_legs`` (the default) only windows in which every leg
    has a non-null VWAP give a row. Otherwise any window with at least one
    such leg gives a row with the product of the present legs, so a window
    with one leg reports that leg's price; ``n_legs`` always counts the legs
    multiplied in. Other symbols never enter the product.
    """
    legs = route_legs(routes)
    per = _per_target_window(vwaps, legs).where(F.col("legs_present") > 0)
    if require_all_legs:
        per = per.join(_legs_per_target(legs), "target").where(F.col("legs_present") == F.col("legs_total"))
    return per.select(
        "target", "window_start", "window_end",
        F.col("legs_present").alias("n_legs"),
        F.col("_product").alias("cross_rate"),
    )


def combine_vwaps(vwaps: DataFrame, routes: DataFrame, how: str = "both") -> DataFrame:
    """Folds the non-null leg VWAPs of each target and window into one number.

    ``product`` multiplies them; ``seeded_sum`` is 1 + their sum, the seed
    applied exactly once per group whatever the partitioning.
    """
    per = _per_target_window(vwaps, route_legs(routes)).where(F.col("legs_present") > 0)
    out = per.select(
        "target", "window_start",
        F.col("legs_present").alias("n_values"),
        F.col("_product").alias("product"),
        (F.lit(1.0) + F.col("_sum")).alias("seeded_sum"),
    )
    if how == "product":
        return out.drop("seeded_sum")
    if how == "seeded_sum":
        return out.drop("product")
    return out


def leg_coverage(vwaps: DataFrame, routes: DataFrame) -> DataFrame:
    """How many legs of each route traded per interval, to see where rates cannot be formed."""
    legs = route_legs(routes)
    per = _per_target_window(vwaps, legs).where(F.col("legs_present") > 0)
    per = per.join(_legs_per_target(legs), "target")
    return per.select(
        "target", "window_start", "legs_total", "legs_present",
        (F.col("legs_present") == F.col("legs_total")).alias("complete"),
    )


def cross_vs_direct_spread(rates: DataFrame, vwaps: DataFrame) -> DataFrame:
    """Cross rate against the directly traded symbol of the same name, per interval.

    spread = cross_rate / direct_vwap - 1.
    """
    direct = vwaps.where(F.col("vwap").isNotNull()).select(
        F.col("symbol").alias("target"), "window_start", F.col("vwap").alias("direct_vwap")
    )
    joined = rates.select("target", "window_start", "cross_rate").join(direct, ["target", "window_start"])
    return joined.withColumn("spread", F.col("cross_rate") / F.col("direct_vwap") - 1)


def maker_volume_per_leg(trades: DataFrame, routes: DataFrame) -> DataFrame:
    """Hourly maker-side volume and trade counts on each leg of each route."""
    per_symbol = trades.groupBy(
        F.window("trade_time", interval_text("1 hour")).alias("w"), "symbol"
    ).agg(
        F.sum(F.when(F.col("buyer_is_maker"), F.col("qty"))).alias("_bq"),
        F.sum(F.when(~F.col("buyer_is_maker"), F.col("qty"))).alias("_sq"),
        F.count(F.when(F.col("buyer_is_maker"), F.lit(1))).alias("buyer_maker_trades"),
        F.count(F.when(~F.col("buyer_is_maker"), F.lit(1))).alias("seller_maker_trades"),
    )
    joined = per_symbol.join(route_legs(routes), "symbol")
    return joined.select(
        "target", "leg_no", "symbol",
        F.col("w.start").alias("hour_start"),
        F.coalesce(F.col("_bq"), F.lit(0)).cast("double").alias("buyer_maker_qty"),
        F.coalesce(F.col("_sq"), F.lit(0)).cast("double").alias("seller_maker_qty"),
        "buyer_maker_trades", "seller_maker_trades",
    )
