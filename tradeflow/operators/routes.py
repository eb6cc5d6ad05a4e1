"""Conversion routes between assets through listed markets, and prices along them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.usdq import STABLE_ASSET


def market_edges(symbols: DataFrame, status: str | None = "TRADING") -> DataFrame:
    """Each market as two directed edges: base to quote (not inverted) and quote to base (inverted)."""
    markets = symbols if status is None else symbols.where(F.col("status") == status)
    forward = markets.select(F.col("base_asset").alias("src"), F.col("quote_asset").alias("dst"),
                             "symbol", F.lit(False).alias("inverted"))
    backward = markets.select(F.col("quote_asset").alias("src"), F.col("base_asset").alias("dst"),
                              "symbol", F.lit(True).alias("inverted"))
    return forward.unionByName(backward)


def route_discovery(symbols: DataFrame, max_hops: int = 3, target: str = STABLE_ASSET) -> DataFrame:
    """Every simple path (no asset twice) of 1 to ``max_hops`` markets from an asset to ``target``.

    Paths grow one hop per join, prepending an edge to the paths found so far,
    so the work is bounded by ``max_hops`` joins over the edge list.
    """
    edges = market_edges(symbols)
    frontier = edges.where(F.col("dst") == target).select(
        F.col("src").alias("asset"),
        F.array("symbol").alias("symbols"),
        F.array("inverted").alias("inverted"),
        F.array("src", "dst").alias("visited"),
    )
    found = frontier
    for _ in range(max_hops - 1):
        step = edges.alias("e").join(frontier.alias("p"), F.col("e.dst") == F.col("p.asset"))
        frontier = step.where(~F.array_contains(F.col("p.visited"), F.col("e.src"))).select(
            F.col("e.src").alias("asset"),
            F.concat(F.array(F.col("e.symbol")), F.col("p.symbols")).alias("symbols"),
            F.concat(F.array(F.col("e.inverted")), F.col("p.inverted")).alias("inverted"),
            F.concat(F.array(F.col("e.src")), F.col("p.visited")).alias("visited"),
        )
        found = found.unionByName(frontier)
    return found.where(F.col("asset") != target).select(
        "asset", F.size("symbols").cast("int").alias("hops"), "symbols", "inverted"
    )


def implied_usdq_values(paths: DataFrame, vwaps: DataFrame) -> DataFrame:
    """Each asset valued through its shortest fully priced path (ties: smallest symbols array).

    value = product over hops of the market VWAP, or its inverse for inverted hops.
    """
    hops = paths.select("asset", "symbols", F.posexplode(F.arrays_zip("symbols", "inverted")).alias("pos", "hop"))
    priced = hops.join(
        vwaps.where(F.col("vwap").isNotNull()).select(F.col("symbol").alias("_s"), "vwap"),
        F.col("hop.symbols") == F.col("_s"), "left",
    )
    factor = F.when(F.col("hop.inverted"), 1.0 / F.col("vwap")).otherwise(F.col("vwap"))
    per_path = priced.groupBy("asset", "symbols").agg(
        F.count(F.lit(1)).alias("hops"),
        F.count("vwap").alias("_priced"),
        F.product(factor).alias("value"),
    ).where(F.col("_priced") == F.col("hops"))
    best = per_path.groupBy("asset").agg(F.min(F.struct("hops", "symbols", "value")).alias("_best"))
    return best.select("asset", F.col("_best.hops").cast("int").alias("hops"),
                       F.col("_best.symbols").alias("symbols"), F.col("_best.value").alias("value"))


def triangles(symbols: DataFrame, stable: str = STABLE_ASSET) -> DataFrame:
    """Asset X, intermediate Q and the markets X/Q, Q/USDQ and X/USDQ (any status)."""
    m = symbols.select("symbol", "base_asset", "quote_asset")
    xq = m.where(F.col("quote_asset") != stable).select(
        F.col("base_asset").alias("asset"), F.col("quote_asset").alias("via"), F.col("symbol").alias("xq"))
    qs = m.where(F.col("quote_asset") == stable).select(F.col("base_asset").alias("via"), F.col("symbol").alias("qs"))
    xs = m.where(F.col("quote_asset") == stable).select(F.col("base_asset").alias("asset"), F.col("symbol").alias("xs"))
    return xq.join(qs, "via").join(xs, "asset")


def arbitrage_triangles(vwaps: DataFrame, symbols: DataFrame, stable: str = STABLE_ASSET) -> DataFrame:
    """Per interval, each asset's direct USDQ price against the price implied through an
    intermediate quote asset: implied = vwap(X/Q) x vwap(Q/USDQ), edge = implied / direct - 1.

    Each interval VWAP is tagged with its role in every triangle (a small
    broadcastable table) and the three roles are gathered in one aggregation
    instead of three joins of the VWAP table.
    """
    tri = triangles(symbols, stable)
    roles = (
        tri.select("asset", "via", F.col("xq").alias("symbol"), F.lit("xq").alias("role"))
        .unionByName(tri.select("asset", "via", F.col("qs").alias("symbol"), F.lit("qs").alias("role")))
        .unionByName(tri.select("asset", "via", F.col("xs").alias("symbol"), F.lit("xs").alias("role")))
    )
    tagged = vwaps.where(F.col("vwap").isNotNull()).select("window_start", "symbol", "vwap").join(roles, "symbol")
    gathered = tagged.groupBy("window_start", "asset", "via").agg(
        *[F.max(F.when(F.col("role") == r, F.col("vwap"))).alias(r) for r in ("xq", "qs", "xs")]
    ).where(F.col("xq").isNotNull() & F.col("qs").isNotNull() & F.col("xs").isNotNull())
    implied = F.col("xq") * F.col("qs")
    return gathered.select(
        "window_start", "asset", "via", implied.alias("implied"), F.col("xs").alias("direct"),
        (implied / F.col("xs") - 1).alias("edge"),
    )
