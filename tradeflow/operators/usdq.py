"""Trade values in the stable quote asset USDQ.

A trade quoted in another asset Q is converted with the latest price of the
market Q/USDQ at or before the trade (an as-of lookup). Both sides are put in
one ordered stream per quote asset and the latest conversion price is carried
forward with a chunked running maximum, so a hot conversion market is never
processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_ms, utc_date_of_timestamp
from tradeflow.operators.ordered import running_max_before

STABLE_ASSET = "USDQ"
CONVERSION_CHUNK = "10 seconds"


def usdq_trade_value(trades: DataFrame, symbols: DataFrame, stable: str = STABLE_ASSET,
                     chunk: str | int = CONVERSION_CHUNK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every counted trade of a listed symbol valued in ``stable``; columns named in ``keep`` stay.

    ``quote_usdq_price`` is 1 for trades quoted in ``stable``; otherwise the
    price of the latest trade of the listed market (quote asset)/``stable``
    with trade_time not after this trade (ties: greatest trade_id), NULL when
    there is none.

    The trades are read in one pass: each becomes a row to value (keyed by its
    quote asset) and, when its market is a conversion market, also a quote
    (keyed by the market's base asset). Ordering the quotes as structs
    (time, trade id, price), the latest quote at or before each row is a
    running maximum per asset.
    """
    listed = symbols.select("symbol", "base_asset", "quote_asset")
    conversions = listed.where(F.col("quote_asset") == stable).select(
        "symbol", F.col("base_asset").alias("_converts"))
    tagged = trades.join(listed, "symbol").join(conversions, "symbol", "left")
    t = F.unix_millis("trade_time")
    quote = F.struct(t.alias("t"), F.col("trade_id").alias("id"), F.col("price").cast("double").alias("price"))
    no_quote = F.lit(None).cast(tagged.select(quote.alias("q")).schema["q"].dataType)
    roles = F.array(
        F.struct(F.lit(True).alias("value_it"), F.col("quote_asset").alias("asset"), no_quote.alias("quote")),
        F.when(F.col("_converts").isNotNull(),
               F.struct(F.lit(False).alias("value_it"), F.col("_converts").alias("asset"), quote.alias("quote"))),
    )
    stream = tagged.select(
        "symbol", "trade_id", "trade_time", *keep, t.alias("_t"),
        (F.col("price") * F.col("qty")).cast("double").alias("notional"),
        F.explode(roles).alias("_role"),
    ).where(F.col("_role").isNotNull()).select(
        "symbol", "trade_id", "trade_time", *keep, "_t", "notional",
        F.col("_role.value_it").alias("_value_it"), F.col("_role.asset").alias("_asset"),
        F.col("_role.quote").alias("_quote"),
    )
    carried = running_max_before(stream, ["_asset"], "_t", interval_ms(chunk), "_quote", "_latest", inclusive=True)
    price = F.when(F.col("_asset") == stable, F.lit(1.0)).otherwise(F.col("_latest.price"))
    out = carried.where(F.col("_value_it")).select(
        "symbol", "trade_id", "trade_time", *keep, "notional", price.alias("quote_usdq_price"))
    return out.withColumn("usdq_notional", F.col("notional") * F.col("quote_usdq_price"))


def usdq_volume_daily(values: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily USDQ value per base asset across its markets, with the share of converted trades."""
    joined = values.join(symbols.select("symbol", "base_asset"), "symbol")
    return joined.groupBy(utc_date_of_timestamp("trade_time").alias("trade_date"), "base_asset").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("usdq_notional").alias("converted"),
        F.coalesce(F.sum("usdq_notional"), F.lit(0.0)).alias("usdq_volume"),
        F.count_distinct("symbol").alias("markets"),
    )


def top_symbols_by_notional(values: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest USDQ volume per UTC date (ties by symbol)."""
    daily = (
        values.where(F.col("usdq_notional").isNotNull())
        .groupBy(utc_date_of_timestamp("trade_time").alias("trade_date"), "symbol")
        .agg(F.sum("usdq_notional").alias("usdq_volume"))
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("usdq_volume").desc(), F.col("symbol"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("trade_date", "rank", "symbol", "usdq_volume")


def volume_subtotals(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Trades and USDQ value by UTC date, quote asset and maker side, with all subtotals and the grand total.

    ``all_dates``, ``all_quote_assets`` and ``all_sides`` tell a subtotal, whose column is NULL, from a real NULL:
    trades of unlisted symbols have no quote asset. Trades are added up once at the finest level; the
    subtotals come from that small table.
    """
    levels = ["trade_date", "quote_asset", "buyer_is_maker"]
    listed = symbols.select("symbol", "quote_asset").distinct()
    date = utc_date_of_timestamp("trade_time").alias("trade_date")
    counts = trades.join(listed, "symbol", "left").groupBy(date, "quote_asset", "buyer_is_maker").agg(F.count("*").alias("trades"), F.lit(0.0).alias("value"))
    valued = usdq_trade_value(trades, symbols, keep=("buyer_is_maker",)).join(listed, "symbol")
    values = valued.groupBy(date, "quote_asset", "buyer_is_maker").agg(F.lit(0).cast("bigint").alias("trades"), F.sum("usdq_notional").alias("value"))
    cube = counts.unionByName(values).cube(*levels).agg(
        *[F.grouping(level).cast("boolean").alias(name) for level, name in zip(levels, ("all_dates", "all_quote_assets", "all_sides"))],
        F.sum("trades").alias("trades"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("usdq_volume"))
    return cube.where("trades > 0")
