"""Landed trade rows: typing, validation, de-duplication and delivery checks.

Landed rows carry amounts as text and times as epoch milliseconds. A trade is
identified by (symbol, trade_id); its copies agree on every column except
``ingest_time``. *Counted trades* are the distinct trades whose amounts
parse, with price > 0 and quantity >= 0; every VWAP is computed over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import (
    decimal_amount,
    epoch_ms_to_timestamp,
    interval_ms,
    notional,
)
from tradeflow.operators.ordered import previous_in_order, running_max_before

TICK_COLUMNS = [
    "event_type", "event_time", "symbol", "trade_id", "price", "qty", "buyer_order_id",
    "seller_order_id", "trade_time", "buyer_is_maker", "ignore_flag", "ingest_time",
]

# Trade ids of one symbol are cut into chunks of this many ids for ordered scans.
ID_CHUNK = 1 << 20


def typed_ticks(ticks: DataFrame) -> DataFrame:
    """Landed rows with typed columns: decimal amounts, notional and UTC timestamps.

    One row per input row. An amount is NULL when it is null, empty, not a
    number, NaN, has more than 8 places or is 10^10 or more.
    """
    price = decimal_amount("price")
    qty = decimal_amount("qty")
    return ticks.select(
        "symbol",
        "trade_id",
        epoch_ms_to_timestamp("event_time").alias("event_time"),
        epoch_ms_to_timestamp("trade_time").alias("trade_time"),
        price.alias("price"),
        qty.alias("qty"),
        notional(price, qty).alias("notional"),
        "buyer_order_id",
        "seller_order_id",
        "buyer_is_maker",
        "ingest_time",
    )


def _failed_rule(price: Column, qty: Column) -> Column:
    return (
        F.when(price.isNull(), F.lit("price_invalid"))
        .when(qty.isNull(), F.lit("qty_invalid"))
        .when(price <= 0, F.lit("price_not_positive"))
        .when(qty < 0, F.lit("qty_negative"))
    )


def quarantine_bad_ticks(ticks: DataFrame) -> DataFrame:
    """Landed rows whose amounts are unusable, with the first failed rule as reason.

    Rules in order: price_invalid, qty_invalid, price_not_positive, qty_negative.
    A quantity of exactly 0 is valid. Repeated rows are all reported.
    """
    reason = _failed_rule(decimal_amount("price"), decimal_amount("qty"))
    return ticks.select(
        "symbol", "trade_id", "ingest_time",
        F.col("price").alias("price_text"), F.col("qty").alias("qty_text"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def valid_amounts() -> Column:
    """price and qty parsed, price > 0 and qty >= 0."""
    return F.col("price").isNotNull() & F.col("qty").isNotNull() & (F.col("price") > 0) & (F.col("qty") >= 0)


def counted_trades(ticks: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Distinct trades with usable amounts, one row per (symbol, trade_id).

    ``ingest_time`` is the earliest arrival of the trade's copies. When
    ``symbols`` (a one-column DataFrame of symbol names) is given, only those
    symbols are kept, before the de-duplicating shuffle.

    The copies of a trade agree on all other columns, so min() picks their
    common value; every buffer is fixed-width, which keeps the plan on hash
    aggregation with a map-side partial step.
    """
    typed = typed_ticks(ticks).where(valid_amounts())
    if symbols is not None:
        typed = typed.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return typed.groupBy("symbol", "trade_id").agg(
        F.min("trade_time").alias("trade_time"),
        F.min("price").alias("price"),
        F.min("qty").alias("qty"),
        F.min("buyer_order_id").alias("buyer_order_id"),
        F.min("seller_order_id").alias("seller_order_id"),
        F.min("buyer_is_maker").alias("buyer_is_maker"),
        F.min("ingest_time").alias("ingest_time"),
    )


def dedupe_trades(ticks: DataFrame) -> DataFrame:
    """Each landed trade once, as first delivered: the copy with the earliest ingest_time.

    Rows with invalid amounts are kept as they are. The rank filter lets Spark
    insert a partial per-key limit before the shuffle.
    """
    w = Window.partitionBy("symbol", "trade_id").orderBy("ingest_time")
    return ticks.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*ticks.columns)


def duplicate_trade_report(ticks: DataFrame) -> DataFrame:
    """Trades delivered more than once: copies, distinct arrivals and the redelivery delay.

    Rows are clustered by (symbol, trade_id) once; both aggregations below
    reuse that partitioning, so the report costs a single shuffle. Both hold
    every trade of their partition in memory, far more than its shuffled bytes
    tell, so the number of partitions is stated and adaptive execution merges none.
    """
    tasks = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = ticks.select("symbol", "trade_id", "ingest_time").repartition(tasks, "symbol", "trade_id")
    per_arrival = clustered.groupBy("symbol", "trade_id", "ingest_time").agg(F.count(F.lit(1)).alias("_n"))
    report = per_arrival.groupBy("symbol", "trade_id").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("arrivals"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    delay = F.floor((F.unix_micros("last_ingest") - F.unix_micros("first_ingest")) / 1000).cast("bigint")
    return report.where(F.col("copies") >= 2).select(
        "symbol", "trade_id", F.col("copies").cast("bigint").alias("copies"), "arrivals",
        "first_ingest", "last_ingest", delay.alias("redelivery_delay_ms"),
    )


def trade_id_gaps(ticks: DataFrame, id_chunk: int = ID_CHUNK) -> DataFrame:
    """Missing trade ids per symbol: consecutive distinct ids more than 1 apart.

    Rows with invalid amounts still count as present.
    """
    ids = ticks.select("symbol", "trade_id").where(F.col("trade_id").isNotNull()).distinct()
    paired = previous_in_order(ids, ["symbol"], "trade_id", id_chunk, ["trade_id"])
    gaps = paired.where(F.col("trade_id") - F.col("prev_trade_id") > 1)
    return gaps.select(
        "symbol",
        F.col("prev_trade_id").alias("after_id"),
        F.col("trade_id").alias("before_id"),
        (F.col("trade_id") - F.col("prev_trade_id") - 1).alias("missing"),
    )


def unknown_symbol_trades(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Traded symbols that the symbol list lacks or does not mark as TRADING."""
    per_symbol = ticks.groupBy("symbol").agg(
        F.count_distinct("trade_id").alias("trades"),
        F.min("trade_time").alias("_first"),
        F.max("trade_time").alias("_last"),
    )
    listed = symbols.select("symbol", "status")
    joined = per_symbol.join(listed, "symbol", "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != "TRADING")).select(
        "symbol",
        F.col("status").isNotNull().alias("listed"),
        "status",
        "trades",
        epoch_ms_to_timestamp("_first").alias("first_trade_time"),
        epoch_ms_to_timestamp("_last").alias("last_trade_time"),
    )


def trade_rate_per_symbol(ticks: DataFrame) -> DataFrame:
    """Trades per second per symbol and UTC hour, with the span of trade ids in the hour."""
    hour_ms = interval_ms("1 hour")
    trades = ticks.select("symbol", "trade_id", "trade_time").dropDuplicates(["symbol", "trade_id"])
    hour = F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(hour_ms))
    return (
        trades.groupBy("symbol", epoch_ms_to_timestamp(hour).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            (F.max("trade_id") - F.min("trade_id") + 1).alias("id_span"),
        )
        .select("symbol", "hour_start", "trades", (F.col("trades") / 3600.0).alias("trades_per_second"), "id_span")
    )


def late_trades(ticks: DataFrame, delay: str | int = "5 seconds", chunk: str | int = "10 seconds") -> DataFrame:
    """Rows that arrived behind an event-time watermark, as a side output of late data.

    Rows are taken in ingest_time order. A row's watermark is the greatest
    trade_time among rows with a strictly earlier ingest_time, minus ``delay``;
    the row is late when its trade_time is below it. The running maximum is
    computed per ``chunk`` of ingest time plus one summary row per chunk, so
    no task sees more than one chunk of the stream.
    """
    delay_ms = interval_ms(delay)
    chunk_us = interval_ms(chunk) * 1000
    rows = ticks.select("symbol", "trade_id", "trade_time", "ingest_time",
                        F.unix_micros("ingest_time").alias("_arrival_us")).where(F.col("trade_time").isNotNull())
    with_max = running_max_before(rows, [], "_arrival_us", chunk_us, "trade_time", "_seen_max", inclusive=False)
    watermark = F.col("_seen_max") - F.lit(delay_ms)
    late = with_max.where(F.col("trade_time") < watermark)
    return late.select(
        "symbol", "trade_id",
        epoch_ms_to_timestamp("trade_time").alias("trade_time"),
        "ingest_time",
        epoch_ms_to_timestamp(watermark).alias("watermark"),
        (watermark - F.col("trade_time")).cast("bigint").alias("lateness_ms"),
    )
