"""Topic-level reports: offsets, published results and merged trade feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.amounts import interval_text
from tradeflow.functions.results import parse_number


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic and partition: record count, offset range and holes, empty values, time range."""
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"),
        F.count(F.when(empty, F.lit(1))).alias("empty_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _latest_usable(order_cols: list[str]):
    usable = F.col("vwap").isNotNull()
    ordering = F.struct(*[F.col(c) for c in order_cols])
    return F.max_by(F.when(usable, F.col("vwap")), F.when(usable, ordering))


def published_vwap_hourly(records: DataFrame) -> DataFrame:
    """Hourly history of published VWAPs per symbol: message count, usable values,
    min, max and the last usable value (greatest timestamp, then partition, then offset)."""
    decoded = records.select(
        F.col("key").cast("string").alias("symbol"), "timestamp", "partition", "offset",
        parse_number(F.col("value").cast("string")).alias("vwap"),
    )
    return decoded.groupBy(
        "symbol", F.window("timestamp", interval_text("1 hour"))["start"].alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("vwap").alias("usable"),
        F.min("vwap").alias("min_vwap"),
        F.max("vwap").alias("max_vwap"),
        _latest_usable(["timestamp", "partition", "offset"]).alias("last_vwap"),
    )


def read_results_latest(records: DataFrame) -> DataFrame:
    """Each symbol's latest usable published VWAP and when it was published."""
    decoded = records.select(
        F.col("key").cast("string").alias("symbol"), "timestamp", "partition", "offset",
        parse_number(F.col("value").cast("string")).alias("vwap"),
    )
    usable = F.col("vwap").isNotNull()
    order = F.when(usable, F.struct("timestamp", "partition", "offset"))
    latest = F.max_by(F.when(usable, F.struct(F.col("vwap"), F.col("timestamp"))), order)
    return decoded.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~usable, F.lit(1))).alias("bad_values"),
        latest.alias("_latest"),
    ).select("symbol", "messages", "bad_values", F.col("_latest.vwap").alias("vwap"),
             F.col("_latest.timestamp").alias("published_at"))


def merge_trade_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union of trade feeds matched by column name, tagged with their source; nothing is dropped."""
    columns = ["symbol", "trade_id", "trade_time", "price", "qty"]
    merged = None
    for name, feed in feeds.items():
        part = feed.select(F.lit(name).alias("source"), *columns)
        merged = part if merged is None else merged.unionByName(part)
    if merged is None:
        raise ValueError("no feeds to merge")
    return merged
