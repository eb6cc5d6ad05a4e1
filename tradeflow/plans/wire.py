"""Jobs over the raw trade topic (``trade_wire``) and the published results topic (``vwap_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import messages, results
from tradeflow.operators import feeds, ticks, vwap
from tradeflow.sources.tables import TRADE_TICKS, TRADE_WIRE, VWAP_FEED, read_table
from tradeflow.sources.topic import read_offset_range


def _wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_WIRE)


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_payload(_wire(spark, data_dir))


def parse_trades_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_trades_strict(messages.decode_payload(_wire(spark, data_dir)))


def parse_trades_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_trades_defaulted(messages.decode_payload(_wire(spark, data_dir)))


def reject_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.reject_invalid_messages(messages.decode_payload(_wire(spark, data_dir)))


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_quality_daily(_wire(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.offset_audit(_wire(spark, data_dir))


def replay_offset_range(spark: SparkSession, data_dir: str, partition: int = 0, start_offset: int = 0,
                        end_offset: int = 2**62, view: str = "replayed_trades") -> DataFrame:
    """VWAP per symbol over one partition's offset range ``[start_offset, end_offset)``.

    The parsed trades of the range are registered as the temporary view
    ``view`` for ad-hoc SQL, and the report itself is SQL over that view.
    """
    records = read_offset_range(_wire(spark, data_dir), partition, start_offset, end_offset)
    trades = messages.parse_trades_strict(messages.decode_payload(records))
    trades.createOrReplaceTempView(view)
    return spark.sql(replay_vwap_sql(view))


def replay_vwap_sql(view: str) -> str:
    """Per-symbol VWAP over the trades of ``view``; messages lacking symbol or an amount do not contribute."""
    return f"""
        SELECT symbol,
               count(*) AS trades,
               CAST(sum(price * qty) AS DOUBLE) AS sum_notional,
               CAST(sum(qty) AS DOUBLE) AS sum_qty,
               try_divide(CAST(sum(price * qty) AS DOUBLE), CAST(sum(qty) AS DOUBLE)) AS vwap,
               min(trade_time) AS first_trade_time,
               max(trade_time) AS last_trade_time
        FROM {view}
        WHERE symbol IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
        GROUP BY symbol
    """


def merge_trade_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed topic trades and typed landed trades in one table, tagged ``wire`` and ``ticks``."""
    wire = parse_trades_strict(spark, data_dir)
    landed = ticks.typed_ticks(read_table(spark, data_dir, TRADE_TICKS))
    return feeds.merge_trade_feeds({"wire": wire, "ticks": landed})


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative VWAP of every landed symbol as a publishable message."""
    counted = ticks.counted_trades(read_table(spark, data_dir, TRADE_TICKS))
    return results.encode_results(vwap.cumulative_vwap(counted))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VWAP_FEED)


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.decode_results(_feed(spark, data_dir))


def published_vwap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.published_vwap_hourly(_feed(spark, data_dir))


def read_results_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_results_latest(_feed(spark, data_dir))


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null raw value, unchanged and unkeyed, as a relay forwards it."""
    return _wire(spark, data_dir).where(F.col("value").isNotNull()).select(
        F.lit(None).cast("binary").alias("key"), "value"
    )
