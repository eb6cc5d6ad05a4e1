"""Jobs valuing trades in USDQ, walking conversion routes and summarising orders and delays."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import accounts, history, orders, patterns, quantiles, routes, ticks, usdq, vwap
from tradeflow.sources.tables import ORDER_ACCOUNTS, SYMBOLS, TRADE_TICKS, VWAP_FEED, read_table
from tradeflow.streaming.checkpoints import query_dir


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_TICKS)


def _symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SYMBOLS)


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.counted_trades(_ticks(spark, data_dir))


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_fill_summary(_counted(spark, data_dir))


def price_jump_trades(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    return orders.price_jump_trades(_counted(spark, data_dir), threshold)


def trade_bursts(spark: SparkSession, data_dir: str, gap: str = "5 seconds") -> DataFrame:
    return orders.trade_bursts(_counted(spark, data_dir), gap)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_distinct_orders(_ticks(spark, data_dir))


def approx_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_price_median(_counted(spark, data_dir))


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.ingest_latency_quantiles(_ticks(spark, data_dir))


def usdq_trade_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return usdq.usdq_trade_value(_counted(spark, data_dir), _symbols(spark, data_dir))


def usdq_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return usdq.usdq_volume_daily(usdq_trade_value(spark, data_dir), _symbols(spark, data_dir))


def top_symbols_by_notional(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return usdq.top_symbols_by_notional(usdq_trade_value(spark, data_dir), k)


def route_discovery(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    return routes.route_discovery(_symbols(spark, data_dir), max_hops)


def implied_usdq_values(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    paths = route_discovery(spark, data_dir, max_hops)
    return routes.implied_usdq_values(paths, vwap.cumulative_vwap(_counted(spark, data_dir)))


def arbitrage_triangles(spark: SparkSession, data_dir: str, interval: str = "1 minute") -> DataFrame:
    return routes.arbitrage_triangles(vwap.interval_vwap(_counted(spark, data_dir), interval), _symbols(spark, data_dir))


def indirect_market_makers(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    owners = read_table(spark, data_dir, ORDER_ACCOUNTS)
    return accounts.indirect_market_makers(_counted(spark, data_dir), owners, _symbols(spark, data_dir), interval)


def published_vwap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.published_vwap_audit(read_table(spark, data_dir, VWAP_FEED), _counted(spark, data_dir))


def accounts_in_two_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.accounts_in_two_markets(order_fill_summary(spark, data_dir), read_table(spark, data_dir, ORDER_ACCOUNTS))


def account_realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_realised_profit(_counted(spark, data_dir), read_table(spark, data_dir, ORDER_ACCOUNTS))


def dominant_accounts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return accounts.dominant_accounts(_counted(spark, data_dir), read_table(spark, data_dir, ORDER_ACCOUNTS), share)


def price_reversals(spark: SparkSession, data_dir: str, min_rises: int = 3) -> DataFrame:
    return patterns.price_reversals(_counted(spark, data_dir), min_rises)


def volume_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usdq.volume_subtotals(_counted(spark, data_dir), _symbols(spark, data_dir))


def vwap_revisions(spark: SparkSession, data_dir: str, interval: str = "10 seconds", delay: str = "5 seconds") -> DataFrame:
    return vwap.vwap_revisions(_counted(spark, data_dir), interval, delay)


def market_correlation(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    return vwap.market_correlation(vwap.interval_vwap(_counted(spark, data_dir), interval), interval)


def period_price_quantiles(spark: SparkSession, data_dir: str, period_start: str | None = None, period_end: str | None = None,
                           summaries: str | None = None) -> DataFrame:
    """Price quantiles of a period of whole hours, from hourly sketches stored at ``summaries``.

    Without that path, the sketches are first written below the session's checkpoint folder.
    """
    if summaries is None:
        summaries = query_dir(spark, "price_summaries", uuid.uuid4().hex)
        quantiles.hourly_price_sketches(_counted(spark, data_dir)).write.parquet(summaries)
    bounds = [None if t is None else F.lit(t).cast("timestamp") for t in (period_start, period_end)]
    return quantiles.price_quantiles(spark.read.parquet(summaries), *bounds)
