"""Jobs over landed trade rows (``trade_ticks``), the symbol list and the route table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.functions.amounts import utc_date_of_timestamp
from tradeflow.functions.registered import register_trade_functions
from tradeflow.operators import cross, stats, ticks, vwap
from tradeflow.sources.tables import CROSS_ROUTES, SYMBOLS, TRADE_TICKS, read_table


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_TICKS)


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CROSS_ROUTES)


def counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.counted_trades(_ticks(spark, data_dir))


def leg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted trades of route leg symbols only; other symbols are dropped before the shuffle."""
    return ticks.counted_trades(_ticks(spark, data_dir), cross.leg_symbols(_routes(spark, data_dir)))


def typed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.typed_ticks(_ticks(spark, data_dir))


def quarantine_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.quarantine_bad_ticks(_ticks(spark, data_dir))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.dedupe_trades(_ticks(spark, data_dir))


def duplicate_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.duplicate_trade_report(_ticks(spark, data_dir))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.trade_id_gaps(_ticks(spark, data_dir))


def unknown_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.unknown_symbol_trades(_ticks(spark, data_dir), read_table(spark, data_dir, SYMBOLS))


def trade_rate_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.trade_rate_per_symbol(_ticks(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    return ticks.late_trades(_ticks(spark, data_dir), delay)


def interval_vwap(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    return vwap.interval_vwap(counted(spark, data_dir), interval)


def interval_vwap_arrival(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    return vwap.interval_vwap(counted(spark, data_dir), interval, time_col="ingest_time")


def cumulative_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return vwap.cumulative_vwap(counted(spark, data_dir))


def sliding_sums(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    return vwap.sliding_sums(counted(spark, data_dir), size, slide)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vwap.exact_window_totals(counted(spark, data_dir))


def vwap_by_maker_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return vwap.vwap_by_maker_side(counted(spark, data_dir))


def leg_interval_vwap(spark: SparkSession, data_dir: str, interval: str) -> DataFrame:
    return vwap.interval_vwap(leg_trades(spark, data_dir), interval)


def cross_rate(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    return cross.cross_rate(leg_interval_vwap(spark, data_dir, interval), _routes(spark, data_dir))


def cross_rate_any_legs(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    return cross.cross_rate(leg_interval_vwap(spark, data_dir, interval), _routes(spark, data_dir),
                            require_all_legs=False)


def combine_vwaps(spark: SparkSession, data_dir: str, interval: str = "10 seconds", how: str = "both") -> DataFrame:
    return cross.combine_vwaps(leg_interval_vwap(spark, data_dir, interval), _routes(spark, data_dir), how)


def leg_coverage(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    return cross.leg_coverage(leg_interval_vwap(spark, data_dir, interval), _routes(spark, data_dir))


def cross_vs_direct_spread(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    rates = cross_rate(spark, data_dir, interval)
    return cross.cross_vs_direct_spread(rates, interval_vwap(spark, data_dir, interval))


def maker_volume_per_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross.maker_volume_per_leg(leg_trades(spark, data_dir), _routes(spark, data_dir))


def running_stats(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    return stats.running_stats(cross_rate(spark, data_dir, interval))


def running_stats_any_legs(spark: SparkSession, data_dir: str, interval: str = "10 seconds") -> DataFrame:
    rates = cross_rate_any_legs(spark, data_dir, interval)
    out = stats.running_stats(rates, extra=("n_legs",))
    return out.select("target", "window_start", "n_legs", "cross_rate", "n", "sum", "mean", "last_deviation", "stddev")


def rolling_stddev(spark: SparkSession, data_dir: str, interval: str = "10 seconds", k: int = 10) -> DataFrame:
    return stats.rolling_stddev(cross_rate(spark, data_dir, interval), k)


def cross_rate_alerts(spark: SparkSession, data_dir: str, interval: str = "10 seconds", k: float = 3.0) -> DataFrame:
    return stats.cross_rate_alerts(cross_rate(spark, data_dir, interval), k)


TRADE_VIEW = "trades"

SYMBOL_SUMMARY_SQL = f"""
    SELECT symbol,
           count(*) AS trades,
           CAST(sum(price * qty) AS DOUBLE) AS sum_notional,
           CAST(sum(qty) AS DOUBLE) AS sum_qty,
           try_divide(CAST(sum(price * qty) AS DOUBLE), CAST(sum(qty) AS DOUBLE)) AS vwap,
           min(trade_time) AS first_trade_time,
           max(trade_time) AS last_trade_time
    FROM {TRADE_VIEW}
    GROUP BY symbol
"""


def expose_to_sql(df: DataFrame, view: str, show_schema: bool = False) -> DataFrame:
    """Registers a batch or streaming DataFrame as a temporary view for ``spark.sql``."""
    df.createOrReplaceTempView(view)
    if show_schema:
        df.printSchema()
    return df


def trade_sql_view(spark: SparkSession, data_dir: str, view: str = TRADE_VIEW) -> DataFrame:
    """Registers the counted trades as the temporary view ``view`` for users' own SQL and
    returns an example query over it: the per-symbol VWAP summary."""
    expose_to_sql(counted(spark, data_dir), view)
    return spark.sql(SYMBOL_SUMMARY_SQL.replace(f"FROM {TRADE_VIEW}", f"FROM {view}"))


DAILY_TRADES_SQL = """
    SELECT symbol,
           trade_date,
           CAST(max(notional(price, qty)) AS DOUBLE) AS largest_notional,
           vwap(sum(notional(price, qty)), sum(priced_qty(price, qty)), min(price), max(price)) AS vwap
    FROM {trades}
    GROUP BY symbol, trade_date
"""


def sql_trade_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the trade functions for users' SQL and returns an example query with them:
    each symbol's largest trade and VWAP per UTC day."""
    register_trade_functions(spark)
    trades = counted(spark, data_dir).withColumn("trade_date", utc_date_of_timestamp("trade_time"))
    return spark.sql(DAILY_TRADES_SQL, trades=trades)


def cross_rate_forecast(spark: SparkSession, data_dir: str, interval: str = "10 seconds", k: int = 10) -> DataFrame:
    return stats.cross_rate_forecast(cross_rate(spark, data_dir, interval), k)


def ohlcv_bars(spark: SparkSession, data_dir: str, interval: str = "1 minute") -> DataFrame:
    return vwap.ohlcv_bars(counted(spark, data_dir), interval)
