"""tradeflow: market-trade analytics on Spark.

Parses raw trade messages, computes volume-weighted average prices (VWAP)
per symbol over tumbling, sliding and cumulative windows, derives synthetic
cross rates from leg symbols, keeps running statistics of those rates and
publishes results to topics, files or the console. The same DataFrame
functions serve stored tables and Structured Streaming input.
"""

__version__ = "0.1.0"
