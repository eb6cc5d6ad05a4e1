"""Stored tables of a data folder, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_TICKS = "trade_ticks"
TRADE_WIRE = "trade_wire"
VWAP_FEED = "vwap_feed"
SYMBOLS = "symbols"
CROSS_ROUTES = "cross_routes"
ORDER_ACCOUNTS = "order_accounts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` as a DataFrame; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a stored table, for streaming readers that need it up front."""
    return read_table(spark, data_dir, name).schema
