"""Landed trades as a catalog table laid out by trade identity."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.ticks import counted_trades
from tradeflow.sources.tables import TRADE_TICKS, read_table

IDENTITY = ["symbol", "trade_id"]


def store_by_identity(rows: DataFrame, table: str, buckets: int) -> DataFrame:
    """Write landed rows to the catalog table ``table``, all copies of a trade in one bucket, sorted.

    One shuffle here replaces one in every later job that removes copies, or that joins two such
    tables with equal ``buckets``. Trade ids spread a busy symbol over all buckets. An existing
    table of that name is replaced. Returns the table.
    """
    dealt = rows.repartition(buckets, *IDENTITY).sortWithinPartitions(*IDENTITY)
    dealt.write.bucketBy(buckets, *IDENTITY).sortBy(*IDENTITY).mode("overwrite").saveAsTable(table)
    return rows.sparkSession.table(table)


def trade_catalog(spark: SparkSession, data_dir: str, table: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store the landed trades and return the counted trades read from the table, each once and without a shuffle.

    The table gets a new name unless one is given, and as many buckets as the session has shuffle partitions.
    """
    name = table or f"landed_trades_{uuid.uuid4().hex}"
    stored = store_by_identity(read_table(spark, data_dir, TRADE_TICKS), name, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return counted_trades(stored)
