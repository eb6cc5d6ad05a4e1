"""Archiving landed trade files into a typed table partitioned by trade date."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.amounts import utc_date_of_timestamp
from tradeflow.operators import ticks

ARCHIVE_COLUMNS = [
    "symbol", "trade_id", "trade_time", "event_time", "price", "qty", "notional", "buyer_order_id",
    "seller_order_id", "buyer_is_maker", "ingest_time", "trade_date",
]
TRADE_KEY = ["trade_date", "symbol", "trade_id"]


def archive_trade_ticks(spark: SparkSession, landed: DataFrame, archive: str, quarantine: str) -> int:
    """Merges landed rows into the archive; returns the number of trades added.

    Valid rows (amounts parse, price > 0, qty >= 0) are typed and reduced to
    one row per (symbol, trade_id), the earliest arrival. Only the archive's
    partitions of the loaded trade dates are read. Trades not yet archived are
    appended, partitioned by ``trade_date``; where the load brings an earlier
    copy of an archived trade, that date is rewritten with the earlier
    ``ingest_time``. So reruns, overlaps and the order of loads do not matter.
    Invalid rows go to ``quarantine`` with the first failed rule as reason,
    each once however often it is loaded.
    """
    typed = ticks.typed_ticks(landed).where(ticks.valid_amounts())
    w = Window.partitionBy("symbol", "trade_id").orderBy(F.col("ingest_time").asc_nulls_last())
    firsts = typed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    firsts = firsts.withColumn("trade_date", utc_date_of_timestamp("trade_time")).select(*ARCHIVE_COLUMNS).checkpoint()
    stored = _stored(spark, archive)
    new = firsts
    if stored is not None:
        stored = stored.where(_on_dates(firsts)).select(*ARCHIVE_COLUMNS)
        archived = stored.select(*TRADE_KEY, F.col("ingest_time").alias("known"))
        new = firsts.join(archived, _same_trade(firsts, archived), "left_anti").checkpoint()
        _keep_earlier_arrivals(firsts, archived, stored, archive)
    added = new.count()
    new.write.mode("append").partitionBy("trade_date").parquet(archive)
    rejects = ticks.quarantine_bad_ticks(landed)
    held = _stored(spark, quarantine)
    if held is not None:
        rejects = rejects.exceptAll(held.select(rejects.columns)).checkpoint()
    rejects.write.mode("append").parquet(quarantine)
    return added


def _on_dates(trades: DataFrame) -> Column:
    """Filter for the trade dates that occur in ``trades``, a few per load, so that only their partitions are read."""
    dates = [row[0] for row in trades.select("trade_date").distinct().collect()]
    listed = F.col("trade_date").isin([d for d in dates if d is not None])
    return listed | F.col("trade_date").isNull() if None in dates else listed


def _same_trade(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows are copies of one trade; a null part of the key equals a null."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in TRADE_KEY])


def _keep_earlier_arrivals(firsts: DataFrame, archived: DataFrame, stored: DataFrame, archive: str) -> None:
    """Rewrites the dates on which ``firsts`` holds earlier copies of archived trades."""
    sooner = F.coalesce(firsts["ingest_time"] < archived["known"],
                        archived["known"].isNull() & firsts["ingest_time"].isNotNull())
    earlier = firsts.join(archived, _same_trade(firsts, archived) & sooner, "left_semi")
    earlier = earlier.select(*TRADE_KEY, F.col("ingest_time").alias("earlier")).checkpoint()
    if earlier.isEmpty():
        return
    old = stored.where(_on_dates(earlier))
    merged = old.join(earlier, _same_trade(old, earlier), "left").select(
        *[F.coalesce("earlier", "ingest_time").alias(c) if c == "ingest_time" else old[c] for c in ARCHIVE_COLUMNS])
    # The same partitions are read and replaced, so the merged rows are stored elsewhere first.
    merged.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("trade_date").parquet(archive)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """What is stored at ``path``; None only where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS)
