"""Live trades beside past prices, and sums carried over chunk borders, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.operators.history import trades_vs_history
from tradeflow.operators.ordered import running_sums
from tradeflow.streaming import trades as streams

START = datetime(2026, 3, 2)
TRADE = "partition int, offset bigint, symbol string, trade_id bigint, trade_time timestamp, price decimal(18,8)"
HISTORY = "window_start timestamp, window_end timestamp, symbol string, vwap double"


def past(symbol, hour, vwap):
    return (START + timedelta(hours=hour), START + timedelta(hours=hour + 1), symbol, vwap)


def test_trades_take_the_last_closed_interval_with_a_price(spark):
    history = spark.createDataFrame([past("AB", 0, 2.0), past("AB", 1, None), past("AB", 50, 4.0), past("CD", 0, 1.0)], HISTORY)
    at = lambda k, symbol, hours, price="6": (0, k, symbol, k, None if hours is None else START + timedelta(hours=hours), price and Decimal(price))
    rows = [at(0, "AB", 0.5), at(1, "AB", 1), at(2, "AB", 2.5), at(3, "AB", 2.5), at(4, "AB", 51), at(5, "ab", 5), at(6, None, 5), at(7, "AB", None), at(8, "AB", 5, None)]
    found = {r.offset: (r.history_start, r.history_vwap, r.price_ratio) for r in trades_vs_history(spark.createDataFrame(rows, TRADE), history).collect()}
    none, first = (None, None, None), (START, 2.0, 3.0)
    assert found == {0: none, 1: first, 2: first, 3: first, 4: (START + timedelta(hours=50), 4.0, 1.5), 5: none}
    assert trades_vs_history(spark.createDataFrame([], TRADE), history).count() == 0


def test_running_sums_match_direct_sums(spark):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), draw.randrange(100), draw.choice([None, 1, 5, -2])) for _ in range(300)]
    found = running_sums(spark.createDataFrame(rows, "k string, at bigint, v bigint"), ["k"], "at", 7, ["v"]).collect()
    for r in found:
        values = [v for k, at, v in rows if k == r.k and at <= r.at and v is not None]
        assert r.total_v == (sum(values) if values else None)
    assert len(found) == len(rows)


def test_the_live_comparison_resumes_without_repeats(spark, small_dir, scratch_dir):
    """Started twice over a growing folder, the stream writes every accepted message once."""
    wire = spark.read.parquet(f"{small_dir}/trade_wire.parquet")
    middle = wire.agg(F.percentile_approx("offset", 0.5)).first()[0]
    history = spark.createDataFrame([past("KBTUSDQ", 0, 2.0)], HISTORY)
    history.write.parquet(f"{scratch_dir}/history")
    for part in (wire.where(F.col("offset") < middle), wire.where(F.col("offset") >= middle)):
        part.write.mode("append").parquet(f"{scratch_dir}/topic")
        records = spark.readStream.schema(wire.schema).parquet(f"{scratch_dir}/topic")
        query = streams.live_trades_vs_history(
            spark, records, f"{scratch_dir}/history", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    columns = ["partition", "offset", "symbol", "history_vwap"]
    found = spark.read.parquet(f"{scratch_dir}/out").select(columns)
    expected = trades_vs_history(streams.parsed_wire(wire), history).select(columns)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
