"""Trade functions in users' SQL, on a table and on a stream of the same rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tradeflow.functions.registered import register_trade_functions

QUERY = """
    SELECT symbol, max(notional(price, qty)) AS largest,
           vwap(sum(notional(price, qty)), sum(priced_qty(price, qty))) AS vwap,
           vwap(sum(notional(price, qty)), sum(priced_qty(price, qty)), min(price), max(price)) AS held
    FROM {view} GROUP BY symbol
"""
# Rows made up for the test: a repeat, missing amounts, amounts that cancel out, and one tiny price.
ROWS = [
    ("A", "2", "3"), ("A", "2", "3"), ("A", "5", "1"), ("A", None, "100"), ("A", "7", None),
    ("B", None, "1"), ("B", "1", None), ("C", "4", "1"), ("C", "4", "-1"), ("D", "0.00000528", "17.1"), (None, "1", "1"),
]


@pytest.fixture
def trades(spark):
    register_trade_functions(spark)
    text = spark.createDataFrame(ROWS, "symbol string, price string, qty string")
    return text.selectExpr("symbol", "cast(price as decimal(18,8)) price", "cast(qty as decimal(18,8)) qty")


def check(rows):
    found = {r.symbol: (r.largest, r.vwap, r.held) for r in rows}
    assert found["A"] == (Decimal(6), 17 / 7, 17 / 7)
    assert found["B"] == (None, None, None)
    assert found["C"] == (Decimal(4), None, None)
    assert found["D"][2] == 5.28e-06
    assert found[None] == (Decimal(1), 1.0, 1.0)
    assert len(found) == 5


def test_functions_on_a_table(spark, trades):
    trades.createOrReplaceTempView("stored_trades")
    check(spark.sql(QUERY.format(view="stored_trades")).collect())


def test_functions_on_a_stream(spark, trades, scratch_dir):
    trades.repartition(3).write.parquet(scratch_dir + "/in")
    spark.readStream.schema(trades.schema).option("maxFilesPerTrigger", 1).parquet(scratch_dir + "/in").createOrReplaceTempView("live_trades")
    writer = spark.sql(QUERY.format(view="live_trades")).writeStream.outputMode("complete").format("memory").queryName("functions_on_a_stream")
    query = writer.option("checkpointLocation", scratch_dir + "/ckpt").trigger(availableNow=True).start()
    query.awaitTermination(60)
    check(spark.table("functions_on_a_stream").collect())
