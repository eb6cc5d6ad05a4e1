"""Jobs that group every trade: sliding sums start from panes, and the duplicate report keeps its partitions small."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from plain import START, TRADES, some_trades

from tradeflow.operators.ticks import duplicate_trade_report
from tradeflow.operators.vwap import sliding_sums


def test_sliding_sums_repeat_panes_and_not_trades(spark, capsys):
    trades = some_trades(5, 400, symbols=3)
    got = sliding_sums(spark.createDataFrame(trades, TRADES), "10 seconds", "4 seconds")
    expected = defaultdict(lambda: [0, Decimal(0)])
    for symbol, _, at, _, qty, *_ in trades:
        second = int(at.timestamp())
        for start in range(second - second % 4, second - 10, -4):
            if at.timestamp() < start + 10:
                expected[symbol, start][0] += 1
                expected[symbol, start][1] += qty
    assert {(r.symbol, int(r.window_start.timestamp())): (r.trades, r.sum_qty) for r in got.collect()} == {
        k: (n, float(q)) for k, (n, q) in expected.items()}

    got.explain()
    below = capsys.readouterr().out.split("Expand", 1)[1]
    assert "HashAggregate" in below  # added up before they are repeated per window


def test_duplicate_report_keeps_the_number_of_partitions(spark):
    rows = [("A", i % 50, START + timedelta(seconds=i)) for i in range(100)]
    report = duplicate_trade_report(spark.createDataFrame(rows, "symbol string, trade_id long, ingest_time timestamp"))
    assert report.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.trade_id, r.copies, r.redelivery_delay_ms) for r in report.collect()} == {(i, 2, 50_000) for i in range(50)}
