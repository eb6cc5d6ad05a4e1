"""Price quantiles from stored sketches and correlations between markets, against direct computation."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tradeflow.operators import ticks, vwap
from tradeflow.operators.quantiles import hourly_price_sketches, price_quantiles
from tradeflow.sources.tables import read_table


def test_quantiles_of_any_period(spark, small_dir, scratch_dir):
    trades = ticks.counted_trades(read_table(spark, small_dir, "trade_ticks")).withColumn("symbol", F.substring("symbol", -4, 4)).persist()
    hourly_price_sketches(trades).write.parquet(scratch_dir + "/sketches")
    stored = spark.read.parquet(scratch_dir + "/sketches")
    for start, end in ((None, None), ("2026-03-02 05:00:00", "2026-03-04 11:00:00"), ("2026-03-03 07:00:00", "2026-03-03 08:00:00")):
        period = trades
        if start:
            period = trades.where(F.col("trade_time").between(start, F.lit(end).cast("timestamp") - F.expr("interval 1 microsecond")))
        prices = {s: np.sort(p.price.astype(float)) for s, p in period.select("symbol", "price").toPandas().groupby("symbol")}
        bounds = [None if t is None else F.lit(t).cast("timestamp") for t in (start, end)]
        got = price_quantiles(stored, *bounds).collect()
        assert {r.symbol: r.trades for r in got} == {s: len(p) for s, p in prices.items()}
        for row in got:
            known = prices[row.symbol]
            for value, q in zip(row[2:], (0.05, 0.25, 0.5, 0.75, 0.95)):
                low, high = np.searchsorted(known, value, "left") + 1, np.searchsorted(known, value, "right")
                off = max(1, 0.01 * len(known))
                assert low <= high and low - off <= q * len(known) <= high + off


def test_correlation_equals_numpy(spark, small_dir):
    windows = vwap.interval_vwap(ticks.counted_trades(read_table(spark, small_dir, "trade_ticks")), "1 hour").persist()
    got = {(r.symbol_a, r.symbol_b): (r.common_returns, r.correlation) for r in vwap.market_correlation(windows, "1 hour").collect()}
    table = windows.toPandas().pivot(index="window_start", columns="symbol", values="vwap").astype(float).resample("1h").first()
    moves = np.log(table / table.shift(1))
    expected = {}
    for a, b in combinations(sorted(moves.columns), 2):
        both = moves[[a, b]].dropna()
        if len(both) >= 3:
            flat = (both.max() - both.min()).min() <= 1e-12
            expected[a, b] = (len(both), None if flat else np.corrcoef(both[a], both[b])[0, 1])
    assert got.keys() == expected.keys() and len(got) > 10
    for pair, (n, r) in expected.items():
        assert got[pair][0] == n and (got[pair][1] is None) == (r is None) and (r is None or abs(got[pair][1] - r) < 1e-8)


def test_steady_price_has_no_correlation(spark):
    vwaps = {"FLAT": [2.0] * 5, "RISE": [1.0, 2.0, 3.0, 5.0, 4.0], "TWIN": [10.0, 20.0, 30.0, 50.0, 40.0]}
    rows = [(f"2026-03-02 {hour:02}:00:00", symbol, v) for symbol, values in vwaps.items() for hour, v in enumerate(values)]
    windows = spark.createDataFrame(rows, "window_start string, symbol string, vwap double").withColumn("window_start", F.col("window_start").cast("timestamp"))
    got = {(r.symbol_a, r.symbol_b): (r.common_returns, r.correlation) for r in vwap.market_correlation(windows, "1 hour").collect()}
    assert got == {("FLAT", "RISE"): (4, None), ("FLAT", "TWIN"): (4, None), ("RISE", "TWIN"): (4, 1.0)}
