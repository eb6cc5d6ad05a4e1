"""A few made-up trades of two symbols, with expected values from exact fractions."""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import cross, stats, ticks, vwap

BASE = 1_772_582_400  # epoch seconds, a multiple of ten

# symbol, seconds after BASE, price, quantity
TRADES = [
    ("KBTUSDQ", 0, "500.25", "0.5"), ("QOLKBT", 1, "0.00031", "40"), ("KBTUSDQ", 1, "500.75", "1.25"),
    ("KBTUSDQ", 3, "501", "0.125"), ("KBTUSDQ", 5, "499.5", "2"), ("QOLKBT", 5, "0.00032", "15.5"),
    ("QOLKBT", 7, "0.0003", "100"), ("KBTUSDQ", 7, "502", "0.75"), ("KBTUSDQ", 9, "503.5", "0.0625"),
    ("QOLKBT", 9, "0.00033", "8"), ("QOLKBT", 11, "0.00034", "1"),
]


def sums(trades):
    """Notional and quantity per symbol."""
    out = {}
    for symbol, _, price, qty in trades:
        n, q = out.get(symbol, (0, 0))
        out[symbol] = (n + Fraction(price) * Fraction(qty), q + Fraction(qty))
    return out


def rates(seconds, legs=("KBTUSDQ", "QOLKBT"), every=True):
    """Product of the legs' VWAPs per interval."""
    out = {}
    for start in range(0, 12, seconds):
        found = sums(t for t in TRADES if start <= t[1] < start + seconds)
        if found and (len(found) == len(legs) or not every):
            product = Fraction(1)
            for n, q in found.values():
                product *= n / q
            out[start] = product
    return out


@pytest.fixture(scope="module")
def counted(spark):
    rows = [("trade", (BASE + s) * 1000, symbol, i, price, qty, 1, 2, (BASE + s) * 1000, True, True)
            for i, (symbol, s, price, qty) in enumerate(TRADES)]
    table = spark.createDataFrame(rows, "event_type string, event_time bigint, symbol string, trade_id bigint, "
                                        "price string, qty string, buyer_order_id bigint, seller_order_id bigint, "
                                        "trade_time bigint, buyer_is_maker boolean, ignore_flag boolean")
    return ticks.counted_trades(table.withColumn("ingest_time", F.timestamp_millis("trade_time")))


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame([("QOLUSDQ", 1, "QOLKBT"), ("QOLUSDQ", 2, "KBTUSDQ")], "target string, leg_no int, symbol string")


def test_cumulative_vwap(counted):
    got = {r["symbol"]: r for r in vwap.cumulative_vwap(counted).collect()}
    for symbol, (n, q) in sums(TRADES).items():
        assert got[symbol]["sum_notional"] == pytest.approx(float(n), rel=1e-12)
        assert got[symbol]["vwap"] == pytest.approx(float(n / q), rel=1e-12)


def test_sliding_windows_and_totals(counted):
    got = {(int(r["window_start"].timestamp()) - BASE, r["symbol"]): r for r in vwap.sliding_sums(counted).collect()}
    for start in (-5, 0, 5, 10):
        for symbol, (n, q) in sums(t for t in TRADES if start <= t[1] < start + 10).items():
            assert got[start, symbol]["sum_notional"] == pytest.approx(float(n), rel=1e-12)
            assert got[start, symbol]["sum_qty"] == pytest.approx(float(q), rel=1e-12)
    totals = {r["symbol"]: r for r in vwap.exact_window_totals(counted).collect()}
    for symbol, (_, q) in sums(TRADES).items():
        assert totals[symbol]["window_sum_qty"] == pytest.approx(2 * float(q), rel=1e-12)


@pytest.mark.parametrize("every", [True, False])
def test_running_stats(counted, routes, every):
    table = cross.cross_rate(vwap.interval_vwap(counted, "2 seconds"), routes, require_all_legs=every)
    rows = stats.running_stats(table).orderBy("window_start").collect()
    expected = rates(2, every=every)
    assert [int(r["window_start"].timestamp()) - BASE for r in rows] == list(expected)
    seen = []
    for row, rate in zip(rows, expected.values()):
        seen.append(rate)
        mean = sum(seen) / len(seen)
        assert row["cross_rate"] == pytest.approx(float(rate), rel=1e-12)
        assert row["mean"] == pytest.approx(float(mean), rel=1e-9)
        if len(seen) > 1:
            assert row["stddev"] == pytest.approx(sqrt(sum((x - mean) ** 2 for x in seen) / (len(seen) - 1)), rel=1e-6)
            assert row["last_deviation"] == pytest.approx(float(abs(mean - rate)) / sqrt(len(seen) - 1), rel=1e-6)
        else:
            assert row["stddev"] is None and row["last_deviation"] is None


def test_a_jump_after_a_small_spread_alerts(spark):
    rates = [1.0, 1.000001, 0.999999, 1.0, 5000.0]
    for step in (10, 86_400 // 4):  # the jump in the same chunk of history, and in a new one
        table = spark.createDataFrame([("A", BASE + k * step, rate) for k, rate in enumerate(rates)], "target string, s bigint, cross_rate double")
        alerts = stats.cross_rate_alerts(table.select("target", F.timestamp_seconds("s").alias("window_start"), "cross_rate")).collect()
        assert [r["cross_rate"] for r in alerts] == [5000.0]


def test_combine_vwaps_seed_applied_once(counted, routes):
    got = cross.combine_vwaps(vwap.interval_vwap(counted.repartition(7), "2 seconds"), routes).collect()
    for r in got:
        assert r["n_values"] in (1, 2)
        if r["n_values"] == 1:
            assert r["seeded_sum"] == pytest.approx(1 + r["product"])
