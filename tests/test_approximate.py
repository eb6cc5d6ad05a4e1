"""Sketch-based reports stay within their stated error of exact answers computed in pandas."""

from __future__ import annotations

import numpy as np

from tradeflow.plans import market
from tradeflow.sources.tables import read_table


def _rank_ok(values: np.ndarray, reported: float, q: float, tolerance: float) -> bool:
    """The reported value occurs in the group and its rank lies within tolerance of rank q."""
    values = np.sort(values)
    n = len(values)
    if not np.isclose(values, reported, rtol=1e-12, atol=0).any():
        return False
    lo = np.searchsorted(values, reported, side="left")
    hi = np.searchsorted(values, reported, side="right") - 1
    target = q * (n - 1)
    slack = max(1.0, tolerance * n)
    return lo - slack <= target <= hi + slack


def test_distinct_orders_within_five_percent(spark, small_dir):
    got = market.approx_distinct_orders(spark, small_dir).toPandas()
    ticks = read_table(spark, small_dir, "trade_ticks").toPandas()
    ticks["trade_date"] = (ticks["trade_time"] // 86_400_000).astype("int64")
    exact = ticks.groupby(["symbol", "trade_date"]).agg(
        exact_trades=("trade_id", "nunique"), buy=("buyer_order_id", "nunique"), sell=("seller_order_id", "nunique"))
    got["trade_date"] = (got["trade_date"].astype("datetime64[ns]").astype("int64") // 86_400_000_000_000)
    merged = got.merge(exact.reset_index(), on=["symbol", "trade_date"])
    assert len(merged) == len(got) == len(exact)
    assert (merged["trades"] == merged["exact_trades"]).all()
    for col, ex in (("buy_orders", "buy"), ("sell_orders", "sell")):
        err = (merged[col] - merged[ex]).abs()
        allowed = np.where(merged[ex] < 20, 1, 0.05 * merged[ex])
        assert (err <= allowed).all()


def test_price_quartiles_are_prices_near_their_rank(spark, small_dir):
    from tradeflow.operators import ticks as tick_ops

    got = market.approx_price_median(spark, small_dir).toPandas()
    counted = tick_ops.counted_trades(read_table(spark, small_dir, "trade_ticks")).toPandas()
    counted["hour"] = counted["trade_time"].dt.floor("h")
    groups = {k: g["price"].astype(float).to_numpy() for k, g in counted.groupby(["symbol", "hour"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        values = groups[(r.symbol, r.hour_start)]
        assert r.trades == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, v, q, 0.01), (r.symbol, r.hour_start, q, v)


def test_delay_quantiles_are_delays_near_their_rank(spark, small_dir):
    got = market.ingest_latency_quantiles(spark, small_dir).toPandas()
    ticks = read_table(spark, small_dir, "trade_ticks").toPandas()
    first = ticks.groupby(["symbol", "trade_id"]).agg(ingest=("ingest_time", "min"), t=("trade_time", "min"))
    ingest = first["ingest"]
    if getattr(ingest.dt, "tz", None) is not None:
        ingest = ingest.dt.tz_convert("UTC").dt.tz_localize(None)
    micros = ingest.astype("datetime64[us]").astype("int64")
    first["delay"] = np.floor((micros - first["t"] * 1000) / 1000)
    per_symbol = {s: g["delay"].to_numpy() for s, g in first.reset_index().groupby("symbol")}
    for r in got.itertuples():
        values = per_symbol[r.symbol]
        assert r.trades == len(values)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(values, v, q, 0.01), (r.symbol, q, v)
