"""Chunked ordered scans equal a plain per-key scan, also with one key holding most rows
and with chunks far smaller than a key's range."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tradeflow.operators.ordered import previous_in_order, running_max_before


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    n = 3000
    keys = np.where(rng.random(n) < 0.7, "HOT", rng.choice(["A", "B", "C"], n))
    order = rng.choice(np.arange(0, 50_000), n, replace=False)
    value = rng.integers(-1000, 1000, n).astype(float)
    value[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"k": keys, "o": order.astype("int64"), "v": value})
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k string, o bigint, v double")


@pytest.mark.parametrize("width", [7, 1000, 1 << 30])
def test_previous_in_order(rows, width):
    pdf, df = rows
    got = previous_in_order(df, ["k"], "o", width, ["o", "v"]).toPandas().sort_values(["k", "o"])
    exp = pdf.sort_values(["k", "o"]).copy()
    exp["prev_o"] = exp.groupby("k")["o"].shift()
    exp["prev_v"] = exp.groupby("k")["v"].shift()
    np.testing.assert_array_equal(got["prev_o"].astype(float).to_numpy(), exp["prev_o"].to_numpy())
    np.testing.assert_array_equal(got["prev_v"].astype(float).to_numpy(), exp["prev_v"].to_numpy())


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("width", [5, 10_000])
def test_running_max(rows, inclusive, width):
    pdf, df = rows
    got = running_max_before(df, ["k"], "o", width, "v", "m", inclusive).toPandas().sort_values(["k", "o"])
    exp = pdf.sort_values(["k", "o"]).copy()
    running = exp.groupby("k")["v"].cummax() if inclusive else exp.groupby("k")["v"].transform(
        lambda s: s.cummax().shift())
    # cummax skips NaN but leaves NaN in place; carry the last maximum forward per key.
    exp["m"] = running.groupby(exp["k"]).ffill() if inclusive else running
    if not inclusive:
        exp["m"] = exp.groupby("k")["v"].transform(lambda s: s.cummax().ffill().shift())
    np.testing.assert_array_equal(got["m"].astype(float).to_numpy(), exp["m"].to_numpy())


@pytest.mark.parametrize("chunk", ["1 second", "7 seconds", "1 day"])
def test_bursts_do_not_depend_on_chunk_width(spark, small_dir, chunk):
    from compare import assert_same_rows

    from tradeflow.operators import orders, ticks
    from tradeflow.sources.tables import read_table

    counted = ticks.counted_trades(read_table(spark, small_dir, "trade_ticks"))
    got = orders.trade_bursts(counted, chunk=chunk).toPandas()
    reference = orders.trade_bursts(counted, chunk="3650 days").toPandas()
    assert_same_rows(got, reference)


@pytest.mark.parametrize("chunk", ["1 second", "1 day"])
def test_usdq_conversion_does_not_depend_on_chunk_width(spark, small_dir, chunk):
    from compare import assert_same_rows

    from tradeflow.operators import ticks, usdq
    from tradeflow.sources.tables import read_table

    counted = ticks.counted_trades(read_table(spark, small_dir, "trade_ticks"))
    symbols = read_table(spark, small_dir, "symbols")
    got = usdq.usdq_trade_value(counted, symbols, chunk=chunk).toPandas()
    reference = usdq.usdq_trade_value(counted, symbols, chunk="3650 days").toPandas()
    assert_same_rows(got, reference)


@pytest.mark.parametrize("chunk", ["1 minute", "1 hour"])
def test_running_stats_do_not_depend_on_chunk_width(spark, small_dir, chunk):
    from compare import assert_same_rows

    from tradeflow.operators import stats
    from tradeflow.plans import landed

    rates = landed.cross_rate_any_legs(spark, small_dir)
    got = stats.running_stats(rates, chunk=chunk).toPandas()
    reference = stats.running_stats(rates, chunk="3650 days").toPandas()
    assert_same_rows(got, reference, rel=1e-9)
    alerts = stats.cross_rate_alerts(rates, chunk=chunk).toPandas()
    assert_same_rows(alerts, stats.cross_rate_alerts(rates, chunk="3650 days").toPandas(), rel=1e-9)
