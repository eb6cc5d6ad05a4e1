"""Result messages round-trip; the forecast uses only earlier intervals."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tradeflow.operators import stats
from tradeflow.plans import landed


def test_forecast_matches_pandas(spark, small_dir):
    rates = landed.cross_rate(spark, small_dir, "1 hour")
    got = stats.cross_rate_forecast(rates, k=3).toPandas().sort_values(["target", "window_start"])
    pdf = rates.toPandas().sort_values(["target", "window_start"])
    out = []
    for _, g in pdf.groupby("target"):
        r = g["cross_rate"].to_numpy()
        logs = np.log(r[1:] / r[:-1])
        for i in range(len(r)):
            if i == 0:
                out.append(np.nan)
                continue
            window = logs[max(0, i - 1 - 3):i - 1]
            out.append(r[i - 1] * np.exp(window.mean()) if len(window) else np.nan)
    np.testing.assert_allclose(got["forecast"].astype(float).to_numpy(), np.array(out), rtol=1e-9)


def test_text_interval_round_trip(spark, tmp_path):
    from tradeflow.streaming.sinks import write_interval_text
    from tradeflow.streaming.trades import read_interval_text

    df = spark.createDataFrame(pd.DataFrame({"window_start": pd.to_datetime(["2026-03-02 00:00:10"]),
                                             "symbol": ["A,\n\"B"], "vwap": [7.48644393241e-06]}))
    write_interval_text(df, str(tmp_path / "t"))
    back = read_interval_text(spark, str(tmp_path / "t"), df.schema).collect()[0]
    assert back["symbol"] == "A,\n\"B" and back["vwap"] == pytest.approx(7.48644393241e-06, rel=1e-15)


def test_interval_folders_are_written_by_several_tasks(spark, tmp_path):
    from tradeflow.streaming.sinks import write_interval_text

    write_interval_text(spark.range(40).selectExpr("timestamp_millis(id * 10000) AS window_start", "id"), str(tmp_path / "t"))
    written = [f.name.split("-")[1] for f in tmp_path.glob("t/interval_ms=*/part-*")]
    assert len(written) == 40 and len(set(written)) > 1
