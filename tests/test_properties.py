"""Properties that hold for any input: VWAP bounds, partitioning independence, sliding-window
totals, and the amount parser against Python's decimal module."""

from __future__ import annotations

import re
from decimal import Decimal

from compare import assert_same_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow.functions.amounts import decimal_amount
from tradeflow.operators import ticks, vwap
from tradeflow.sources.tables import read_table


def test_vwap_lies_between_lowest_and_highest_price(spark, small_dir):
    counted = ticks.counted_trades(read_table(spark, small_dir, "trade_ticks"))
    bars = vwap.interval_vwap(counted)
    bounds = counted.groupBy(F.window("trade_time", "10 seconds").start.alias("window_start"), "symbol").agg(
        F.min("price").cast("double").alias("lo"), F.max("price").cast("double").alias("hi"))
    joined = bars.join(bounds, ["window_start", "symbol"])
    assert joined.count() == bars.count()
    outside = joined.where("vwap < lo or vwap > hi")
    assert outside.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "trade_ticks")
    one = vwap.cumulative_vwap(ticks.counted_trades(raw.coalesce(1))).toPandas()
    many = vwap.cumulative_vwap(ticks.counted_trades(raw.repartition(13))).toPandas()
    assert_same_rows(one, many, rel=0, abs_tol=0)


def test_sliding_totals_are_twice_the_cumulative_sums(spark, small_dir):
    counted = ticks.counted_trades(read_table(spark, small_dir, "trade_ticks"))
    totals = vwap.exact_window_totals(counted).select("symbol", "window_sum_qty", "vwap")
    cumulative = vwap.cumulative_vwap(counted).select("symbol", (F.col("sum_qty") * 2).alias("window_sum_qty"), "vwap")
    assert_same_rows(totals.toPandas(), cumulative.toPandas(), rel=1e-12)


PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})")


def _python_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    d = Decimal(t)
    return d if abs(d) < Decimal(10) ** 10 else None


amount_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE ,", max_size=14),
    st.decimals(allow_nan=False, allow_infinity=False, places=8, min_value=-10**11, max_value=10**11).map(str),
    st.from_regex(r"\s?[0-9]{1,11}\.[0-9]{0,10}\s?", fullmatch=True),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_amount_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_amount("t")).collect()]
    assert got == [_python_amount(t) for t in texts]
