"""Strict parsing of every stored topic record equals a plain-Python parse of the same text."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tradeflow.plans import wire
from tradeflow.sources.tables import read_table

AMOUNT = re.compile(r"[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})")
EPOCH = dt.datetime(1970, 1, 1)
FIELDS = [("event_type", "e"), ("event_time", "E"), ("symbol", "s"), ("trade_id", "t"), ("price", "p"),
          ("qty", "q"), ("buyer_order_id", "b"), ("seller_order_id", "a"), ("trade_time", "T"),
          ("buyer_is_maker", "m"), ("ignore_flag", "M")]


def _amount(v):
    if v is None:
        return None
    text = (v if isinstance(v, str) else json.dumps(v)).strip(" ")
    if not AMOUNT.fullmatch(text):
        return "bad"
    try:
        d = Decimal(text)
    except InvalidOperation:
        return "bad"
    return d if abs(d) < Decimal(10) ** 10 else "bad"


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(v) if isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v.strip())) else None
    except ValueError:
        return None


def _bool(v):
    return v if isinstance(v, bool) else None


def _time(v):
    ms = _int(v)
    return None if ms is None else EPOCH + dt.timedelta(milliseconds=ms)


def brute_parse(text: str):
    """(accepted, fields) following the message rules: one JSON object, last repeated key wins."""
    try:
        obj = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    p, q = _amount(obj.get("p")), _amount(obj.get("q"))
    if p == "bad" or q == "bad":
        return False, None
    conv = {"event_type": lambda v: v if isinstance(v, str) else None, "symbol": lambda v: v if isinstance(v, str) else None,
            "event_time": _time, "trade_time": _time, "trade_id": _int, "buyer_order_id": _int,
            "seller_order_id": _int, "buyer_is_maker": _bool, "ignore_flag": _bool}
    fields = {name: conv[name](obj.get(key)) for name, key in FIELDS if name not in ("price", "qty")}
    fields["price"], fields["qty"] = p, q
    return True, fields


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_strict_parse_equals_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = read_table(spark, data_dir, "trade_wire").where(
        F.col("value").isNotNull() & (F.octet_length("value") > 0)).select("offset", F.col("value").cast("string"))
    parsed = {r["offset"]: r.asDict() for r in wire.parse_trades_strict(spark, data_dir).collect()}
    checked = 0
    for offset, text in records.collect():
        accepted, fields = brute_parse(text)
        if text.strip() != text.strip(" \t\r\n"):
            continue
        assert (offset in parsed) == accepted, (offset, text[:120])
        if accepted:
            got = parsed[offset]
            for name, value in fields.items():
                assert got[name] == value, (offset, name, got[name], value)
            checked += 1
    assert checked > 0


def test_merge_keeps_every_row(spark, small_dir):
    merged = wire.merge_trade_feeds(spark, small_dir)
    counts = {r["source"]: r["count"] for r in merged.groupBy("source").count().collect()}
    assert counts["wire"] == wire.parse_trades_strict(spark, small_dir).count()
    assert counts["ticks"] == read_table(spark, small_dir, "trade_ticks").count()


def test_replay_range_equals_python(spark, small_dir):
    records = read_table(spark, small_dir, "trade_wire")
    lo, hi = records.agg(F.percentile_approx("offset", [0.25, 0.75])).first()[0]
    got = {r["symbol"]: r for r in wire.replay_offset_range(spark, small_dir, 0, lo, hi).collect()}
    sums = {}
    for offset, text in records.where(F.col("value").isNotNull()).select("offset", F.col("value").cast("string")).collect():
        if not (lo <= offset < hi):
            continue
        ok, f = brute_parse(text)
        if ok and f["symbol"] is not None and f["price"] is not None and f["qty"] is not None:
            n, sn, sq = sums.get(f["symbol"], (0, Decimal(0), Decimal(0)))
            sums[f["symbol"]] = (n + 1, sn + f["price"] * f["qty"], sq + f["qty"])
    assert set(got) == set(sums)
    for symbol, (n, sn, sq) in sums.items():
        assert got[symbol]["trades"] == n
        assert got[symbol]["sum_qty"] == pytest.approx(float(sq), rel=1e-12)
        if sq:
            assert got[symbol]["vwap"] == pytest.approx(float(sn / sq), rel=1e-12)
