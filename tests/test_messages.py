"""Message parsing: the two policies, rejects, case-sensitive keys and outcomes.

All messages below are made up for the test; they imitate the exchange's trade messages.
"""

from __future__ import annotations

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.functions import messages

WIRE_SAMPLE = ('{"e":"trade","E":1772582400125,"s":"QOLKBT","t":70001,"p":"0.00031250","q":"48.50000000",'
               '"b":900017,"a":900023,"T":1772582400120,"m":false,"M":true}')

CASES = [
    # text, strict outcome
    ("{}", "missing_amount"),
    ('{"s":"A","p":"2"}', "missing_amount"),
    ('{"s":"A","q":"2"}', "missing_amount"),
    (" ", "not_object"),
    ("junk", "not_object"),
    ('{"s":"A","p":"abc","q":"1"}', "bad_amount"),
    ('{"s":"A","p":"1,5","q":"1"}', "bad_amount"),
    ('{"s":"A","p":"","q":"1"}', "bad_amount"),
    ('{"s":"A","p":"1.123456789","q":"1"}', "bad_amount"),
    ('{"s":"A","p":"10000000000","q":"1"}', "bad_amount"),
    ('{"s":"A","p":null,"q":"1"}', "missing_amount"),
    ('{"s":"A,B","p":"1","q":"1"}', "accepted"),
    ("s:A,p:1,q:2", "not_object"),
    ('{"s":"A","p":"1","p":"2","q":"1"}', "accepted"),
    ('{"m":true,"M":false,"t":1,"T":2,"p":"1","q":"1"}', "accepted"),
    ('{"e":"trad', "not_object"),
    ("[]", "not_object"),
    ('{ "s": "A", "p": "1.5", "q": "2" }\n', "accepted"),
    ('{"p":"1","q":"1"}{"p":"2","q":"1"}', "not_object"),
    ('{"p":"1","q":"1"} junk}', "not_object"),
    ("{'p':'1','q':'1'}", "not_object"),
    ('{"p":NaN,"q":"1"}', "not_object"),
    ('{"p":"1","q":"1","T":99999999999999999}', "accepted"),
    (WIRE_SAMPLE, "accepted"),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(0, i, t) for i, (t, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, json string")


def test_outcomes(texts):
    got = {r["offset"]: r["outcome"] for r in messages.with_message_outcome(texts).collect()}
    assert [got[i] for i in range(len(CASES))] == [o for _, o in CASES]


def test_strict_and_defaulted_accept_the_same_messages(texts):
    strict = {r["offset"] for r in messages.parse_trades_strict(texts).collect()}
    defaulted = {r["offset"] for r in messages.parse_trades_defaulted(texts).collect()}
    expected = {i for i, (_, o) in enumerate(CASES) if o in ("accepted", "missing_amount")}
    assert strict == defaulted == expected


def test_strict_values(texts):
    rows = {r["offset"]: r for r in messages.parse_trades_strict(texts).collect()}
    assert rows[1]["qty"] is None and rows[1]["price"] == Decimal("2")
    assert rows[13]["price"] == Decimal("2")  # last repeated key wins
    r = rows[14]
    assert (r["buyer_is_maker"], r["ignore_flag"], r["trade_id"]) == (True, False, 1)
    assert r["trade_time"].timestamp() == pytest.approx(0.002)
    sample = rows[len(CASES) - 1]
    assert sample["symbol"] == "QOLKBT" and sample["price"] == Decimal("0.00031250")
    assert sample["trade_time"].isoformat().startswith("2026-03-04 00:00:00.120".replace(" ", "T"))
    assert rows[11]["symbol"] == "A,B"
    assert rows[len(CASES) - 2]["trade_time"] is None  # beyond the range of timestamps


def test_defaulted_values(texts):
    rows = {r["offset"]: r for r in messages.parse_trades_defaulted(texts).collect()}
    empty = rows[0]
    assert empty["symbol"] == "0" and empty["event_type"] == "0"
    assert empty["price"] == 0 and empty["qty"] == 0 and empty["trade_id"] == 0
    assert empty["buyer_is_maker"] is False and empty["trade_time"].timestamp() == 0
    assert rows[2]["price"] == 0 and rows[2]["qty"] == Decimal("2")


def test_rejects_keep_raw_text(texts):
    rejects = {r["offset"]: (r["raw"], r["reason"]) for r in messages.reject_invalid_messages(texts).collect()}
    for i, (text, outcome) in enumerate(CASES):
        if outcome in ("not_object", "bad_amount"):
            assert rejects[i] == (text, outcome)
        else:
            assert i not in rejects


def test_decode_drops_only_null_and_empty(spark):
    rows = [(0, 1, None), (0, 2, bytearray(b"")), (0, 3, bytearray(b" ")), (0, 4, bytearray(b"{}"))]
    records = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = sorted((r["offset"], r["json"]) for r in messages.decode_payload(records).collect())
    assert got == [(3, " "), (4, "{}")]


def test_daily_outcomes_add_up(spark, small_dir):
    from tradeflow.plans import wire
    from tradeflow.sources.tables import read_table

    quality = wire.message_quality_daily(spark, small_dir).groupBy("record_date").sum("messages")
    records = read_table(spark, small_dir, "trade_wire")
    per_day = {r[0]: r[1] for r in quality.collect()}
    assert sum(per_day.values()) == records.count()


def test_checking_long_messages_takes_little_longer_than_parsing_them(spark):
    # Made-up messages with a long extra value.
    filler = F.concat(F.lit('{"p":"1","q":"2","x":"'), F.repeat(F.concat(F.lit("some words "), "id"), 200), F.lit('"}'))
    texts = spark.range(0, 20_000, 1, 4).select("id", filler.alias("json"))

    def seconds(rows):
        taken = []
        for _ in range(3):
            begin = time.perf_counter()
            rows.write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - begin)
        return min(taken)

    assert seconds(messages.with_message_outcome(texts)) < 5 * seconds(texts.select(messages._parsed(F.col("json")))) + 0.5
