"""Trades that arrive late: dropped by a watermarked window table once its window closed, kept by
the complete-mode tables, the running statistics, the de-duplication and the archive.

The trades below are made up for the test; each batch is one file of topic records.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest

from tradeflow.plans.archive import archive_trade_ticks, read_archive
from tradeflow.streaming import trades as streams
from tradeflow.streaming.sinks import latest_batch

RECORDS = "key binary, value binary, topic string, partition int, offset bigint"
BATCHES = [
    [(101, "A", 2, 1), (102, "B", 10, 1), (103, "A", 4, 3)],
    [(112, "A", 5, 1), (131, "B", 20, 1)],
    [(132, "A", 6, 1)],
    [(104, "A", 100, 4)],
    [(200, "A", 1, 1)],
]


def _message(sec, symbol, price, qty, trade_id):
    message = {"e": "trade", "s": symbol, "t": trade_id, "p": f"{price:.8f}", "q": f"{qty:.8f}", "b": 1, "a": 2,
               "m": True, "M": True}
    return json.dumps(message if sec is None else message | {"E": sec * 1000, "T": sec * 1000})


@pytest.fixture
def topic_folder(spark, tmp_path):
    return _land_messages(spark, tmp_path, BATCHES)


def _land_messages(spark, tmp_path, batches):
    offset = 0
    frames = []
    for batch in batches:
        rows = []
        for sec, symbol, price, qty in batch:
            rows.append((None, bytearray(_message(sec, symbol, price, qty, offset).encode()), "trades", 0, offset))
            offset += 1
        frames.append(spark.createDataFrame(rows, RECORDS))
    return _land(tmp_path, frames)


def _land(tmp_path, frames):
    """One file per frame, in the order in which a file stream reads them."""
    folder = tmp_path / "landing"
    folder.mkdir()
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(str(tmp_path / f"batch{i}"))
        part = next(p for p in os.listdir(tmp_path / f"batch{i}") if p.startswith("part-"))
        target = folder / f"part-{i:05d}.parquet"
        os.link(tmp_path / f"batch{i}" / part, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def test_watermark_drops_the_late_trade(spark, tmp_path, topic_folder):
    records = spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", 1).parquet(topic_folder)
    query = streams.watermark_interval_vwap(records, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                            trigger={"availableNow": True})
    query.awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    got = {(int(r["window_start"].timestamp()), r["symbol"]): r["vwap"] for r in rows}
    assert got == {(100, "A"): 3.5, (100, "B"): 10.0, (110, "A"): 5.0, (130, "A"): 6.0, (130, "B"): 20.0}


def test_complete_mode_revises_old_windows(spark, tmp_path, topic_folder):
    records = spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", 1).parquet(topic_folder)
    query = streams.interval_vwap_complete_stream(records, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                                  trigger={"availableNow": True})
    query.awaitTermination()
    rows = latest_batch(spark, str(tmp_path / "out")).collect()
    got = {(int(r["window_start"].timestamp()), r["symbol"]): r["vwap"] for r in rows}
    assert got[(100, "A")] == pytest.approx(51.75)
    assert (200, "A") in got and len(got) == 6


TICKS = ("event_type string, event_time bigint, symbol string, trade_id bigint, price string, qty string, "
         "buyer_order_id bigint, seller_order_id bigint, trade_time bigint, buyer_is_maker boolean, "
         "ignore_flag boolean, ingest_time timestamp")
NOON = datetime(2026, 3, 2, 12)


def _ticks(spark, deliveries):
    """Made-up landed trades from (symbol, trade id, minutes after noon at which the copy arrived)."""
    at = int(NOON.timestamp() * 1000)
    return spark.createDataFrame([("trade", at, symbol, trade_id, "1.50000000", "2.00000000", 1, 2, at, True, True,
                                   NOON + timedelta(minutes=minute)) for symbol, trade_id, minute in deliveries], TICKS)


def test_first_deliveries_are_kept_however_late(spark, tmp_path):
    big = 2**53 + 1
    loads = [[("A", 1, 5), ("A", 1, 3), ("A", 4095, 4), ("B", 1, 4), ("A", big, 4), ("A", None, 4)],
             [("A", 2, 5000), ("A", 1, 5000), ("A", -1, 5000)],
             [("A", 3, 1), ("A", 2, 9000), ("A", big + 1, 9000), ("A", None, 9000)]]
    folder = _land(tmp_path, [_ticks(spark, load) for load in loads])
    for _ in range(2):  # the second run starts again from the checkpoint
        stream = spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(folder)
        streams.dedupe_trades_stream(spark, stream, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                     trigger={"availableNow": True}).awaitTermination()
    got = sorted((r["symbol"], r["trade_id"] or 0, (r["ingest_time"] - NOON).total_seconds() / 60)
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("A", -1, 5000), ("A", 0, 4), ("A", 1, 3), ("A", 2, 5000), ("A", 3, 1), ("A", 4095, 4),
                   ("A", big, 4), ("A", big + 1, 9000), ("B", 1, 4)]


def test_archive_keeps_the_earliest_arrival_in_any_load_order(spark, tmp_path):
    loads = [[("A", 1, 9), ("A", 2, 2)], [("A", 1, 4), ("A", 3, 5), ("A", 2, 8)], [("A", 1, 6)]]
    added = [archive_trade_ticks(spark, _ticks(spark, load), str(tmp_path / "archive"), str(tmp_path / "bad"))
             for load in loads]
    got = sorted((r["trade_id"], (r["ingest_time"] - NOON).total_seconds() / 60)
                 for r in read_archive(spark, str(tmp_path / "archive")).collect())
    assert added == [2, 1, 0] and got == [(1, 4), (2, 2), (3, 5)]


def test_cross_rates_count_trades_that_are_days_late(spark, tmp_path):
    at = int(NOON.timestamp() * 1000)

    def tick(symbol, trade_id, price, seconds):
        """A landed trade made up for the test, so many seconds after noon."""
        time = at + seconds * 1000
        return ("trade", time, symbol, trade_id, price, "1", 1, 2, time, True, True, NOON + timedelta(days=trade_id))

    loads = [[tick("A", 1, "2", 0), tick("B", 1, "3", 0), tick("A", 2, "4", 400_000), tick("B", 2, "5", 400_000)],
             [tick("A", 3, "4", 1), tick("A", 1, "2", 0)]]  # five days behind, and a repeated delivery
    folder = _land(tmp_path, [spark.createDataFrame(load, TICKS) for load in loads])
    routes = spark.createDataFrame([("AB", 1, "A"), ("AB", 2, "B")], "target string, leg_no int, symbol string")
    stream = lambda: spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(folder)
    out = lambda name: str(tmp_path / name)
    once = {"availableNow": True}
    streams.cross_rate_early_stream(spark, stream(), routes, out("rates"), out("ckpt1"), trigger=once).awaitTermination()
    streams.cross_rate_state_stream(spark, stream(), routes, out("stats"), out("kept"), out("ckpt2"), trigger=once).awaitTermination()
    rates = streams.complete_cross_rates(latest_batch(spark, out("rates"))).orderBy("window_start").collect()
    assert [row.cross_rate for row in rates] == [9.0, 20.0]
    last = latest_batch(spark, out("stats")).first()
    assert (last.target, last.n, last["sum"], last.last_cross_rate) == ("AB", 2, 29.0, 20.0)
