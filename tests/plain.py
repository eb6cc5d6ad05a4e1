"""Plain walks over a few trades, which the tests compare distributed jobs with."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

TRADES = "symbol string, trade_id long, trade_time timestamp, price decimal(18,8), qty decimal(18,8), buyer_order_id long, seller_order_id long, buyer_is_maker boolean"
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def some_trades(seed: int, n: int, symbols: int = 3, orders: int = 60) -> list[tuple]:
    """Trades with few distinct prices, equal times, zero quantities and pauses, made up for the test."""
    draw = random.Random(seed)
    at, rows = START, []
    for trade_id in range(n):
        at += draw.choice([0, 0, 1, 1, 7, 200]) * timedelta(seconds=1)
        price, qty = Decimal(draw.choice([1, 2, 3, 4, 5, 6])) / 4, Decimal(draw.choice([0, 1, 1, 2, 5])) / 8
        symbol = f"S{int(draw.random() ** 2 * symbols)}"
        rows.append((symbol, trade_id, at, price, qty, draw.randrange(orders), orders + draw.randrange(orders), draw.random() < 0.5))
    draw.shuffle(rows)
    return rows


def in_order(trades: list[tuple]) -> dict[str, list[tuple]]:
    by_symbol: dict[str, list[tuple]] = {}
    for row in sorted(trades, key=lambda r: (r[2], r[1])):
        by_symbol.setdefault(row[0], []).append(row)
    return by_symbol
