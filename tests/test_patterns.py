"""Price reversals equal a walk along each symbol's trades, whatever the chunk width."""

from __future__ import annotations

import pytest
from plain import TRADES, in_order, some_trades

from tradeflow.operators.patterns import price_reversals


def walk(trades, min_rises):
    found = set()
    for symbol, rows in in_order(trades).items():
        moves = [rows[0]]
        for before, row in zip(rows, rows[1:]):
            if row[3] != before[3]:
                moves.append(row)
        start = 0
        for i in range(1, len(moves)):
            if moves[i][3] < moves[i - 1][3]:
                if i - 1 - start >= min_rises:
                    a, b, c = moves[start], moves[i - 1], moves[i]
                    found.add((symbol, a[1], b[1], c[1], i - 1 - start, a[3], b[3], c[3], b[2]))
                start = i
    return found


@pytest.mark.parametrize("chunk", ["1 second", "1 minute", "7 days"])
def test_reversals_equal_walk(spark, chunk):
    trades = some_trades(1, 1500)
    got = price_reversals(spark.createDataFrame(trades, TRADES), 2, chunk).collect()
    expected = walk(trades, 2)
    assert len(got) == len(expected) > 30
    assert {(*row[:8], row.peak_time.astimezone(trades[0][2].tzinfo)) for row in got} == expected
