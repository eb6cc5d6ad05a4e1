"""Amounts, notional values, times and VWAP ratios as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
code generation and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices and quantities: up to 10 integer and 8 fractional digits.
AMOUNT_TYPE = "decimal(18,8)"
# price x quantity keeps every digit of the product.
NOTIONAL_TYPE = "decimal(38,16)"

# A plain decimal number with at most 8 places: no exponent, no grouping,
# no NaN. The size limit (below 10^10) is enforced by the decimal cast.
# \z anchors at the very end: Java's $ would also accept a trailing line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})\z"

MS_PER_DAY = 86_400_000
# Epoch milliseconds of the first and last instant that a timestamp shows with four-digit years.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

_UNIT_MS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
    "week": 7 * 86_400_000,
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_amount(text: str | Column) -> Column:
    """Amount text with surrounding spaces removed, as decimal(18,8).

    NULL when the text is null, empty, not a plain decimal number, has more
    than 8 places or is 10^10 or more in size.
    """
    t = F.trim(col(text).cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(AMOUNT_TYPE))


def notional(price: str | Column = "price", qty: str | Column = "qty") -> Column:
    """price x quantity, exact; NULL when either side is NULL."""
    return (col(price) * col(qty)).cast(NOTIONAL_TYPE)


def epoch_ms_to_timestamp(ms: str | Column, whole_seconds: bool = False) -> Column:
    """Epoch milliseconds (bigint) to a UTC timestamp, milliseconds kept.

    ``whole_seconds`` truncates to the second instead; membership of windows
    whose length is a whole number of seconds does not change. Values outside the
    years 1 to 9999 give NULL.
    """
    millis = col(ms).cast("bigint")
    millis = F.when(millis.between(FIRST_MS, LAST_MS), millis)
    if whole_seconds:
        millis = millis - F.pmod(millis, F.lit(1000))
    return F.timestamp_millis(millis)


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_ms(F.unix_millis(col(ts)))


def vwap_ratio(sum_notional: str | Column, sum_qty: str | Column) -> Column:
    """Summed notional over summed quantity as a double; NULL when the quantity sum is 0.

    The sums are exact decimals; dividing them as doubles keeps full relative
    precision for tiny prices, which decimal division would cut to 8 places.
    """
    return F.try_divide(col(sum_notional).cast("double"), col(sum_qty).cast("double"))


def vwap_between(sum_notional: str | Column, sum_qty: str | Column, lowest: str | Column, highest: str | Column) -> Column:
    """``vwap_ratio`` held between the lowest and highest price, which rounding can miss by a last digit."""
    ratio = vwap_ratio(sum_notional, sum_qty)
    within = F.least(F.greatest(ratio, col(lowest).cast("double")), col(highest).cast("double"))
    return F.when(ratio.isNotNull(), within)


def interval_ms(interval: str | int) -> int:
    """Length of an interval such as ``"10 seconds"`` or ``"1 hour"`` in milliseconds.

    Integers are taken as milliseconds already.
    """
    if isinstance(interval, int):
        return interval
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", interval)
    if not m or m.group(2).lower() not in _UNIT_MS:
        raise ValueError(f"unsupported interval: {interval!r}")
    return int(m.group(1)) * _UNIT_MS[m.group(2).lower()]


def interval_text(interval: str | int) -> str:
    """Interval as text that ``F.window`` accepts."""
    return f"{interval_ms(interval)} milliseconds"


def floor_to_interval(ts: str | Column, interval: str | int) -> Column:
    """Epoch-aligned start of the interval holding ``ts`` (a timestamp), as a timestamp."""
    step = interval_ms(interval)
    ms = F.unix_millis(col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(step)))
