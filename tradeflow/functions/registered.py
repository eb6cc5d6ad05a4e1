"""Trade functions that users call by name in their own SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tradeflow.functions.amounts import AMOUNT_TYPE, NOTIONAL_TYPE

TRADE_FUNCTIONS = (
    f"""CREATE OR REPLACE TEMPORARY FUNCTION notional(price {AMOUNT_TYPE}, qty {AMOUNT_TYPE})
    RETURNS {NOTIONAL_TYPE}
    COMMENT 'price x qty, exact; null when either is null'
    RETURN price * qty""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION priced_qty(price {AMOUNT_TYPE}, qty {AMOUNT_TYPE})
    RETURNS {AMOUNT_TYPE}
    COMMENT 'qty of a row that has a price, else null: what a VWAP weighs by'
    RETURN CASE WHEN price IS NOT NULL THEN qty END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION vwap(
        sum_notional {NOTIONAL_TYPE}, sum_qty decimal(28,8),
        lowest {AMOUNT_TYPE} DEFAULT NULL, highest {AMOUNT_TYPE} DEFAULT NULL)
    RETURNS double
    COMMENT 'sum_notional / sum_qty, null when sum_qty is null or 0; held between lowest and highest where given'
    RETURN CASE WHEN sum_qty <> 0 THEN least(greatest(
        CAST(sum_notional AS double) / CAST(sum_qty AS double), CAST(lowest AS double)), CAST(highest AS double)) END""",
)


def register_trade_functions(spark: SparkSession) -> None:
    """Registers ``notional``, ``priced_qty`` and ``vwap`` for the SQL of this session.

    They are SQL expressions, so they work alike on views of stored trades and of streams, and
    Spark adds up the sums before its shuffle. A SQL function may hold no aggregate itself, so
    ``vwap`` takes the two sums:

        SELECT symbol, vwap(sum(notional(price, qty)), sum(priced_qty(price, qty))) FROM trades GROUP BY symbol

    The lowest and highest price, ``min(price)`` and ``max(price)``, may follow; they take away
    the last-digit error of the division. Functions of the same names in the session are replaced.
    """
    for statement in TRADE_FUNCTIONS:
        spark.sql(statement)
