"""Raw topic records to typed trades.

A trade message is one JSON object with eleven case-sensitive keys. Two
parsing policies are offered: *strict* (a missing key or JSON null is NULL)
and *defaulted* (a missing key takes the text ``0``). Both accept and reject
exactly the same messages; rejects keep their raw text and a reason.

All parsing is done by ``from_json`` against a fixed all-string schema, so it
runs in the JVM, is vectorised per partition and never infers a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.amounts import (
    AMOUNT_TYPE,
    decimal_amount,
    epoch_ms_to_timestamp,
    notional,
    utc_date_of_timestamp,
)

# Keys of a trade message, in the order the exchange sends them:
# e event type, E event time (epoch ms), s symbol, t trade id, p price,
# q quantity, b buyer order id, a seller order id, T trade time (epoch ms),
# m buyer is maker, M ignorable flag.
TRADE_KEYS = ["e", "E", "s", "t", "p", "q", "b", "a", "T", "m", "M"]

# Output column, source key and Spark type of each trade field.
TRADE_FIELDS = [
    ("event_type", "e", "string"),
    ("event_time", "E", "timestamp"),
    ("symbol", "s", "string"),
    ("trade_id", "t", "bigint"),
    ("price", "p", AMOUNT_TYPE),
    ("qty", "q", AMOUNT_TYPE),
    ("buyer_order_id", "b", "bigint"),
    ("seller_order_id", "a", "bigint"),
    ("trade_time", "T", "timestamp"),
    ("buyer_is_maker", "m", "boolean"),
    ("ignore_flag", "M", "boolean"),
]

CORRUPT_FIELD = "_corrupt_record"
STRICT_JSON = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE",
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Every key is read as text; numbers and booleans keep their JSON spelling
# and nested values their JSON text, so typing is a separate, total step.
MESSAGE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in TRADE_KEYS])

# The parser stops after one value and ignores what follows. So each text is parsed as the
# first member of an object whose second member is a hash of the text: only if the text is
# exactly one value does the parser reach that hash.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message", MESSAGE_SCHEMA),
    T.StructField("seal", T.StringType()),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# The same struct with one distinct name per field. Casting a struct to a
# struct keeps fields by position, so the parsed message is re-labelled
# without ever resolving e/E, t/T or m/M by name, which is ambiguous unless the
# session is case-sensitive.
LABELLED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _, _ in TRADE_FIELDS]
)

# How one JSON object begins and ends, optionally surrounded by white space. One pattern for
# the whole text takes several times as long as parsing the message.
_OBJECT_START = r"^\s*\{"
_OBJECT_END = r"\}\s*$"

# Validation outcomes of a raw record.
NULL_VALUE = "null_value"
EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_AMOUNT = "bad_amount"
MISSING_AMOUNT = "missing_amount"
ACCEPTED = "accepted"


def decode_payload(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records to message text: drops null and zero-byte values.

    The value is decoded as UTF-8 and otherwise unchanged (white space is
    kept). Only the ``keep`` metadata columns survive, so later stages never
    carry the binary payload.
    """
    return records.where(F.col("value").isNotNull() & (F.octet_length("value") > 0)).select(
        *keep, F.col("value").cast("string").alias("json")
    )


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parsed(text: Column) -> Column:
    envelope = F.concat(F.lit('{"message":'), text, F.lit(',"seal":"'), _seal(text), F.lit('"}'))
    return F.from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON)


def _bad_amount(raw: Column) -> Column:
    return raw.isNotNull() & decimal_amount(raw).isNull()


def with_message_outcome(messages: DataFrame, text: str = "json") -> DataFrame:
    """Adds the parsed struct ``msg`` and the validation ``outcome`` of each message.

    ``outcome`` is ``not_object`` when the text is not one complete JSON object,
    ``bad_amount`` when ``p`` or ``q`` is present, not null and not a decimal
    number with at most 8 places below 10^10, ``missing_amount`` when the
    message is accepted but lacks ``p`` or ``q``, otherwise ``accepted``.
    """
    t = F.col(text)
    msg = F.col("msg")
    whole = F.col("_envelope")
    sealed = F.coalesce(whole["seal"] == _seal(t), F.lit(False)) & whole[CORRUPT_FIELD].isNull()
    is_object = t.rlike(_OBJECT_START) & t.rlike(_OBJECT_END) & msg.isNotNull() & sealed
    # The parsed struct comes out of a one-element explode: filters on the
    # outcome cannot be pushed below a generator, so each message is parsed
    # once instead of once per reference to a field.
    parsed = messages.select("*", F.explode(F.array(_parsed(t))).alias("_envelope"))
    parsed = parsed.withColumn("msg", whole["message"].cast(LABELLED_SCHEMA))
    outcome = (
        F.when(~is_object, F.lit(NOT_OBJECT))
        .when(_bad_amount(msg["price"]) | _bad_amount(msg["qty"]), F.lit(BAD_AMOUNT))
        .when(msg["price"].isNull() | msg["qty"].isNull(), F.lit(MISSING_AMOUNT))
        .otherwise(F.lit(ACCEPTED))
    )
    return parsed.withColumn("outcome", outcome).drop("_envelope")


def _typed(raw: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return raw
    if spark_type == "timestamp":
        return epoch_ms_to_timestamp(raw.try_cast("bigint"))
    if spark_type == AMOUNT_TYPE:
        return decimal_amount(raw)
    return raw.try_cast(spark_type)


def _trade_columns(default: str | None) -> list[Column]:
    cols = []
    for name, _, spark_type in TRADE_FIELDS:
        raw = F.col("msg")[name]
        if default is not None:
            raw = F.coalesce(raw, F.lit(default))
        cols.append(_typed(raw, spark_type).alias(name))
    return cols


def parse_trades(messages: DataFrame, policy: str = "strict", text: str = "json",
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted messages as typed trades; rejects give no row.

    ``policy="strict"``: a missing key or JSON null is NULL.
    ``policy="defaulted"``: it takes the text ``0`` instead, so the event type
    and symbol become ``"0"``, numbers 0, times the epoch and booleans false.
    Keys are case-sensitive, the last of a repeated key wins and extra keys
    are ignored under both policies.
    """
    if policy not in ("strict", "defaulted"):
        raise ValueError(f"unknown parsing policy: {policy!r}")
    default = "0" if policy == "defaulted" else None
    checked = with_message_outcome(messages, text)
    accepted = checked.where(F.col("outcome").isin(ACCEPTED, MISSING_AMOUNT))
    if default is not None:
        cols = [
            F.coalesce(c, F.lit(False)).alias(name) if t == "boolean" else c
            for c, (name, _, t) in zip(_trade_columns(default), TRADE_FIELDS)
        ]
    else:
        cols = _trade_columns(None)
    return accepted.select(*keep, *cols)


def parse_trades_strict(messages: DataFrame, text: str = "json", keep=("partition", "offset")) -> DataFrame:
    """Typed trades under the strict policy: missing keys are NULL."""
    return parse_trades(messages, "strict", text, keep)


def parse_trades_defaulted(messages: DataFrame, text: str = "json", keep=("partition", "offset")) -> DataFrame:
    """Typed trades under the defaulting policy: amounts are never NULL."""
    return parse_trades(messages, "defaulted", text, keep)


def reject_invalid_messages(messages: DataFrame, text: str = "json", keep=("partition", "offset")) -> DataFrame:
    """Messages that cannot be parsed, with the raw text and the reason, for quarantine."""
    checked = with_message_outcome(messages, text)
    return checked.where(F.col("outcome").isin(NOT_OBJECT, BAD_AMOUNT)).select(
        *keep, F.col(text).alias("raw"), F.col("outcome").alias("reason")
    )


def with_trade_notional(trades: DataFrame) -> DataFrame:
    """Adds ``notional`` = price x quantity, NULL when either is NULL."""
    return trades.withColumn("notional", notional("price", "qty"))


def record_outcome(records: DataFrame) -> DataFrame:
    """Every topic record with exactly one validation outcome, including null and empty values."""
    text = F.col("value").cast("string")
    base = records.select("timestamp", F.col("value").isNull().alias("_null"),
                          F.octet_length("value").alias("_len"), text.alias("json"))
    checked = with_message_outcome(base)
    outcome = (
        F.when(F.col("_null"), F.lit(NULL_VALUE))
        .when(F.col("_len") == 0, F.lit(EMPTY))
        .otherwise(F.col("outcome"))
    )
    return checked.select("timestamp", outcome.alias("outcome"))


def message_quality_daily(records: DataFrame) -> DataFrame:
    """Daily record counts by validation outcome (UTC date of the record timestamp).

    Counts add up to the day's record count; repeated payloads count each time.
    """
    return (
        record_outcome(records)
        .groupBy(utc_date_of_timestamp("timestamp").alias("record_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
