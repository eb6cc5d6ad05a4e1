"""Streaming jobs over the raw trade topic and the landed trade stream.

Each job takes a streaming DataFrame (a topic read through
``sources.topic.read_topic`` or a file stream of landed rows), output and
checkpoint folders and a trigger, starts a named query and returns the
``StreamingQuery``. ``run_until_caught_up`` drives a query over all
available input for bounded runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions import messages, results
from tradeflow.functions.amounts import interval_text, vwap_ratio
from tradeflow.operators import cross, ticks
from tradeflow.operators.history import trades_vs_history
from tradeflow.operators.stats import running_stats
from tradeflow.streaming import sinks
from tradeflow.streaming.checkpoints import use_rocksdb_state
from tradeflow.streaming.processors import ID_BITS, OUTPUT_SCHEMA, FirstDelivery, RunningRateStats

# Where intervals are closed for good, trades may arrive this long after trade time.
LATENESS = "4 hours"
# Where intervals stay open, every late trade counts: a delay beyond any trade's age keeps all state.
EVER = "36500 days"

TRADE_VIEW = "trade_stream"


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Waits until a query has processed all available input (or ended), then returns it."""
    if query.isActive:
        query.processAllAvailable()
    query.awaitTermination(1)
    if query.exception() is not None:
        raise query.exception()
    return query


def parsed_wire(records: DataFrame, policy: str = "strict") -> DataFrame:
    return messages.parse_trades(messages.decode_payload(records), policy)


# --- ingestion --------------------------------------------------------------

def ingest_trade_messages(records: DataFrame, table: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None, name: str = "ingest_trade_messages") -> StreamingQuery:
    """Topic records to a typed trade table plus a quarantine of invalid messages.

    Null and zero-byte values are dropped. Each micro-batch is parsed once
    (cached), accepted trades go to ``table`` and rejects with partition,
    offset, raw text and reason to ``quarantine``, both as per-batch folders
    that a retried batch overwrites: no offset is lost or written twice.
    """
    decoded = messages.decode_payload(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = messages.with_message_outcome(batch).persist()
        try:
            accepted = messages.parse_trades(checked.select("partition", "offset", "json"), "strict")
            messages.with_trade_notional(accepted).write.mode("overwrite").parquet(
                f"{table}/{sinks.BATCH_COLUMN}={batch_id}")
            rejects = checked.where(F.col("outcome").isin(messages.NOT_OBJECT, messages.BAD_AMOUNT))
            rejects.select("partition", "offset", F.col("json").alias("raw"), F.col("outcome").alias("reason")) \
                .write.mode("overwrite").parquet(f"{quarantine}/{sinks.BATCH_COLUMN}={batch_id}")
        finally:
            checked.unpersist()

    writer = decoded.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks.with_trigger(writer, trigger).start()


# --- VWAP over the topic ------------------------------------------------------

CUMULATIVE_VWAP_SQL = f"""
    SELECT symbol,
           count(CASE WHEN price IS NOT NULL AND qty IS NOT NULL THEN 1 END) AS trades,
           sum(CASE WHEN price IS NOT NULL AND qty IS NOT NULL THEN price * qty END) AS sum_notional,
           sum(CASE WHEN price IS NOT NULL AND qty IS NOT NULL THEN qty END) AS sum_qty
    FROM {TRADE_VIEW}
    WHERE symbol IS NOT NULL
    GROUP BY symbol
"""


def cumulative_vwap_publish(spark: SparkSession, records: DataFrame, checkpoint: str, fmt: str = "kafka",
                            options: dict[str, str] | None = None, path: str | None = None,
                            trigger: dict | None = None, name: str = "cumulative_vwap_publish") -> StreamingQuery:
    """Each symbol's VWAP since the stream began, republished for every symbol on every batch.

    The parsed stream is exposed to SQL as ``trade_stream`` and aggregated
    there; messages are keyed by symbol with the VWAP as text. Complete mode
    re-emits the whole table, so late and repeated messages revise it.
    """
    parsed_wire(records).createOrReplaceTempView(TRADE_VIEW)
    sums = spark.sql(CUMULATIVE_VWAP_SQL)
    table = sums.select(
        "symbol", "trades",
        F.col("sum_notional").cast("double").alias("sum_notional"),
        F.col("sum_qty").cast("double").alias("sum_qty"),
        vwap_ratio("sum_notional", "sum_qty").alias("vwap"),
    )
    message = table.select(
        F.col("symbol").cast("binary").alias("key"),
        F.col("vwap").cast("string").cast("binary").alias("value"),
        "*",
    )
    return sinks.publish_results(message, name, checkpoint, fmt, options, "complete", trigger, path)


def _contributing(trades: DataFrame) -> DataFrame:
    return trades.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull()
        & F.col("trade_time").isNotNull()
    )


def _window_sums(trades: DataFrame, window, with_notional: bool = True) -> DataFrame:
    grouped = trades.groupBy(window.alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("qty")).alias("_sn"),
        F.sum("qty").alias("_sq"),
    )
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "symbol", "trades"]
    if with_notional:
        cols.append(F.col("_sn").cast("double").alias("sum_notional"))
    cols += [F.col("_sq").cast("double").alias("sum_qty"), vwap_ratio("_sn", "_sq").alias("vwap")]
    return grouped.select(*cols)


def sliding_sums_stream(records: DataFrame, path: str, checkpoint: str, size: str = "10 seconds",
                        slide: str = "5 seconds", trigger: dict | None = None,
                        name: str = "sliding_sums_stream") -> StreamingQuery:
    """Summed notional and quantity per symbol in sliding windows, whole table re-emitted every trigger.

    The default trigger is every 10 seconds of processing time; each
    snapshot is a per-batch folder below ``path``.
    """
    window = F.window("trade_time", interval_text(size), interval_text(slide))
    table = _window_sums(_contributing(parsed_wire(records)), window)
    return sinks.publish_results(table, name, checkpoint, "parquet", None, "complete",
                                 trigger or {"processingTime": "10 seconds"}, path)


def interval_vwap_complete_stream(records: DataFrame, path: str, checkpoint: str, interval: str = "10 seconds",
                                  trigger: dict | None = None,
                                  name: str = "interval_vwap_complete_stream") -> StreamingQuery:
    """Interval VWAP per symbol, the whole table re-emitted every trigger so late trades revise old windows."""
    window = F.window("trade_time", interval_text(interval))
    table = _window_sums(_contributing(parsed_wire(records)), window, with_notional=False)
    return sinks.publish_results(table, name, checkpoint, "parquet", None, "complete", trigger, path)


def watermark_interval_vwap(records: DataFrame, path: str, checkpoint: str, interval: str = "10 seconds",
                            delay: str = "5 seconds", trigger: dict | None = None,
                            name: str = "watermark_interval_vwap") -> StreamingQuery:
    """Interval VWAP per symbol in append mode: a window is written once the watermark
    (greatest trade time seen minus ``delay``) passes its end; later trades for it are dropped."""
    trades = _contributing(parsed_wire(records)).withWatermark("trade_time", interval_text(delay))
    table = _window_sums(trades, F.window("trade_time", interval_text(interval)))
    writer = (table.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return sinks.with_trigger(writer, trigger).start()


def latest_vwap_upsert(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None, name: str = "latest_vwap_upsert") -> StreamingQuery:
    """A stored table of each symbol's cumulative VWAP, kept current by upserting the symbols
    that changed in every batch (update mode).

    Version N of the table is written to ``table/batch_id=N`` as the previous
    version minus the changed symbols plus their new rows; a retried batch
    rewrites the same version, so nothing is counted twice.
    """
    trades = parsed_wire(records).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull())
    sums = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("qty")).alias("_sn"),
        F.sum("qty").alias("_sq"),
        F.max("trade_time").alias("last_trade_time"),
    ).select("symbol", "trades", F.col("_sq").cast("double").alias("sum_qty"),
             vwap_ratio("_sn", "_sq").alias("vwap"), "last_trade_time")

    def merge(changed: DataFrame, batch_id: int) -> None:
        previous = _previous_version(spark, table, batch_id)
        merged = changed if previous is None else previous.join(changed.select("symbol"), "symbol", "left_anti") \
            .unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{table}/{sinks.BATCH_COLUMN}={batch_id}")

    writer = sums.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(merge)
    return sinks.with_trigger(writer, trigger).start()


def _previous_version(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    older = stored.where(F.col(sinks.BATCH_COLUMN) < batch_id)
    last = older.agg(F.max(sinks.BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    return older.where(F.col(sinks.BATCH_COLUMN) == last).drop(sinks.BATCH_COLUMN)


# --- landed trade stream --------------------------------------------------------

def dedupe_trades_stream(spark: SparkSession, ticks_stream: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None, name: str = "dedupe_trades_stream") -> StreamingQuery:
    """Appends the first delivery of every landed trade to ``path``; later copies are dropped.

    Keyed state per symbol and range of trade ids holds one bit per trade and
    passes only a trade's earliest copy, also when copies share a micro-batch.
    State never expires and no watermark drops rows, so files may land in any
    order and any time late. Output files and state are committed with the
    checkpoint, so a restart neither repeats nor loses a trade.
    """
    use_rocksdb_state(spark)
    columns = ["symbol", "trade_id", "trade_time", "price", "qty", "buyer_order_id", "seller_order_id",
               "buyer_is_maker", "ingest_time"]
    rows = ticks_stream.select(*columns, F.shiftright("trade_id", ID_BITS).alias("id_range"))
    firsts = rows.groupBy("symbol", "id_range").transformWithStateInPandas(
        statefulProcessor=FirstDelivery(), outputStructType=ticks_stream.select(*columns).schema,
        outputMode="Append", timeMode="None")
    writer = (firsts.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return sinks.with_trigger(writer, trigger).start()


def counted_trade_stream(ticks_stream: DataFrame, routes: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Landed stream to the counted trades of route legs: typed, usable amounts, each (symbol, trade_id) once.

    All trades move the watermark, so windows close while the legs are quiet;
    only those of leg symbols are remembered for de-duplication.
    """
    typed = ticks.typed_ticks(ticks_stream).where(ticks.valid_amounts()).withWatermark("trade_time", interval_text(lateness))
    legs = typed.join(cross.leg_symbols(routes), "symbol", "left_semi")
    return legs.dropDuplicatesWithinWatermark(["symbol", "trade_id"])


def open_cross_rates(ticks_stream: DataFrame, routes: DataFrame, interval: str) -> DataFrame:
    """Provisional cross rates per target and interval, for update mode; intervals never close.

    One aggregation keeps conditional notional and quantity sums per leg number, so the product
    of leg VWAPs is available while an interval is still open.
    """
    legs = cross.route_legs(routes)
    totals = legs.groupBy("target").agg(F.count(F.lit(1)).cast("int").alias("legs_total"))
    max_leg = legs.agg(F.max("leg_no")).first()[0] or 0
    trades = counted_trade_stream(ticks_stream, routes, EVER).join(legs.join(totals, "target"), "symbol")
    aggs = []
    for i in range(1, max_leg + 1):
        on_leg = F.col("leg_no") == i
        aggs += [F.sum(F.when(on_leg, F.col("price") * F.col("qty"))).alias(f"_n{i}"),
                 F.sum(F.when(on_leg, F.col("qty"))).alias(f"_q{i}")]
    per = trades.groupBy("target", "legs_total", F.window("trade_time", interval_text(interval)).alias("w")).agg(*aggs)
    vwaps = [vwap_ratio(f"_n{i}", f"_q{i}") for i in range(1, max_leg + 1)]
    present = sum((v.isNotNull().cast("int") for v in vwaps), F.lit(0))
    product = F.aggregate(F.filter(F.array(*vwaps), lambda x: x.isNotNull()), F.lit(1.0), lambda acc, x: acc * x)
    return per.select("target", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "legs_total", present.cast("int").alias("n_legs"), product.alias("cross_rate"))


def _upsert_rates(spark: SparkSession, changed: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Writes the next version of a rate table, with the changed rows in place of the old ones, and returns it."""
    previous = _previous_version(spark, table, batch_id)
    merged = changed if previous is None else previous.join(
        changed.select("target", "window_start"), ["target", "window_start"], "left_anti").unionByName(changed)
    version = f"{table}/{sinks.BATCH_COLUMN}={batch_id}"
    merged.write.mode("overwrite").parquet(version)
    return spark.read.schema(changed.schema).parquet(version)


def cross_rate_early_stream(spark: SparkSession, ticks_stream: DataFrame, routes: DataFrame, table: str,
                            checkpoint: str, interval: str = "10 seconds", trigger: dict | None = None,
                            name: str = "cross_rate_early_stream") -> StreamingQuery:
    """Provisional cross rates for open intervals, revised as trades arrive, however late (update mode).

    Changed rows are upserted into ``table``. State grows with trades of leg symbols and never expires.
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        _upsert_rates(spark, changed, table, batch_id)

    writer = open_cross_rates(ticks_stream, routes, interval).writeStream.queryName(name).outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(merge)
    return sinks.with_trigger(writer, trigger).start()


def complete_cross_rates(table_version: DataFrame) -> DataFrame:
    """Rows of the early-rate table in which every leg traded."""
    return table_version.where(F.col("n_legs") == F.col("legs_total")).select(
        "target", "window_start", "window_end", "n_legs", "cross_rate")


def closed_cross_rates(trades: DataFrame, routes: DataFrame, interval: str) -> DataFrame:
    """Append-mode chain: interval VWAP per symbol, then per target the product of leg VWAPs
    for windows in which every leg traded; both aggregations close with the watermark."""
    legs = cross.route_legs(routes)
    totals = legs.groupBy("target").agg(F.count(F.lit(1)).cast("int").alias("legs_total"))
    per_symbol = trades.groupBy(F.window("trade_time", interval_text(interval)).alias("window"), "symbol").agg(
        F.sum(F.col("price") * F.col("qty")).alias("_sn"), F.sum("qty").alias("_sq"))
    vw = per_symbol.select("window", "symbol", vwap_ratio("_sn", "_sq").alias("vwap"))
    per_target = vw.join(legs.join(totals, "target"), "symbol").groupBy("window", "target", "legs_total").agg(
        F.count("vwap").cast("int").alias("n_legs"), F.product("vwap").alias("cross_rate"))
    return per_target.where(F.col("n_legs") == F.col("legs_total")).select(
        "target", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "n_legs", "cross_rate")


def running_rate_stats(rates: DataFrame) -> DataFrame:
    """Keyed state per target folding closed intervals into running statistics."""
    return rates.groupBy("target").transformWithStateInPandas(
        statefulProcessor=RunningRateStats(), outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None")


def cross_rate_state_stream(spark: SparkSession, ticks_stream: DataFrame, routes: DataFrame, path: str, rates: str,
                            checkpoint: str, interval: str = "10 seconds", trigger: dict | None = None,
                            name: str = "cross_rate_state_stream") -> StreamingQuery:
    """Running cross-rate statistics per target over the landed trade stream, carried across batches and restarts.

    A late trade changes its interval's rate and with it all later statistics of its routes. So the
    rates are kept in the table ``rates``, one row per target and interval, and each batch writes every
    target's latest statistics to its own folder below ``path``; a retried batch overwrites that folder.
    Every trade counts once, however late.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        known = complete_cross_rates(_upsert_rates(spark, changed, rates, batch_id))
        latest_stats(running_stats(known)).write.mode("overwrite").parquet(f"{path}/{sinks.BATCH_COLUMN}={batch_id}")

    writer = open_cross_rates(ticks_stream, routes, interval).writeStream.queryName(name).outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks.with_trigger(writer, trigger).start()


def latest_stats(stats: DataFrame) -> DataFrame:
    """Each target's statistics after its last interval."""
    latest = stats.groupBy("target").agg(F.max_by(F.struct(*stats.columns), "window_start").alias("s"))
    return latest.select(
        "target", F.col("s.window_start").alias("last_window_start"), F.col("s.cross_rate").alias("last_cross_rate"),
        "s.n", "s.sum", "s.mean", "s.last_deviation", "s.stddev")


def cross_rate_statistics_stream(records: DataFrame, routes: DataFrame, vwap_path: str, stats_path: str,
                                 checkpoint: str, interval: str = "10 seconds", trigger: dict | None = None,
                                 name: str = "cross_rate_statistics_stream") -> StreamingQuery:
    """Topic to per-interval symbol VWAPs, cross rates and running statistics, written as text.

    Messages are parsed with the defaulting policy; every accepted message
    counts, repeats and late ones included, so the checkpointed sums per
    window and symbol never expire. Each batch rewrites the VWAP folders of the
    windows it touched, and the statistics folders from the earliest touched
    rate onwards, as a revised rate changes all later statistics of its route.
    A retried batch rewrites the same folders.
    """
    trades = parsed_wire(records, "defaulted").withColumn("revised", F.current_timestamp())
    sums = trades.groupBy(F.window("trade_time", interval_text(interval)).alias("w"), "symbol").agg(
        F.sum(F.col("price") * F.col("qty")).alias("_sn"), F.sum("qty").alias("_sq"), F.max("revised").alias("revised"))
    table = sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol",
                        vwap_ratio("_sn", "_sq").alias("vwap"), "revised")

    def write(vwaps: DataFrame, batch_id: int) -> None:
        vwaps = vwaps.persist()
        try:
            latest = vwaps.agg(F.max("revised")).first()[0]
            touched = vwaps.where(F.col("revised") == latest).select("window_start").distinct()
            sinks.write_interval_text(vwaps.join(touched, "window_start", "left_semi").drop("revised"), vwap_path)
            rates = cross.cross_rate(vwaps, routes)
            since = rates.join(touched, "window_start", "left_semi").agg(F.min("window_start")).first()[0]
            if since is not None:
                stats = running_stats(rates, extra=("window_end", "n_legs")).where(F.col("window_start") >= since)
                sinks.write_interval_text(stats.select(*OUTPUT_SCHEMA.names), stats_path)
        finally:
            vwaps.unpersist()

    writer = table.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    return sinks.with_trigger(writer, trigger).start()


def read_interval_text(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads rows written by ``sinks.write_interval_text`` back into typed columns."""
    return spark.read.schema(schema).json(path).select(*schema.names)


# --- relays -----------------------------------------------------------------------

def raw_feed_relay(feeds: list[DataFrame], checkpoint: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                   path: str | None = None, trigger: dict | None = None, name: str = "raw_feed_relay") -> StreamingQuery:
    """Merges raw feeds into one topic: every non-null message forwarded unchanged and unkeyed.

    Each feed is a stream with a ``value`` column (binary or text); duplicates
    are kept and order is free. Offsets of every source are checkpointed, so
    a restart forwards nothing twice from the same source position.
    """
    merged = None
    for feed in feeds:
        part = feed.where(F.col("value").isNotNull()).select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        merged = part if merged is None else merged.unionByName(part)
    writer = merged.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = writer.format("kafka").options(**(options or {}))
    else:
        writer = writer.format(fmt).option("path", path)
    return sinks.with_trigger(writer, trigger).start()


def results_relay(records: DataFrame, checkpoint: str, fmt: str = "console", path: str | None = None,
                  options: dict[str, str] | None = None, trigger: dict | None = None,
                  name: str = "results_relay") -> StreamingQuery:
    """Reads the results topic back with low latency, decoding symbol and VWAP.

    The decode is a pure projection, so the query also runs under the
    continuous trigger (the default here, with a 1 second checkpoint
    interval) when the source supports it (Kafka or rate sources).
    """
    decoded = results.decode_results(records)
    writer = decoded.writeStream.queryName(name).option("checkpointLocation", checkpoint).format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer = writer.options(**(options or {}))
    return sinks.with_trigger(writer, trigger or {"continuous": "1 second"}).start()


def live_trades_vs_history(spark: SparkSession, records: DataFrame, history: str, path: str, checkpoint: str,
                           trigger: dict | None = None, name: str = "live_trades_vs_history") -> StreamingQuery:
    """Every accepted topic trade beside its symbol's VWAP in the last closed interval of history.

    ``history`` is the path of a stored interval VWAP table. Start position and consumer group
    are options of the topic reader that gives ``records``. A row depends on its own message and
    on history only; each batch has its own folder below ``path``, which a retry overwrites.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        past = batch.sparkSession.read.parquet(history)
        trades_vs_history(batch, past).write.mode("overwrite").parquet(f"{path}/{sinks.BATCH_COLUMN}={batch_id}")

    writer = parsed_wire(records).writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks.with_trigger(writer, trigger).start()


# --- fan-out and previews ------------------------------------------------------------

def preview_batches(df: DataFrame, path: str, checkpoint: str, stage: str, rows: int = 10,
                    output_mode: str = "append", trigger: dict | None = None, console: bool = False) -> StreamingQuery:
    """The first ``rows`` records of every micro-batch, tagged with ``stage`` and the batch id.

    Written to per-batch folders below ``path`` (and printed when ``console``)
    for a live look; the limit is the point of a preview.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # A limit stops before the last partition, but stateful stages must run in all of them to keep their state.
            batch.count()
            head = batch.limit(rows)
            if console:
                print(f"{stage}, batch {batch_id}")
                head.show(rows, truncate=False)
            text = F.to_json(F.struct(*[F.col(c) for c in batch.columns]))
            head.select(F.lit(stage).alias("stage"), F.lit(batch_id).alias("preview_batch"), text.alias("record")) \
                .write.mode("overwrite").parquet(f"{path}/stage={stage}/{sinks.BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.queryName(f"preview_{stage}").outputMode(output_mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks.with_trigger(writer, trigger).start()


def fan_out_outputs(spark: SparkSession, records: DataFrame, root: str, trigger: dict | None = None, trade_schema=None,
                    topic: dict[str, str] | None = None, console: bool = True) -> dict[str, StreamingQuery]:
    """Several outputs from one read of the trade topic.

    One query reads the topic once and appends typed trades to
    ``root/trades`` (exactly once, file sink). Downstream queries stream that
    table: the cumulative VWAP publish, the sliding window sums, and previews of
    trades and changed windows, printed when ``console``. With ``topic`` (Kafka
    options) the publish goes to that topic, otherwise to ``root/published``.
    The caller waits on them together, e.g. with
    ``spark.streams.awaitAnyTermination()``.
    """
    parsed = parsed_wire(records)
    queries = {}
    writer = (parsed.writeStream.queryName("fan_out_trades").outputMode("append").format("parquet")
              .option("path", f"{root}/trades").option("checkpointLocation", f"{root}/ckpt/trades"))
    queries["trades"] = sinks.with_trigger(writer, trigger).start()
    schema = trade_schema or parsed.schema
    trades = spark.readStream.schema(schema).parquet(f"{root}/trades")
    contributing = _contributing(trades)
    ok = F.col("price").isNotNull() & F.col("qty").isNotNull()
    cumulative = trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.when(ok, 1)).alias("trades"),
        F.sum(F.when(ok, F.col("price") * F.col("qty"))).alias("_sn"),
        F.sum(F.when(ok, F.col("qty"))).alias("_sq"),
    ).select(F.col("symbol").cast("binary").alias("key"),
             vwap_ratio("_sn", "_sq").cast("string").cast("binary").alias("value"),
             "symbol", "trades", vwap_ratio("_sn", "_sq").alias("vwap"))
    queries["publish"] = sinks.publish_results(cumulative, "fan_out_publish", f"{root}/ckpt/publish",
                                               "kafka" if topic else "parquet", topic, "complete", trigger, f"{root}/published")
    window = F.window("trade_time", interval_text("10 seconds"), interval_text("5 seconds"))
    queries["windows"] = sinks.publish_results(_window_sums(contributing, window), "fan_out_windows",
                                               f"{root}/ckpt/windows", "parquet", None, "complete", trigger,
                                               f"{root}/windows")
    queries["preview"] = preview_batches(trades, f"{root}/preview", f"{root}/ckpt/preview", "trades", trigger=trigger, console=console)
    queries["window_preview"] = preview_batches(_window_sums(contributing, window), f"{root}/preview", f"{root}/ckpt/window_preview",
                                                "windows", output_mode="update", trigger=trigger, console=console)
    return queries
