"""Writers for streaming results: topics, per-batch folders, text folders and the console."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"
# Micro-batch interval when a job is given no trigger.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "10 seconds"}``,
    ``{"availableNow": True}`` or ``{"continuous": "10 seconds"}``; ``None`` means a micro-batch
    every 10 seconds."""
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def per_batch_folder(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A retried batch overwrites only its own folder, so the output is exactly
    once, and complete-mode tables (which file sinks reject) can be kept as
    one snapshot per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_batch(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """The snapshot of the highest batch id written by ``per_batch_folder``."""
    stored = spark.read.format(fmt).load(path)
    last = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    return stored.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def publish_results(results: DataFrame, name: str, checkpoint: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None, output_mode: str = "complete",
                    trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Publishes ``key``/``value`` messages on every batch.

    With ``fmt="kafka"`` (give ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``) the table goes to a topic; with a file format each batch is a
    snapshot folder below ``path``.
    """
    writer = results.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = with_trigger(writer, trigger)
    if fmt == "kafka":
        return writer.format("kafka").options(**(options or {})).start()
    if path is None:
        raise ValueError("a file format needs a path")
    return writer.foreachBatch(per_batch_folder(path, fmt)).start()


def to_console(df: DataFrame, interval_seconds: int = 10, output_mode: str = "append",
               num_rows: int = 20, name: str | None = None) -> StreamingQuery:
    """Prints new rows untruncated every ``interval_seconds``."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", False)
    writer = writer.option("numRows", num_rows).trigger(processingTime=f"{interval_seconds} seconds")
    if name:
        writer = writer.queryName(name)
    return writer.start()


def agg_to_console(df: DataFrame, interval_seconds: int = 10, block: bool = False) -> StreamingQuery:
    """Prints the whole aggregate table on every trigger; waits on it when ``block``."""
    query = to_console(df, interval_seconds, output_mode="complete")
    if block:
        query.awaitTermination()
    return query


def preview(df: DataFrame, interval_seconds: int = 10, rows: int = 10, output_mode: str = "append") -> StreamingQuery:
    """The first ``rows`` records of every micro-batch on the console, for a live look."""
    return to_console(df, interval_seconds, output_mode=output_mode, num_rows=rows)


def write_interval_text(df: DataFrame, path: str, interval_col: str = "window_start") -> None:
    """Writes rows as text, one JSON object per line, in one folder per interval (``interval_ms=...``).

    Folders of intervals that ``df`` holds are replaced and others stay, so
    each folder shows the latest state of its interval.
    """
    # The time goes into creating folders, not into their few bytes. A stated number of tasks keeps
    # adaptive execution from leaving all folders to one task because their text is small.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = df.select(F.to_json(F.struct("*")).alias("value"), F.unix_millis(interval_col).alias("interval_ms"))
    lines.repartition(tasks, "interval_ms").write.partitionBy("interval_ms").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").text(path)
