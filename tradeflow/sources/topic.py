"""Trade and result topics as batch or streaming DataFrames.

A topic is read through any Spark source whose rows have the consumer
columns ``key, value, topic, partition, offset, timestamp, timestampType``:
``format="kafka"`` on a cluster with the Kafka connector, or a file format
such as Parquet for topic dumps and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None, schema=None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribes to a topic as an unbounded table.

    For Kafka pass ``options`` such as ``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets`` and ``groupIdPrefix``; for a file source pass ``path``
    and ``schema`` (file streams need one) plus e.g. ``maxFilesPerTrigger``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_topic_from(spark: SparkSession, topics: str, bootstrap_servers: str, group_id_prefix: str,
                    starting_offsets: str = "latest", extra: dict[str, str] | None = None) -> DataFrame:
    """Kafka subscription with consumer settings: start position and group id prefix.

    Offsets are tracked by the query checkpoint, never committed to the broker.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_id_prefix,
    }
    options.update(extra or {})
    return read_topic(spark, "kafka", options=options)


def read_offset_range(records: DataFrame, partition: int, start_offset: int, end_offset: int) -> DataFrame:
    """Records of one partition in ``[start_offset, end_offset)`` from a batch topic read.

    With Kafka, read the range directly with ``spark.read.format("kafka")`` and
    ``startingOffsets`` / ``endingOffsets`` JSON; with stored topic dumps the
    predicate reaches the Parquet scan as a pushed filter.
    """
    return records.where(
        (F.col("partition") == F.lit(partition))
        & (F.col("offset") >= F.lit(start_offset))
        & (F.col("offset") < F.lit(end_offset))
    )


def kafka_offset_range(spark: SparkSession, topic: str, bootstrap_servers: str, partition: int,
                       start_offset: int, end_offset: int) -> DataFrame:
    """A bounded offset range of a Kafka topic as a batch DataFrame."""
    import json

    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", json.dumps({topic: {str(partition): start_offset}}))
        .option("endingOffsets", json.dumps({topic: {str(partition): end_offset}}))
        .load()
    )
