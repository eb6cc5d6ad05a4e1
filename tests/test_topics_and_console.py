"""Topic readers pass their options on, and console sinks are given all rows."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from tradeflow.sources import topic
from tradeflow.streaming import sinks


class Reader:
    """Stands in for a stream reader, as tests have no topic server: it remembers what it was told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def options(self, **options):
        self.told |= options
        return self

    def load(self):
        return self.told


def test_subscription_options():
    session = lambda: SimpleNamespace(readStream=Reader())
    assert topic.read_topic(session(), options={"subscribe": "trades"}) == {"format": "kafka", "subscribe": "trades"}
    assert topic.read_topic_from(session(), "trades", "host:9092", "desk", "earliest", {"maxOffsetsPerTrigger": "5"}) == {
        "format": "kafka", "subscribe": "trades", "kafka.bootstrap.servers": "host:9092", "groupIdPrefix": "desk",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "5"}


def test_console(spark, scratch_dir):
    """The text itself goes to the output of Spark's own process, so the queries' progress is what can be checked."""
    folder = f"{scratch_dir}/rows"
    spark.createDataFrame([("A", "x" * 60), ("A", "y"), ("B", "z")], "symbol string, note string").coalesce(1).write.parquet(folder)
    rows = topic.read_topic(spark, "parquet", folder, "symbol string, note string")

    def printed(query):
        try:
            query.processAllAvailable()
            done = [p for p in query.recentProgress if p["numInputRows"]]
        finally:
            query.stop()
        assert "console" in done[0]["sink"]["description"].lower()
        return done[0]["numInputRows"], done[0]["sink"]["numOutputRows"]

    assert printed(sinks.to_console(rows, 1, name="console_rows")) == (3, 3)
    assert printed(sinks.agg_to_console(rows.groupBy("symbol").agg(F.count("*").alias("count")), 1)) == (3, 2)
    assert printed(sinks.preview(rows, 1, rows=1)) == (3, 3)
