"""Where streaming queries keep checkpoints and outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; it must name a folder every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def query_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root, e.g. ``query_dir(spark, "runs", run_id, "ingest")``."""
    return "/".join([checkpoint_root(spark), *parts])


def use_rocksdb_state(spark: SparkSession) -> None:
    """State in RocksDB: spills to local disk, snapshots to the checkpoint; needed for
    ``transformWithStateInPandas`` and for large keyed state."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
