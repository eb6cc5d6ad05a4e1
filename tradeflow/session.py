"""Session settings the jobs are designed for.

The jobs never change a caller's session, except that streaming jobs with
keyed state select the RocksDB state store. ``recommended_conf`` gives the
settings to start a session (or ``spark-submit --conf``) with.
"""

from __future__ import annotations

MB = 1 << 20


def recommended_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` of trades on ``total_cores`` cores.

    Shuffle partitions are sized so one partition holds about
    ``partition_bytes`` of the largest shuffle (the de-duplication by
    symbol and trade id moves roughly a fifth of the input bytes, after column
    pruning), at least two per core; adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    shuffle_bytes = max(input_bytes // 5, 1)
    partitions = max(2 * total_cores, -(-shuffle_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MB),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
