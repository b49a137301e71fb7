"""Session settings sized for the data, for running the jobs on a cluster.

The jobs are plain DataFrame plans; what changes with scale is how Spark
cuts the work. These settings keep partitions near a target size so they fit
in executor memory without spilling, let adaptive execution merge small
shuffle partitions and split skewed ones, and cap what may be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession

MB = 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total size of the files under `paths`, from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def recommended_conf(
    total_input_bytes: int | None = None,
    partition_bytes: int = 128 * MB,
    expansion: float = 3.0,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Settings for a run over `total_input_bytes` of compressed Parquet.

    `expansion` is the ratio of decoded shuffle data to compressed input.
    The initial shuffle partition count is sized so each partition holds
    about `partition_bytes`; adaptive execution then merges partitions that
    turn out smaller and splits skewed ones in joins.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        # Streams remember every reading id; that state belongs on disk, not in the heap.
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }
    if total_input_bytes:
        parts = math.ceil(total_input_bytes * expansion / partition_bytes)
        # Past about 100k reducers the shuffle's own bookkeeping (map statuses,
        # fetch requests) costs more than larger partitions do; above the cap
        # partitions grow instead, and the sort-based shuffle spills them.
        conf["spark.sql.shuffle.partitions"] = str(min(max(200, parts), MAX_SHUFFLE_PARTITIONS))
    return conf


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Apply runtime SQL settings to an existing session."""
    for k, v in conf.items():
        spark.conf.set(k, v)
