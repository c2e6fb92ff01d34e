"""Session settings the close jobs are written for.

The jobs set nothing on the session themselves. On a cluster, apply these
when building the session, sizing the shuffle partitions to the data: about
one partition per 256 MB of the largest shuffle, so that each task's share
fits in executor memory; adaptive execution then coalesces small partitions
and splits skewed ones at run time.
"""

from __future__ import annotations

# Parquet splits per task; matches the advisory shuffle partition size.
PARTITION_BYTES = "256m"

# A month's certificates pass their ids to the scans of history and allocations
# as a bloom filter, so that only their rows are shuffled. Spark builds it from
# sources up to this size; its default of 10 MB is below any large close.
FILTER_SOURCE_BYTES = "1t"

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_settings(shuffle_partitions: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a session running the close jobs.

    ``checkpoint_dir`` must be a folder every executor can reach; stored
    results, stream checkpoints and lineage checkpoints go there.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": PARTITION_BYTES,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": PARTITION_BYTES,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": FILTER_SOURCE_BYTES,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings
