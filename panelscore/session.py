"""Session settings the jobs rely on: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context.

    Jobs that cut lineage or write intermediate tables put them here, so that they survive the
    loss of any executor. The folder must be set by whoever creates the session.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/panelscore/{purpose}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of stored tables.

    Shuffle partitions target about 256 MB each (at least two waves of the cluster's cores), AQE
    coalesces small partitions and splits skewed ones at run time, scans read 256 MB splits, and
    streaming state lives in RocksDB. Pass the result to ``SparkSession.builder.config``.
    """
    advisory = 256 * 1024 * 1024
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, -(-int(input_bytes) // advisory))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(advisory),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER_CLASS,
        "spark.sql.session.timeZone": "UTC",
    }


ROCKSDB_PROVIDER_CLASS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
