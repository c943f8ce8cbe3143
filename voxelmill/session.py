"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Planes are wide rows (a 630 x 966 plane is
# 2.4 MB as ARRAY<INT>): Arrow batches are bounded by bytes as well as rows,
# and Parquet batches are kept short.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps one key per plane ever seen; RocksDB keeps
    # that state on local disk (checkpointed to the shared folder), not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName("voxelmill")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor
    sees, and a session without one is refused.  Only a local-mode session
    without the setting (a test run) gets a fresh folder made and registered.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: set it to a shared folder that every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="voxelmill-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
        try:
            spark.conf.set("spark.checkpoint.dir", current)
        except Exception:
            # Once Spark has registered the core setting it can no longer be
            # changed at run time; the context's checkpoint folder is enough.
            pass
    return current.removeprefix("file:")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
