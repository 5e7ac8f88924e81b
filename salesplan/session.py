"""Spark session settings and the shared work folder for checkpoints and state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from real sizes), UTC session time,
# checkpoints that go once nothing refers to them, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def scale_settings(input_bytes: int, total_cores: int, shuffle_partition_bytes: int = 512 << 20,
                   split_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of compressed Parquet on ``total_cores`` cores.

    Adaptive execution only merges shuffle partitions, it never splits a big
    one (skewed joins aside), so the initial count must be large enough for the
    biggest shuffle: the lines joined to their headers, about the size of the
    pruned line input.  Partitions start at ``shuffle_partition_bytes`` of
    input each (at least three waves of the cluster's cores) and are then
    coalesced toward the same advisory size; scan splits are
    ``split_bytes``.  For 100 TB on 1000 executors x 8 cores this gives about
    200,000 shuffle partitions of half a gigabyte, which fit in executor
    memory with room for the hash tables of the aggregates.
    """
    waves = 3 * total_cores
    parts = max(waves, -(-input_bytes // shuffle_partition_bytes))
    parts = -(-parts // total_cores) * total_cores
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * shuffle_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def build_session(master: str | None = None, app_name: str = "salesplan",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs.

    On a cluster pass :func:`scale_settings` for the input size as ``extra``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a shared file system).  Only a
    local session without it gets a fresh folder of its own, which is then
    recorded in the session so every later job uses the same one.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="salesplan-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
